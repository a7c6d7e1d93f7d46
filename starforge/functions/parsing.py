"""Strict parsing of string fields into typed values.

A plain cast is too lenient for a warehouse feed: it accepts ``2022`` as a timestamp and trims
whitespace. These functions validate the format first. Nulls and empty strings are valid nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    TimestampNTZType,
)

from starforge.functions.text import is_full_match

INTEGER_PATTERN = r"-?[0-9]{1,18}"

# A date with an optional time and up to six fractional digits. This checks only the format; the
# cast rejects invalid dates and times.
DATE_OR_TIMESTAMP_PATTERN = (
    r"(?!0000)\d\d\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d(?:\.\d{1,6}+)?+)?+"
)

_TEMPORAL_TYPES = (DateType, TimestampNTZType)


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, _TEMPORAL_TYPES):
        return DATE_OR_TIMESTAMP_PATTERN
    if isinstance(data_type, LongType):
        return INTEGER_PATTERN
    if isinstance(data_type, DecimalType) and 0 < data_type.scale < data_type.precision:
        integer_digits = data_type.precision - data_type.scale
        return rf"-?[0-9]{{1,{integer_digits}}}(?:[.][0-9]{{1,{data_type.scale}}})?"
    raise TypeError(f"no text shape is defined for {data_type.simpleString()}")


def parse_or_null(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for malformed values or invalid dates."""
    if isinstance(data_type, DateType):
        # Casting directly to a date would skip validation of the time component.
        return parse_or_null(text, TimestampNTZType()).cast(data_type)
    return F.when(
        is_full_match(text, _pattern_for_type(data_type)), text.try_cast(data_type)
    )


def is_parseable(text: Column, data_type: DataType) -> Column:
    """Check whether ``text`` is null, empty or parseable by ``parse_or_null``."""
    if isinstance(data_type, _TEMPORAL_TYPES):
        is_valid = parse_or_null(text, TimestampNTZType()).isNotNull()
    else:
        is_valid = is_full_match(text, _pattern_for_type(data_type))
    return text.isNull() | (text == "") | is_valid


def parse_or_fail(text: Column, data_type: DataType, field_label: str) -> Column:
    """Parse ``text``, failing the job on invalid input with an error naming ``field_label``.

    Numbers may use the full range of their type, so exported 64-bit IDs round-trip. They are never
    rounded or truncated: any decimal places beyond the scale must be zeros.
    """
    if isinstance(data_type, _TEMPORAL_TYPES):
        parsed = parse_or_null(text, data_type)
    elif isinstance(data_type, IntegralType):
        parsed = F.when(is_full_match(text, "-?[0-9]++"), text.try_cast(data_type))
    elif isinstance(data_type, DecimalType):
        pattern = rf"-?[0-9]++(?:[.](?=[0-9])[0-9]{{0,{data_type.scale}}}+0*+)?+"
        parsed = F.when(is_full_match(text, pattern), text.try_cast(data_type))
    else:
        parsed = F.when(text != "", text.try_cast(data_type))
    message = F.concat(F.lit(f"ERROR: {field_label} holds unreadable text: "), text)
    return F.coalesce(parsed, F.when(text != "", F.raise_error(message)))
