"""Expressions that split a column of CSV text into records and fields.

Spark's CSV reader applies one header to all files. These expressions let each file use its own
header. All quantifiers are possessive to avoid backtracking and stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_FIELD_CONTENT = rf'"?((?<="){_INSIDE_QUOTES}|[^,]*+)"?,'


def extract_data_records(text: Column) -> Column:
    """Extract the records after the header, split on unquoted LF or CRLF, skipping blank lines."""
    records = F.regexp_extract_all(text, F.lit(_RECORD), 0)
    return F.slice(records, 2, F.octet_length(text))


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes but leaving inner quotes escaped."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT))


def unquoted(field: Column) -> Column:
    """Unescape the doubled quotes in a raw field."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_header_names(text: Column) -> Column:
    """Parse the column names from the first record."""
    return F.transform(split_raw_fields(F.regexp_extract(text, _RECORD, 0)), unquoted)
