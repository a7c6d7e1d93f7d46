"""Expressions for string columns."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_in_order(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace every occurrence of each substring, applying ``replacements`` in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, preserving whitespace and placeholders such as ``NA``."""
    return F.nullif(text, F.lit(""))


def ascii_fold(text: Column) -> Column:
    """Trim spaces and lowercase only ASCII letters, so matching is locale-independent."""
    return F.trim(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def utf8_or_null(content: Column) -> Column:
    """Decode bytes as strict UTF-8 without altering them; return null on any invalid sequence."""
    return F.try_validate_utf8(content.cast("string"))


def file_name(path: Column) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)
