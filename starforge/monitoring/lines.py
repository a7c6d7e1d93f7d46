"""Classify and deduplicate log lines. A ``log_id`` identifies one line across redeliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lines containing this term (case-sensitive) are errors. The threshold counts errors per period.
ERROR_TERM = "ERROR"
ALARM_PERIOD = "60 seconds"
ALARM_THRESHOLD = 1


def is_error() -> Column:
    """Return whether the message contains the error term, or null if the message is null."""
    return F.col("message").contains(ERROR_TERM)


def distinct_lines(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate on ``log_id`` and ``columns``, projecting first to avoid shuffling messages."""
    return log.select("log_id", *columns).distinct()
