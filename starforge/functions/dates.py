"""Expressions for dates and timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_format`` and ``date_trunc`` convert these timestamps using the session time zone, which
shifts times that fall in a DST gap. The expressions here are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English names, in calendar order.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def time_of_day(timestamp: Column) -> Column:
    """Format the time as ``HH:mm:ss.SSSSSS``, always with six fractional digits."""
    time_str = F.substring_index(timestamp.cast("string"), " ", -1)
    return F.overlay(F.lit("00:00:00.000000"), time_str, 1)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def day_name(date_col: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date_col))


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes for a date. Weekdays start at 0 for Monday."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "day_of_week": F.weekday(date_col),
        "day_name": day_name(date_col),
        "month_name": F.get(F.lit(list(MONTH_NAMES)), F.month(date_col) - 1),
        "quarter": F.quarter(date_col),
    }


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or none if either is null."""
    return F.explode(F.sequence(start, end))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the interval between two timestamps, truncated to whole seconds."""
    return (end - start).cast("bigint")
