"""The date dimension: a contiguous calendar covering every date referenced by an order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import calendar_attributes, explode_date_range
from starforge.operators.joins import anti_join
from starforge.schemas import (
    ORDER_DATE_COLUMNS,
    SALES_ORDER,
    cast_to_schema,
    require_columns,
)
from starforge.sources.store import TableStore

CALENDAR_TABLE = "dim_date"


def date_bounds(
    rows: DataFrame, columns: Sequence[str] = ORDER_DATE_COLUMNS
) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` across ``columns``.

    Both are null if there are no dates. Order columns may be typed or strings; unparseable strings
    fail the job.
    """
    dates_df = require_columns(rows, CALENDAR_TABLE, columns).select(*columns)
    return cast_to_schema(dates_df, CALENDAR_TABLE, SALES_ORDER).agg(
        F.array_min(F.array(*[F.to_date(F.min(name)) for name in columns])).alias(
            "first_day"
        ),
        F.array_max(F.array(*[F.to_date(F.max(name)) for name in columns])).alias(
            "last_day"
        ),
    )


def date_spine(bounds_df: DataFrame) -> DataFrame:
    """Generate one ``date_id`` per day in the inclusive range returned by ``date_bounds``."""
    return bounds_df.select(
        explode_date_range("first_day", "last_day").alias("date_id")
    )


def dim_date(rows: DataFrame, columns: Sequence[str] = ORDER_DATE_COLUMNS) -> DataFrame:
    """Build the date dimension over the date range of ``columns``, computed in a single pass."""
    return date_spine(date_bounds(rows, columns)).withColumns(
        calendar_attributes("date_id")
    )


def extend_calendar(store: TableStore, orders: DataFrame) -> None:
    """Append only the missing dates the stored calendar needs to cover ``orders`` without gaps."""
    with store.update() as draft:
        existing_df = draft.read(CALENDAR_TABLE).select("date_id")
        bounds_df = date_bounds(existing_df, ["date_id"]).unionByName(
            date_bounds(orders)
        )
        draft.append(
            CALENDAR_TABLE,
            anti_join(dim_date(bounds_df, bounds_df.columns), existing_df),
        )
