"""Build the sales fact table, and deduplicate orders when it needs a primary key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import time_of_day
from starforge.functions.predicates import all_not_null
from starforge.operators.frames import get_first_rows
from starforge.schemas import (
    ORDER_FIELDS,
    ORDER_ID,
    SALES_ORDER,
    cast_to_schema,
    require_columns,
)

FACT = "fact_sales_order"

FACT_DATE_COLUMNS = (
    "created_date",
    "last_updated_date",
    "agreed_payment_date",
    "agreed_delivery_date",
)

# Source columns, in the order they appear in the fact table.
_FACT_SOURCE_COLUMNS = (
    "sales_order_id",
    "created_at",
    "last_updated",
    "staff_id",
    "counterparty_id",
    "units_sold",
    "unit_price",
    "currency_id",
    "design_id",
    "agreed_payment_date",
    "agreed_delivery_date",
    "agreed_delivery_location_id",
)


def _validate_and_cast(orders: DataFrame) -> DataFrame:
    return cast_to_schema(
        require_columns(orders, FACT, _FACT_SOURCE_COLUMNS), FACT, SALES_ORDER
    )


def fact_sales_order(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per order row, splitting both timestamps into date and time columns.

    No rows are filtered or aggregated, so no shuffle is needed. Columns may be typed or strings;
    unparseable strings fail the job. Columns in ``keep`` are passed through as leading columns.
    """
    return _validate_and_cast(orders).select(
        *keep,
        "sales_order_id",
        F.to_date("created_at").alias("created_date"),
        time_of_day(F.col("created_at")).alias("created_time"),
        F.to_date("last_updated").alias("last_updated_date"),
        time_of_day(F.col("last_updated")).alias("last_updated_time"),
        F.col("staff_id").alias("sales_staff_id"),
        "counterparty_id",
        "units_sold",
        "unit_price",
        "currency_id",
        "design_id",
        "agreed_payment_date",
        "agreed_delivery_date",
        "agreed_delivery_location_id",
    )


def get_first_fact_rows(orders: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` fact rows, sorted by all columns left to right with nulls last.

    A timestamp sorts the same as its date and time, so only the selected orders need converting.
    """
    return fact_sales_order(
        get_first_rows(_validate_and_cast(orders).select(*_FACT_SOURCE_COLUMNS), limit)
    )


def get_latest_versions(orders: DataFrame) -> DataFrame:
    """Return the latest record and the row count for each non-null order id.

    Ties are broken by the other columns, descending, so the result is independent of input order.
    """
    tie_breakers = [name for name in ORDER_FIELDS if name != "last_updated"]
    latest = F.max(F.struct("last_updated", *tie_breakers))
    return (
        orders.filter(all_not_null(ORDER_ID))
        .groupBy(ORDER_ID)
        .agg(latest.alias("latest"), F.count("*").alias("row_count"))
        .select(ORDER_ID, *[f"latest.{name}" for name in ORDER_FIELDS], "row_count")
    )
