"""Queries that build the star schema from a folder of ``<table>.parquet`` source tables.

Jobs write their tables under ``root``, which defaults to the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.history.changes import is_delete
from starforge.session import scratch_folder
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table, read_tables
from starforge.star import calendar, derived, dimensions, fact
from starforge.star.calendar import CALENDAR_TABLE


def dim_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counterparty dimension with legal addresses."""
    return dimensions.dim_counterparty(
        **read_tables(spark, data_dir, ["counterparty", "address"])
    )


def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the currency dimension with a display name for each code."""
    return dimensions.dim_currency(read_table(spark, data_dir, "currency"))


def dim_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staff dimension with department name and location."""
    return dimensions.dim_staff(**read_tables(spark, data_dir, ["staff", "department"]))


def dim_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design dimension with each design's name and file."""
    return dimensions.dim_design(read_table(spark, data_dir, "design"))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from all addresses."""
    return dimensions.dim_location(read_table(spark, data_dir, "address"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension covering all order dates."""
    return calendar.dim_date(read_table(spark, data_dir, "sales_order"))


def fact_sales_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table with one row per order row."""
    return fact.fact_sales_order(read_table(spark, data_dir, "sales_order"))


def fact_preview(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` fact rows in a deterministic order."""
    return fact.get_first_fact_rows(read_table(spark, data_dir, "sales_order"), limit)


def extend_dim_date(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Extend the stored calendar to cover order changes and return it with new dates flagged."""
    store = TableStore(spark, root or scratch_folder(spark, "calendar"))
    if not store.holds(CALENDAR_TABLE):
        store.replace(CALENDAR_TABLE, dim_date(spark, data_dir))
    previous_df = store.read(CALENDAR_TABLE)
    changes_df = read_table(spark, data_dir, "order_change")
    calendar.extend_calendar(store, changes_df.filter(~is_delete()))
    existing_df = previous_df.select("date_id", F.lit(False).alias("is_new"))
    return (
        store.read(CALENDAR_TABLE)
        .join(existing_df, "date_id", "left")
        .fillna({"is_new": True})
    )


def late_staff_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seller, with placeholders for late-arriving staff records."""
    tables = read_tables(spark, data_dir, ["staff", "department", "sales_order"])
    return derived.build_seller_members(**tables)


def sales_wide(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Denormalize the star schema into one Parquet table with exactly one row per order row."""
    store = TableStore(spark, root or scratch_folder(spark, "wide"))
    return store.replace("sales_wide", derived.sales_wide(read_tables(spark, data_dir)))


def star_sample(
    spark: SparkSession, data_dir: str, root: str | None = None, share: float = 0.1
) -> DataFrame:
    """Write a self-contained sample for a ``share`` of buyers and return per-buyer coverage."""
    store = TableStore(spark, root or scratch_folder(spark, "sample"))
    derived.write_sample(read_tables(spark, data_dir), store, share)
    return derived.buyer_coverage(
        *map(store.current().read, ["sales_order", "design", "address"])
    )
