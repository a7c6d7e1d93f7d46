"""Each step of the star schema build as a standalone query, for debugging incorrect values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.functions.dates import calendar_attributes, time_of_day
from starforge.functions.measures import total
from starforge.functions.parsing import parse_or_null
from starforge.functions.predicates import all_not_null
from starforge.functions.text import replace_in_order
from starforge.operators.frames import get_first_rows, sort_with_tiebreaker, union_all
from starforge.operators.joins import lookup
from starforge.schemas import ORDER_DATE_COLUMNS, SALES_ORDER, SOURCE_TABLES
from starforge.sources.tables import read_table, read_tables
from starforge.star import calendar, dimensions, labels
from starforge.star.model import ORDER_FOREIGN_KEYS


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_order")


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source table's required columns and count the rows with no nulls in them."""
    reports = []
    for table, df in read_tables(spark, data_dir).items():
        required_columns = SOURCE_TABLES[table].names
        reports.append(
            schemas.require_columns(df, table, required_columns).agg(
                F.lit(table).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_if(all_not_null(*required_columns)).alias("complete_rows"),
            )
        )
    return union_all(reports)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the order ID and dimension foreign keys of each order row."""
    return _read_orders(spark, data_dir).select(
        "sales_order_id", *ORDER_FOREIGN_KEYS.values()
    )


def rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the address columns to match the counterparty dimension."""
    address = read_table(spark, data_dir, "address")
    return address.withColumnsRenamed(dimensions.COUNTERPARTY_COLUMNS)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's creation timestamp and the calendar attributes derived from it."""
    orders = _read_orders(spark, data_dir).select("sales_order_id", "created_at")
    return orders.withColumns(calendar_attributes("created_at"))


def join_shared_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staff to departments, keeping all columns of both."""
    tables = read_tables(spark, data_dir, ["staff", "department"])
    return dimensions.join_staff_departments(**tables)


def join_renamed_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join counterparties to their legal addresses, keeping all columns of both."""
    tables = read_tables(spark, data_dir, ["counterparty", "address"])
    return dimensions.join_counterparty_addresses(**tables)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort counterparties in dimension order: ascending ID, nulls last."""
    return sort_with_tiebreaker(
        read_table(spark, data_dir, "counterparty"), "counterparty_id"
    )


def preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first source order rows, for comparison with the first fact rows."""
    return get_first_rows(_read_orders(spark, data_dir), rows)


def replace_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, display name and order row count of each currency in use."""
    order_counts = (
        _read_orders(spark, data_dir)
        .groupBy("currency_id")
        .agg(F.count("*").alias("order_rows"))
    )
    codes = labels.currency_codes(read_table(spark, data_dir, "currency"))
    display_name = replace_in_order(F.col("currency_code"), dimensions.CURRENCY_NAMES)
    return lookup(order_counts, codes, "currency_id").withColumn(
        "currency_name", display_name
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four raw snapshot date columns as timestamps, with null for invalid values."""
    timestamp_type = SALES_ORDER["created_at"].dataType
    parsed = [
        parse_or_null(F.col(name), timestamp_type).alias(name)
        for name in ORDER_DATE_COLUMNS
    ]
    return read_table(spark, data_dir, "order_snapshot").select(
        "run_id", "sales_order_id", *parsed
    )


def date_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's creation timestamp and its date."""
    created_date = F.to_date("created_at").alias("created_date")
    return _read_orders(spark, data_dir).select(
        "sales_order_id", "created_at", created_date
    )


def time_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's creation timestamp and its time of day."""
    created_time = time_of_day(F.col("created_at")).alias("created_time")
    return _read_orders(spark, data_dir).select(
        "sales_order_id", "created_at", created_time
    )


def global_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum of each order date column, to show which sets the calendar's start."""
    return _read_orders(spark, data_dir).agg(
        *[F.min(name).alias(name) for name in ORDER_DATE_COLUMNS]
    )


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum of each order date column, to show which sets the calendar's end."""
    return _read_orders(spark, data_dir).agg(
        *[F.max(name).alias(name) for name in ORDER_DATE_COLUMNS]
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date of the calendar."""
    return calendar.date_bounds(_read_orders(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per calendar date, without calendar attributes."""
    return calendar.date_spine(date_bounds(spark, data_dir))


def _aggregate_orders_by(
    date_part: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    grouped = _read_orders(spark, data_dir).groupBy(
        calendar_attributes("created_at")[date_part].alias(date_part)
    )
    return grouped.agg(
        F.count("*").alias("order_rows"), total("units_sold").alias("units")
    )


def year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows and sum units by year of creation."""
    return _aggregate_orders_by("year", spark, data_dir)


def quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows and sum units by quarter (1 to 4)."""
    return _aggregate_orders_by("quarter", spark, data_dir)


def month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows and sum units by month (1 to 12)."""
    return _aggregate_orders_by("month", spark, data_dir)


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows and sum units by English month name."""
    return _aggregate_orders_by("month_name", spark, data_dir)


def day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows and sum units by day of the month."""
    return _aggregate_orders_by("day", spark, data_dir)


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows and sum units by day of the week (Monday is 0)."""
    return _aggregate_orders_by("day_of_week", spark, data_dir)


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows and sum units by English weekday name."""
    return _aggregate_orders_by("day_name", spark, data_dir)
