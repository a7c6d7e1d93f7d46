"""Business reports on a directory of ``<table>.parquet`` source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starforge.reports import buyers, deliveries, estimates, sales
from starforge.sources.tables import read_table, read_tables
from starforge.star.model import ORDER_FOREIGN_KEYS


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_order")


def _read_orders_and_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, ["sales_order", *table_names])


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per currency, with quarter, year and all-time subtotals."""
    return sales.revenue_rollup(_read_orders(spark, data_dir))


def staff_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top staff in each department by yearly revenue, per currency."""
    return sales.staff_ranking(
        **_read_orders_and_tables(spark, data_dir, "staff", "department"), top=top
    )


def top_designs_by_country(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the best-selling designs in each delivery country."""
    tables = _read_orders_and_tables(spark, data_dir, "address", "design")
    return sales.top_designs_by_country(**tables, top=top)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units sold, with rolling seven-day, year-to-date and prior-year figures."""
    return sales.daily_sales_trend(_read_orders(spark, data_dir))


def order_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders by weekday and hour for each year."""
    return sales.order_hours(_read_orders(spark, data_dir))


def cross_border_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by the buyer's legal country and the delivery country."""
    return sales.cross_border_flows(
        **_read_orders_and_tables(spark, data_dir, "counterparty", "address")
    )


def counterparty_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by their share of each currency's revenue."""
    return buyers.revenue_concentration(_read_orders(spark, data_dir))


def counterparty_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer retention by first-order cohort."""
    return buyers.cohort_retention(_read_orders(spark, data_dir))


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps between each buyer's orders, flagging inactivity beyond the longest gap."""
    return buyers.reorder_intervals(_read_orders(spark, data_dir))


def payments_due(
    spark: SparkSession, data_dir: str, reporting_day: date = date(2024, 12, 31)
) -> DataFrame:
    """Return payments due after the reporting day per buyer and currency, in 30-day buckets."""
    return buyers.payments_due(_read_orders(spark, data_dir), reporting_day)


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from order to agreed delivery, by delivery country and year."""
    return deliveries.lead_times(**_read_orders_and_tables(spark, data_dir, "address"))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders placed but not yet due for delivery, per delivery country and day."""
    return deliveries.open_backlog(
        **_read_orders_and_tables(spark, data_dir, "address")
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active buyers per day and over the trailing 30 days."""
    return estimates.active_buyers(_read_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per currency and month."""
    return estimates.order_value_quantiles(_read_orders(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the buyers, staff, designs, locations and currencies with at least 1% of order rows."""
    return estimates.find_hot_keys(
        _read_orders(spark, data_dir), list(ORDER_FOREIGN_KEYS.values())
    )
