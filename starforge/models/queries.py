"""Train and apply the models on a directory of ``<table>.parquet`` source tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.models.forecast import backtest
from starforge.models.lead_time import fit_lead_time
from starforge.models.recommendations import recommend_designs
from starforge.models.segments import segment_buyers
from starforge.reports.deliveries import lead_days
from starforge.sources.tables import read_table, read_tables


def _created_before(cutoff: date) -> Column:
    return F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")


def order_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 11, 1), days: int = 28
) -> DataFrame:
    """Forecast daily orders per currency as of ``start``, alongside the actual counts."""
    return backtest(read_table(spark, data_dir, "sales_order"), start, days)


def delivery_lead_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Train on orders before ``cutoff`` and return predicted and agreed lead times for the rest."""
    orders, address = read_tables(spark, data_dir, ["sales_order", "address"]).values()
    model = fit_lead_time(orders.filter(_created_before(cutoff)), address)
    return model.predict(orders.filter(~_created_before(cutoff)), address).select(
        "sales_order_id", lead_days().alias("actual_days"), "predicted_days"
    )


def counterparty_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster buyers by order recency, frequency and volume."""
    return segment_buyers(read_table(spark, data_dir, "sales_order"), segments)


def design_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend five new designs per buyer, based on the orders before ``cutoff``."""
    orders = read_table(spark, data_dir, "sales_order")
    return recommend_designs(orders.filter(_created_before(cutoff)))
