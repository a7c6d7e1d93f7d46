"""Forecast daily order volume per currency.

The forecast is a currency's recent weekly level times the weekday's share of weekly orders. All
currencies share one weekday profile, because low-volume currencies are too sparse to estimate
their own.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import explode_date_range
from starforge.functions.predicates import all_not_null
from starforge.session import truncate_lineage

# Exponential decay factors per week. The level changes faster than the weekly seasonality.
LEVEL_DECAY = 0.65
SEASONAL_DECAY = 0.95


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count ``order_rows`` per ``currency_id`` and ``date_id``, omitting days without orders."""
    valid_orders = orders.filter(all_not_null("created_at", "currency_id"))
    grouped = valid_orders.groupBy(
        "currency_id", F.to_date("created_at").alias("date_id")
    )
    return grouped.agg(F.count("*").alias("order_rows"))


def forecast(daily_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Predict ``forecast_rows`` for ``days`` days from ``start``, using only earlier data."""
    history = daily_counts.filter(F.col("date_id") < start)
    weeks_ago = F.floor((F.datediff(F.lit(start), "date_id") - 1) / 7)

    # Weeks without orders add nothing to the sum, but still count towards the total weight.
    total_weight = (1 - F.pow(LEVEL_DECAY, F.max(weeks_ago) + 1)) / (1 - LEVEL_DECAY)
    weekly_rows = (
        F.sum(F.col("order_rows") * F.pow(LEVEL_DECAY, weeks_ago)) / total_weight
    )
    levels = history.groupBy("currency_id").agg(weekly_rows.alias("weekly_rows"))

    decayed = F.col("order_rows") * F.pow(SEASONAL_DECAY, weeks_ago)
    weekday_totals = [
        F.sum(F.when(F.weekday("date_id") == day, decayed)) for day in range(7)
    ]
    profile = history.agg(
        F.array(*[F.try_divide(x, F.sum(decayed)) for x in weekday_totals])
    )

    weekday_share = F.coalesce(profile.scalar()[F.weekday("date_id")], F.lit(0.0))
    horizon = explode_date_range(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    forecast_rows = F.bround(F.col("weekly_rows") * weekday_share, 3).alias(
        "forecast_rows"
    )
    return levels.withColumn("date_id", horizon).select(
        "currency_id", "date_id", forecast_rows
    )


def backtest(orders: DataFrame, start: date, days: int) -> DataFrame:
    """Return the forecast from ``start`` alongside each day's ``actual_rows``."""
    daily_counts = truncate_lineage(count_daily_orders(orders))
    actual_rows = F.coalesce("order_rows", F.lit(0)).alias("actual_rows")
    return (
        forecast(daily_counts, start, days)
        .join(daily_counts, ["currency_id", "date_id"], "left")
        .select("currency_id", "date_id", actual_rows, "forecast_rows")
    )
