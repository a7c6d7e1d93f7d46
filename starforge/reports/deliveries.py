"""Delivery reports: lead times and open order backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import explode_date_range
from starforge.functions.measures import total
from starforge.operators.quantiles import histogram, percentile
from starforge.star.labels import with_delivery_country


def lead_days() -> Column:
    """Return the number of days from order creation to the agreed delivery date."""
    return F.datediff("agreed_delivery_date", F.to_date("created_at"))


def lead_times(sales_order: DataFrame, address: DataFrame) -> DataFrame:
    """Compute mean, exact p50, exact p90 and maximum lead time per delivery country and year."""
    order_lead_times = with_delivery_country(
        sales_order.filter(lead_days() >= 0), address
    ).select("country", F.year("created_at").alias("year"), lead_days().alias("days"))
    return (
        histogram(order_lead_times, ["country", "year"], "days")
        .groupBy("country", "year")
        .agg(
            F.sum("rows").alias("order_rows"),
            (F.sum(F.col("rows") * F.col("days")) / F.sum("rows")).alias("mean_days"),
            percentile("days", 50).alias("p50_days"),
            percentile("days", 90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def open_backlog(sales_order: DataFrame, address: DataFrame) -> DataFrame:
    """Count orders placed but not yet due for delivery, per delivery country and day.

    To avoid exploding orders into one row per open day, each order emits a +1 delta when placed and
    a -1 delta when due. The backlog is the running total of those deltas per country.
    """
    sign = F.col("sign")
    event_date = F.when(sign > 0, F.to_date("created_at")).otherwise(
        F.col("agreed_delivery_date")
    )
    daily_deltas = (
        with_delivery_country(sales_order.filter(lead_days() > 0), address)
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy("country", event_date.alias("day"))
        .agg(
            F.sum(sign).alias("rows"), total(sign * F.col("units_sold")).alias("units")
        )
    )
    window = Window.partitionBy("country").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "open_rows": F.sum("rows").over(window),
            "open_units": F.sum("units").over(window),
            "until": F.lead("day").over(window) - 1,
        }
    )
    return running_totals.filter(F.col("open_rows") > 0).select(
        "country",
        explode_date_range("day", "until").alias("date_id"),
        "open_rows",
        "open_units",
    )
