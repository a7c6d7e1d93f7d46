"""Predict the agreed delivery lead time in days.

Lead time is modelled as a baseline for the delivery country plus a slope times log order size.
This is a least-squares fit with one intercept per country. It can be solved from a few moments
per country, so training is a single aggregation.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import ascii_fold
from starforge.operators.joins import lookup
from starforge.reports.deliveries import lead_days
from starforge.session import truncate_lineage
from starforge.star.labels import with_delivery_country

# Pseudo-count of orders used to shrink each country's intercept towards the global intercept.
_PRIOR_WEIGHT = 0.5


def _with_features(orders: DataFrame, address: DataFrame) -> DataFrame:
    normalized_address = address.withColumn("country", ascii_fold(F.col("country")))
    # Null when units are zero or missing. Returns (negative units) use their absolute value.
    log_size = F.log(F.abs(F.col("units_sold").cast("double")))
    return with_delivery_country(orders, normalized_address).withColumn(
        "size", log_size
    )


@dataclass(frozen=True)
class LeadTimeModel:
    """Fitted lead time model. ``countries`` has each known country's offset from ``mean_days``."""

    countries: DataFrame
    mean_days: float
    mean_size: float
    slope: float

    def predict(self, orders: DataFrame, address: DataFrame) -> DataFrame:
        """Add ``predicted_days``. An unknown country or size falls back to the mean."""
        country_effect = F.coalesce("extra_days", F.lit(0.0))
        size_effect = F.coalesce(
            self.slope * (F.col("size") - self.mean_size), F.lit(0.0)
        )
        days = F.greatest(self.mean_days + country_effect + size_effect, F.lit(0.0))
        features = lookup(_with_features(orders, address), self.countries, "country")
        return features.select(
            *orders.columns, F.bround(days, 2).alias("predicted_days")
        )


def fit_lead_time(orders: DataFrame, address: DataFrame) -> LeadTimeModel:
    """Fit the model on the ``orders`` that have a non-negative lead time."""
    train_df = _with_features(orders.filter(lead_days() >= 0), address)
    moments = truncate_lineage(
        train_df.groupBy("country").agg(
            F.count("*").alias("orders"),
            F.count("size").alias("sized"),
            F.avg(lead_days()).alias("days"),
            F.avg("size").alias("size"),
            F.regr_sxy(lead_days(), "size").alias("covariation"),
            F.regr_sxx(lead_days(), "size").alias("variation"),
        )
    )
    global_stats = moments.agg(
        F.try_divide(F.sum(F.col("days") * F.col("orders")), F.sum("orders")),
        F.try_divide(F.sum(F.col("size") * F.col("sized")), F.sum("sized")),
        # A ridge penalty of 1 keeps the slope finite and small when size variance is near zero.
        F.sum("covariation") / (F.sum("variation") + 1),
    )
    mean_days, mean_size, slope = (value or 0.0 for value in global_stats.first())

    size_effect = slope * (F.coalesce("size", F.lit(mean_size)) - mean_size)
    shrinkage_factor = F.col("orders") / (F.col("orders") + _PRIOR_WEIGHT)
    extra_days = (F.col("days") - mean_days - size_effect) * shrinkage_factor
    countries = moments.select("country", extra_days.alias("extra_days"))
    return LeadTimeModel(countries, mean_days, mean_size, slope)
