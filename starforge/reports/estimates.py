"""Approximate aggregates from mergeable sketches, built in one pass without shuffling order rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import month_start
from starforge.functions.measures import MONEY_TYPE, order_value, total
from starforge.functions.predicates import all_not_null
from starforge.operators.frames import group_by_partition_bucket
from starforge.session import truncate_lineage
from starforge.star.calendar import date_bounds, date_spine

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With ten-digit prices and fewer units than this, a double represents the order value to the cent.
_UNITS_EXACT_AS_DOUBLE = 100_000

# A frequent-items sketch of this size has a count error of at most 0.03% of the total rows.
_ITEMS_TRACKED = 10_000


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality. The self-union makes it depend only on HLL registers, not row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def active_buyers(orders: DataFrame, days: int = 30) -> DataFrame:
    """Return daily order counts and approximate distinct buyers, per day and trailing ``days``.

    One HLL sketch is built per day, and the trailing window estimate merges those sketches.
    """
    daily_sketches = truncate_lineage(
        orders.filter(all_not_null("created_at", "counterparty_id"))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("counterparty_id", _HLL_PRECISION).alias("sketch"),
        )
    )
    is_same_day = F.col("age") == 0
    estimates = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy((F.col("day") + F.col("age")).alias("date_id"))
        .agg(
            total(F.when(is_same_day, F.col("rows"))).alias("order_rows"),
            total(F.when(is_same_day, _estimate_distinct_count(F.col("sketch")))).alias(
                "buyers"
            ),
            _estimate_distinct_count(F.hll_union_agg("sketch")).alias(
                f"buyers_{days}_days"
            ),
        )
    )
    return (
        date_spine(date_bounds(daily_sketches, ["day"]))
        .join(estimates, "date_id", "left")
        .fillna(0)
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per currency and month.

    Every estimate is an actual order value. The sketch uses doubles, so estimates large enough to
    lose precision are joined back to the orders to recover the exact value. Parquet statistics let
    that scan skip files with no such orders.
    """
    group_keys = ["currency_id", "month_start"]
    order_values = orders.filter(
        all_not_null("created_at", "units_sold", "unit_price")
    ).select(
        F.struct("currency_id", month_start("created_at").alias("month_start")).alias(
            "group"
        ),
        "units_sold",
        order_value().alias("value"),
    )
    approx_quantiles = F.percentile_approx(
        F.col("value").cast("double"), list(_QUANTILES.values()), _RANK_ACCURACY
    )
    estimates = (
        order_values.groupBy(*[f"group.{name}" for name in group_keys])
        .agg(F.count("*").alias("order_rows"), approx_quantiles.alias("estimates"))
        .select(
            F.struct(*group_keys).alias("group"),
            "order_rows",
            F.posexplode("estimates").alias("position", "estimate"),
        )
    )
    max_units = _UNITS_EXACT_AS_DOUBLE
    exact_large_values = (
        order_values.filter(~F.col("units_sold").between(-max_units, max_units))
        .groupBy("group", F.col("value").cast("double").alias("estimate"))
        .agg(F.min("value").alias("exact"))
    )
    value = F.coalesce(
        F.col("exact").cast(MONEY_TYPE), F.col("estimate").cast(MONEY_TYPE)
    )
    quantile_columns = [
        F.max(F.when(F.col("position") == i, value)).alias(name)
        for i, name in enumerate(_QUANTILES)
    ]
    return (
        estimates.join(exact_large_values, ["group", "estimate"], "left")
        .groupBy(*[f"group.{name}" for name in group_keys], "order_rows")
        .agg(*quantile_columns)
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values in each of the id ``columns`` that make up at least ``min_share`` of the rows.

    The threshold is lowered by 10% so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    max_items_tracked = F.lit(max(_ITEMS_TRACKED, 50 * top_k))

    def build_sketch(name: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(name), max_items_tracked
        ).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged = F.call_function("approx_top_k_combine", F.col(name), max_items_tracked)
        return F.call_function("approx_top_k_estimate", merged, F.lit(top_k))

    partial_sketches = group_by_partition_bucket(df.select(*columns)).agg(
        F.count("*").alias("rows"), *map(build_sketch, columns)
    )
    top_k_by_column = F.map_from_arrays(
        F.lit(list(columns)), F.array(*map(estimate_top_k, columns))
    )
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("all_rows"), top_k_by_column.alias("by_column"))
        .select("all_rows", F.explode("by_column").alias("column_name", "top"))
        .select(
            "all_rows",
            "column_name",
            F.inline("top").alias("key_value", "estimated_rows"),
        )
        .filter(
            all_not_null("key_value")
            & (F.col("estimated_rows") >= threshold * F.col("all_rows"))
        )
        .drop("all_rows")
    )
