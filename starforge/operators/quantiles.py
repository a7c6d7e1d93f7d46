"""Exact quantiles computed from value counts, so no task has to hold all of a group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_cumulative_counts(
    counts_df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    group_window = Window.partitionBy(*group)
    running_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts_df.withColumns(
        {
            "rows_so_far": F.sum("rows").over(running_window),
            "group_rows": F.sum("rows").over(group_window),
        }
    )


def histogram(
    df: DataFrame, group: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and value, with ``rows``, ``rows_so_far`` and ``group_rows``.

    Null values get a count of zero. ``extra_aggs`` are additional aggregates to include. One task
    processes all of a group's distinct values, so use this for low-cardinality data like day counts.
    """
    counts_df = df.groupBy(*group, value_col).agg(
        F.count(value_col).alias("rows"), *extra_aggs
    )
    return _with_cumulative_counts(counts_df, group, value_col)


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ``histogram`` to its nearest-rank percentile, at ceil(``percent`` / 100 * n)."""
    reaches_rank = F.col("rows_so_far") * 100 >= F.col("group_rows") * percent
    return F.min(F.when(reaches_rank, F.col(value_col)))


def bucketed_median(
    df: DataFrame, group: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Compute each group's exact lower ``median`` and ``group_rows`` for high-cardinality values.

    ``bucket`` must be non-decreasing in the value. Bucket totals locate the median's bucket, and
    only its values are ranked. With a bucket width near the square root of the domain size, neither
    step gives a task more rows per group than that root. Keys and values must not be null.
    """
    counts_df = df.groupBy(*group, value_col).agg(F.count("*").alias("rows"))
    # A nullable bucket would add a null filter to one join branch, so Spark would count twice.
    counts_df = counts_df.withColumn("band", F.coalesce(bucket, F.lit(0)))
    buckets_df = counts_df.groupBy(*group, "band").agg(F.sum("rows").alias("rows"))
    rows_before = F.col("rows_so_far") - F.col("rows")
    median_bucket_df = (
        _with_cumulative_counts(buckets_df, group, "band")
        .filter(rows_before * 2 < F.col("group_rows"))
        .filter(F.col("rows_so_far") * 2 >= F.col("group_rows"))
        .select(*group, "band", "group_rows", rows_before.alias("rows_before"))
    )
    bucket_running_count = F.sum("rows").over(
        Window.partitionBy(*group).orderBy(value_col)
    )
    return (
        counts_df.join(median_bucket_df, [*group, "band"])
        .withColumn("rows_so_far", F.col("rows_before") + bucket_running_count)
        .groupBy(*group, "group_rows")
        .agg(percentile(value_col, 50).alias("median"))
    )
