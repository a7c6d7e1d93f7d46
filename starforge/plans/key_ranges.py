"""Balanced key ranges for parallel extraction of tables with gaps in their ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.ranges import compute_split_points, range_upper_bound
from starforge.sources.jdbc import build_partition_predicates


def compute_key_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Compute each range's bounds and exact row count, numbering from 1. Null ids form range 0."""
    value = F.col(key)
    split_points = compute_split_points(df, key, num_ranges)
    bucketed_df = df.select(
        key,
        F.when(value.isNotNull(), range_upper_bound(value, split_points)).alias(
            "range"
        ),
    )
    ranges_df = bucketed_df.groupBy("range").agg(
        F.min(key).alias("low_id"),
        F.max(key).alias("high_id"),
        F.count("*").alias("row_count"),
    )
    window = Window.partitionBy(F.isnull("low_id")).orderBy("low_id")
    range_no = F.count("low_id").over(window).cast("int")
    return ranges_df.select(
        range_no.alias("range_no"), "low_id", "high_id", "row_count"
    )


def build_range_predicates(
    snapshot_df: DataFrame, key: str, num_ranges: int
) -> list[str]:
    """Build SQL predicates that partition a live table evenly, based on an earlier snapshot.

    This avoids the count queries that ``JdbcDatabase.read`` would otherwise run on the database.
    """
    return build_partition_predicates(
        key, compute_split_points(snapshot_df, key, num_ranges)
    )
