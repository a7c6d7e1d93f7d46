"""Skew-tolerant lag and running aggregates for groups of any size.

A window sends each group to a single task. These operators first range-partition the rows into
slices of similar size, so a skewed group spans many slices, then apply the window within each one.
Only a slice's last group can continue into the next, so just one carry-over row per slice is
needed. That data is bounded by the number of shuffle partitions, so it is safe to broadcast.
"""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starforge.session import truncate_lineage, get_shuffle_partitions


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Return the keys with more rows than an average shuffle partition.

    There are always fewer such keys than partitions. Slicing costs a shuffle and a checkpoint, and
    a plain window is sufficient for all other keys.
    """
    avg_partition_rows = df.agg(F.count("*")).scalar() / get_shuffle_partitions(
        df.sparkSession
    )
    skewed_df = df.groupBy(key).count().filter(F.col("count") > avg_partition_rows)
    return [row[key] for row in skewed_df.collect()]


def _assign_slices(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_slice`` and ``_group``, checkpointing to keep the sampled range boundaries stable."""
    sliced_df = df.repartitionByRange(*group, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    return truncate_lineage(sliced_df).withColumn("_group", F.struct(*group))


def _compute_slice_carry(
    df: DataFrame,
    sort_key: Column,
    carry_fn: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per slice, with its first group and the values carried from earlier slices.

    ``sort_key`` is a struct that sorts in row order. ``carry_fn`` receives a window over its fields
    in the group's preceding boundary rows. ``_end`` is 0 for a slice's first row, 1 for its last.
    """
    bounds_df = df.groupBy("_slice").agg(
        F.min(sort_key).alias("head"), F.max(sort_key).alias("tail")
    )
    bounds_df = bounds_df.select(
        "_slice", F.posexplode(F.array("head", "tail")).alias("_end", "row")
    )
    window = Window.partitionBy("_group").orderBy("_slice", "_end")
    carry_cols = carry_fn(window.rowsBetween(Window.unboundedPreceding, -1))
    carry_df = (
        bounds_df.select("_slice", "_end", "row.*")
        .withColumns(carry_cols)
        .filter(F.col("_end") == 0)
    )
    return F.broadcast(carry_df.select("_slice", "_group", *carry_cols))


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value_col``, or null for a group's first row.

    ``order`` sorts ascending and must be unique within each group.
    """
    sliced_df = _assign_slices(df, group, order)
    carry_df = _compute_slice_carry(
        sliced_df,
        F.struct("_group", *order, F.col(value_col).alias("_value")),
        lambda preceding: {"_carried": F.last("_value").over(preceding)},
    )
    window = Window.partitionBy("_slice", *group).orderBy(*order)
    lagged_df = sliced_df.withColumns(
        {
            "_is_first": F.row_number().over(window) == 1,
            output_col: F.lag(value_col).over(window),
        }
    )
    previous = (
        F.when(F.col("_is_first"), F.col("_carried"))
        .otherwise(F.col(output_col))
        .alias(output_col)
    )
    return lagged_df.join(carry_df, ["_slice", "_group"], "left").select(
        *df.columns, previous
    )


def _with_running_aggregate(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running aggregates computed by ``agg_fn``. ``merge_fn`` combines two partial results."""
    sliced_df = _assign_slices(df.withColumns(dict(values)), group, order)
    is_slice_end = F.col("_end") == 1
    carry_df = _compute_slice_carry(
        sliced_df.groupBy("_slice", "_group").agg(
            *[agg_fn(name).alias(name) for name in values]
        ),
        F.struct("_group", *values),
        lambda preceding: {
            f"_before_{name}": agg_fn(F.when(is_slice_end, F.col(name))).over(preceding)
            for name in values
        },
    )
    window = Window.partitionBy("_slice", *group).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partial_df = sliced_df.withColumns(
        {name: agg_fn(name).over(window) for name in values}
    )
    merged_cols = [
        F.coalesce(merge_fn(F.col(n), F.col(f"_before_{n}")), n).alias(n)
        for n in values
    ]
    return partial_df.join(carry_df, ["_slice", "_group"], "left").select(
        *df.columns, *merged_cols
    )


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each of ``amounts``.

    ``amounts`` must be non-null. ``order`` sorts ascending and must be unique within each group.
    """
    return _with_running_aggregate(df, group, order, amounts, F.sum, operator.add)


def with_running_minima(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a running minimum for each of the non-null ``values``. See ``with_running_totals``."""
    return _with_running_aggregate(df, group, order, values, F.min, F.least)
