"""Split integer keys into ranges with roughly equal row counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.predicates import all_not_null
from starforge.operators.frames import group_by_partition_bucket

# Keeps the rank error near 0.03% of the rows. Unlike percentile_approx, a KLL sketch keeps all 64
# bits of an id.
_SKETCH_SIZE = 8192


def compute_split_points(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return sorted, inclusive upper bounds that yield at most ``num_ranges`` balanced ranges."""
    if num_ranges < 2:
        return []
    probabilities = F.lit([i / num_ranges for i in range(1, num_ranges)])
    ids_df = df.filter(all_not_null(key)).select(key)
    sketches_df = group_by_partition_bucket(ids_df).agg(
        F.kll_sketch_agg_bigint(key, _SKETCH_SIZE).alias("sketch")
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE), probabilities
    )
    return sorted(
        set(sketches_df.agg(F.when(F.count("*") > 0, quantiles)).first()[0] or [])
    )


def range_upper_bound(value: Column, split_points: Sequence[int]) -> Column:
    """Binary search the ascending ``split_points`` for the first one at or above ``value``.

    Nulls and values above the last split point map to the maximum signed 64-bit integer.
    """
    bounds = F.split(F.lit(",".join(map(str, [*split_points, 2**63 - 1]))), ",").cast(
        "array<long>"
    )
    strides = [1 << bit for bit in range(len(split_points).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        exceeds_bound = F.get(bounds, index + stride - 1) < F.coalesce(
            value, F.lit(2**63 - 1)
        )
        return F.when(exceeds_bound, index + stride).otherwise(index)

    return bounds[F.aggregate(F.lit(strides), F.lit(0), advance)]
