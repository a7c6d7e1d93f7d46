"""SimHash fingerprints using built-in aggregates, which stay within whole-stage codegen.

Counting each of the 64 bits separately would take 64 sums per feature. Instead, features are
counted in batches of seven using four longs of sixteen 4-bit counters each, and each sum tracks two
bit positions, one per 32-bit half.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64

_FEATURES_PER_BATCH = 7
_EVERY_FOURTH_BIT_MASK = 0x1111111111111111
_HALF_BITS = BITS // 2
_HALVES_LOW_BIT_MASK = 1 | 1 << _HALF_BITS


def simhash(
    df: DataFrame,
    keys: Sequence[str],
    num_features: Column,
    hash_fn: Callable[[Column], Column],
) -> DataFrame:
    """Group by ``keys`` and compute a SimHash ``fingerprint`` for each group.

    A fingerprint bit is set if it is set in more than half of the group's feature hashes. Each row
    has ``num_features`` features, and rows with none are dropped. ``hash_fn`` returns the 64-bit
    hash of the feature at a zero-based position.
    """
    starts = F.when(
        num_features > 0,
        F.sequence(F.lit(0), num_features - 1, F.lit(_FEATURES_PER_BATCH)),
    )
    start = F.col("start")
    hashes = {
        f"h{i}": F.when(start + i < num_features, hash_fn(start + i))
        for i in range(_FEATURES_PER_BATCH)
    }
    batches_df = df.withColumn("start", F.explode(starts)).select(
        *keys,
        (
            F.least(num_features - start, F.lit(_FEATURES_PER_BATCH))
            * _HALVES_LOW_BIT_MASK
        ).alias("voters"),
        *[value.otherwise(0).alias(name) for name, value in hashes.items()],
    )
    packed_counters = [
        " + ".join(
            f"(shiftright({h}, {bit}) & {_EVERY_FOURTH_BIT_MASK}L)" for h in hashes
        )
        + f" t{bit}"
        for bit in range(4)
    ]
    # Each margin is the count of zeros minus ones, so it is negative iff most hashes set the bit.
    bit_counts = (
        f"shiftright(t{b % 4}, {b - b % 4}) & {15 * _HALVES_LOW_BIT_MASK}L"
        for b in range(_HALF_BITS)
    )
    margins = [
        F.expr(f"nvl(sum(voters - shiftleft({c}, 1)), 0) lead{b}")
        for b, c in enumerate(bit_counts)
    ]
    sign_mask = f"{1 << _HALF_BITS - 1}L"
    signs = (
        f"lead{b} & {sign_mask} | (lead{b} + {sign_mask}) & shiftleft(1L, 63)"
        for b in range(_HALF_BITS)
    )
    bits = " | ".join(
        f"shiftrightunsigned({s}, {_HALF_BITS - 1 - b})" for b, s in enumerate(signs)
    )
    margins_df = (
        batches_df.selectExpr(*keys, "voters", *packed_counters)
        .groupBy(*keys)
        .agg(*margins)
    )
    return margins_df.selectExpr(*keys, f"{bits} AS fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))
