"""Find all string pairs within an edit distance of two, without a cross join.

Each string is split into segments. Two edits affect at most two segments, so a similar string
contains all the others, at the same positions apart from the offset caused by the edits. Masking
each pair of segments therefore yields a signature, and only strings that share one are compared.

When too many strings share a signature (e.g. all streets ending in "road"), their common prefix and
suffix are trimmed, which preserves edit distance, and the remainder is split again. No pair is
missed: hot groups that cannot be split further use a tiled join to spread the work across tasks.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import repartition_for_explode, union_all
from starforge.operators.joins import semi_join, anti_join, lookup, tiled_join
from starforge.session import truncate_lineage

MAX_EDITS = 2

_Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# Broadcast threshold: one million 8-byte signatures.
_BROADCAST_ROWS = 1_000_000

# Possible length changes of the two masked segments, from the shorter string to the longer.
_LENGTH_DELTAS = [
    (first, second)
    for first in range(-MAX_EDITS, MAX_EDITS + 1)
    for second in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first) + abs(second) <= MAX_EDITS and first + second >= 0
]


def _explode_pairs(pairs: Sequence[tuple[int, int]], *names: str) -> Column:
    return F.inline(F.expr(f"array({', '.join(map(str, pairs))})")).alias(*names)


def _generate_signatures(texts_df: DataFrame, num_segments: int) -> DataFrame:
    """Generate signatures for each ``core`` and for similar strings of equal or shorter length."""
    core = F.col("core")
    first_delta = F.col("growth")
    second_delta = F.col("more_growth")
    shorter_length = F.col("length") - first_delta - second_delta

    def offset(segment: Column) -> Column:
        return (segment * shorter_length / num_segments).cast("int")

    first, second = F.col("first"), F.col("second")
    unmasked = (
        F.substr(core, F.lit(1), offset(first)),
        F.substr(
            core,
            offset(first + 1) + first_delta + 1,
            offset(second) - offset(first + 1),
        ),
        F.substr(core, offset(second + 1) + first_delta + second_delta + 1),
    )
    return (
        repartition_for_explode(texts_df, "setting", core)
        .select("*", F.length(core).alias("length"))
        .select("*", _explode_pairs(_LENGTH_DELTAS, "growth", "more_growth"))
        .filter(shorter_length >= 0)
        .select(
            "*",
            _explode_pairs(
                list(combinations(range(num_segments), 2)), "first", "second"
            ),
        )
        .select(
            *texts_df.columns,
            F.xxhash64("setting", shorter_length, first, second, *unmasked).alias(
                "signature"
            ),
            ((first_delta == 0) & (second_delta == 0)).alias("is_own"),
        )
    )


def _find_hot_signatures(signed: DataFrame, hot_threshold: int) -> DataFrame | None:
    """Return signatures with over ``hot_threshold`` ``is_own`` rows, or ``None`` if there are none.

    The result carries a join hint based on its size.
    """
    counts_df = signed.filter("is_own").groupBy("signature").count()
    hot_df = truncate_lineage(
        counts_df.filter(F.col("count") > hot_threshold).select("signature")
    )
    count = hot_df.count()
    return (
        hot_df.hint("broadcast" if count <= _BROADCAST_ROWS else "merge")
        if count
        else None
    )


def _common_prefix_length(text: Column) -> Column:
    """Compute a group's common prefix length by comparing its minimum and maximum strings."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""), F.split(F.max(text), ""), F.equal_null
    )
    return F.array_position(F.array_append(char_matches, False), False).cast("int") - 1


def _trim_common_affixes(hot_rows_df: DataFrame) -> DataFrame:
    """Trim each signature's common prefix and suffix from ``core`` and hash them into ``setting``.

    ``can_thin`` flags groups whose remainders are long enough for new signatures to separate them.
    """
    core = F.col("core")
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    min_len = F.min(F.length(core))
    common_prefix_len = F.least(_common_prefix_length(core), min_len)
    affixes_df = hot_rows_df.groupBy("signature").agg(
        common_prefix_len.alias("head"),
        F.least(
            _common_prefix_length(F.reverse(core)), min_len - common_prefix_len
        ).alias("tail"),
        F.max(F.length(core)).alias("longest"),
    )
    trimmed_cols = {
        "setting": F.xxhash64(
            "setting", prefix_len, F.left(core, prefix_len), F.right(core, suffix_len)
        ),
        "core": F.substr(
            core, prefix_len + 1, F.length(core) - prefix_len - suffix_len
        ),
        "can_thin": F.col("longest") - prefix_len - suffix_len > MAX_EDITS,
    }
    return lookup(hot_rows_df, affixes_df, "signature", "inner").withColumns(
        trimmed_cols
    )


def _verified_pairs(signed: DataFrame, block: Sequence[str], join: _Join) -> DataFrame:
    index_df = signed.filter("is_own").select("signature", *block, "text")
    probe_df = signed.select("signature", *block, F.col("text").alias("other_text"))

    def sort_key(text_col: str) -> Column:
        return F.struct(
            F.length(text_col).alias("length"), F.col(text_col).alias("text")
        )

    return (
        join(index_df, probe_df, ["signature", *block])
        .filter(sort_key("text") < sort_key("other_text"))
        .withColumn("distance", F.levenshtein("text", "other_text", MAX_EDITS))
        .filter(F.col("distance") >= 0)
        .drop("signature")
    )


def _merge_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Force a sort-merge join, as Spark underestimates exploded rows and might broadcast them."""
    return left.hint("merge").join(right, keys)


def find_similar_pairs(
    texts_df: DataFrame,
    block: Sequence[str],
    hot_threshold: int = 64,
    segment_counts: Sequence[int] = (3, 6, 16),
) -> DataFrame:
    """Find pairs of different ``text`` values in the same ``block`` at most two edits apart.

    ``texts_df`` must be deduplicated. Returns the blocking keys, ``text``, ``other_text`` and
    ``distance``. ``segment_counts`` sets the number of segments per pass, and signatures belonging
    to more than ``hot_threshold`` strings move to the next pass. Both only affect performance.
    """
    texts_df = texts_df.select(
        *block, "text", F.xxhash64(*block).alias("setting"), F.col("text").alias("core")
    )
    pair_dfs = []
    for level, num_segments in enumerate(segment_counts, 1):
        signatures_df = _generate_signatures(texts_df, num_segments)
        hot_keys_df = _find_hot_signatures(signatures_df, hot_threshold)
        if hot_keys_df is None:
            pair_dfs.append(_verified_pairs(signatures_df, block, _merge_join))
            break
        pair_dfs.append(
            _verified_pairs(anti_join(signatures_df, hot_keys_df), block, _merge_join)
        )
        hot_rows_df = truncate_lineage(
            _trim_common_affixes(semi_join(signatures_df, hot_keys_df))
        )
        can_split = F.col("can_thin") & F.lit(level < len(segment_counts))
        # Deduplicate: groups with the same setting hold the same strings under several signatures.
        fallback_df = hot_rows_df.filter(~can_split).groupBy(
            F.col("setting").alias("signature"), *block, "text"
        )
        fallback_df = fallback_df.agg(F.bool_or("is_own").alias("is_own"))
        pair_dfs.append(_verified_pairs(fallback_df, block, tiled_join))
        texts_df = hot_rows_df.filter(can_split).select(*texts_df.columns).distinct()
    return union_all(pair_dfs).distinct()
