"""Near-duplicate detection with SimHash, using Golay-code join keys to find similar fingerprints.

Each fingerprint is split into three segments, and each segment is paired with the next. Within
Hamming distance 2, some segment matches exactly and the next differs in at most two bits, so the
raw first segment and the Golay keys of the second yield a shared 33-bit join key. Within distance
5, two segments differ in at most two bits each, so the Golay keys of both yield a shared 24-bit
join key. There are no false negatives.

Fingerprints are deduplicated before the join, so exact duplicates contribute a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import (
    ascii_words,
    deduplicate_documents,
    document_key,
    materialize,
    with_text_hash,
)
from starforge.llm.golay import WORD_BITS, with_codeword_indices
from starforge.llm.simhash import hamming_distance, simhash
from starforge.operators.components import find_connected_components
from starforge.operators.joins import lookup

MAX_DISTANCE = 5

# (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SimHash ``fingerprint`` of each text's shingles.

    Repeated shingles count once per occurrence. A text with fewer than ``shingle_words`` words is
    a single shingle, and a text with no words has fingerprint 0.
    """
    words_df = with_text_hash(docs).select(
        "doc_id", "text_hash", ascii_words(F.col("text")).alias("words")
    )
    num_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))

    def hash_shingle(start: Column) -> Column:
        shingle = F.concat_ws(
            " ", *[F.get("words", start + i) for i in range(shingle_words)]
        )
        return F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0)

    return simhash(words_df, ["doc_id", "text_hash"], num_shingles, hash_shingle)


def _segment(index: int) -> Column:
    bit_offset, width = _SEGMENTS[index % len(_SEGMENTS)]
    return F.shiftrightunsigned("fingerprint", bit_offset).bitwiseAND((1 << width) - 1)


def find_similar_fingerprint_pairs(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return all fingerprint pairs within Hamming distance ``max_distance``.

    Each pair is ordered so that ``one`` < ``other``. The result may contain duplicates.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys cover distances from 0 to {MAX_DISTANCE} bits")
    segment_pairs = [
        F.struct(
            F.lit(index).cast("long").alias("pairing"),
            _segment(index).alias("first"),
            _segment(index + 1).alias("second"),
        )
        for index in range(len(_SEGMENTS))
    ]
    df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .select("*", F.inline(F.array(*segment_pairs)))
    )
    df = with_codeword_indices(df, "second")
    if max_distance > 2:
        df = with_codeword_indices(df, "first")
    join_key = (
        F.shiftleft("pairing", 2 * WORD_BITS)
        + F.shiftleft("first", WORD_BITS)
        + F.col("second")
    )
    keyed_df = df.select(join_key, "fingerprint")
    left, right = F.col("one"), F.col("other")
    return (
        keyed_df.toDF("key", "one")
        .join(keyed_df.toDF("key", "other"), "key")
        .filter((left < right) & (hamming_distance(left, right) <= max_distance))
        .drop("key")
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the group's smallest id)
    and ``is_first`` (true for the group's representative document).

    Rows with the same id and text are one document and produce one row. Texts with no words,
    including empty and null texts, form a single group. A document with a null id is matched as
    usual, but is the representative only if all ids in its group are null. Ties between different
    texts with the same id are broken by text hash.
    """
    fingerprints_df = materialize(fingerprints(docs, shingle_words), "fingerprints")
    components = find_connected_components(
        find_similar_fingerprint_pairs(fingerprints_df, max_distance)
    )
    grouped = lookup(
        fingerprints_df,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    grouped = grouped.withColumn("root", F.coalesce("root", "fingerprint"))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash"
    )
    representatives = grouped.groupBy("root").agg(F.min(sort_key).alias("first"))
    return lookup(grouped, representatives, "root").select(
        *fingerprints_df.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``group_near_duplicates``."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    representatives = groups.filter("is_first").select(document_key())
    return (
        deduplicate_documents(docs)
        .join(representatives, "document", "left_semi")
        .select("row.*")
    )
