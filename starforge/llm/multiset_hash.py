"""Document fingerprints that ignore paragraph order and support incremental updates.

See Bellare and Micciancio, "A New Paradigm for Collision-free Hashing" (1997). SHAKE-128 hashes
each paragraph to a vector of signed 16-bit integers, and a fingerprint is the sum of these vectors
modulo 2^32, an ``array<int>``. Inserting a paragraph adds its vector and deleting it subtracts it.

A paragraph is a non-blank line with surrounding ASCII whitespace stripped. Texts with the same
multiset of paragraphs have the same fingerprint; empty and null texts hash to all zeros.
All public functions except ``sum_fingerprints`` return column expressions that are evaluated per
row, independently of other rows and columns.
"""

from collections import Counter
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import ship_library

LANES = 128

_PARAGRAPHS_PER_BATCH = 4096


def _split_paragraphs(text: pa.Scalar) -> list[bytes]:
    lines = text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else []
    return [paragraph for paragraph in map(bytes.strip, lines) if paragraph]


def _compute_hash_deltas(before: pa.Array, after: pa.Array) -> pa.Array:
    deltas = np.zeros((len(after), LANES), np.int64)
    for delta, old_text, new_text in zip(deltas, before, after):
        count_diffs = Counter(_split_paragraphs(new_text))
        count_diffs.subtract(_split_paragraphs(old_text))
        changes = [item for item in count_diffs.items() if item[1]]
        for start in range(0, len(changes), _PARAGRAPHS_PER_BATCH):
            paragraphs, counts = zip(*changes[start : start + _PARAGRAPHS_PER_BATCH])
            vectors = b"".join(
                shake_128(paragraph).digest(2 * LANES) for paragraph in paragraphs
            )
            delta += np.array(counts) @ np.frombuffer(vectors, "<i2").reshape(-1, LANES)
    offsets = np.arange(len(after) + 1) * LANES
    return pa.ListArray.from_arrays(offsets, deltas.astype(np.int32).ravel())


def change(before: Column, after: Column) -> Column:
    """Compute the fingerprint delta for an edit, hashing only inserted and deleted paragraphs."""
    ship_library(SparkSession.active())
    return F.arrow_udf(_compute_hash_deltas, "array<int>")(before, after)


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a full text of any length."""
    return change(F.lit(""), text)


def _wrap_to_int32(value: Column) -> Column:
    return F.shiftright(F.shiftleft(value, 32), 32).cast("int")


def add(left: Column, right: Column) -> Column:
    """Add two fingerprints to get the fingerprint of their combined paragraphs."""
    return F.zip_with(left, right, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def subtract(left: Column, right: Column) -> Column:
    """Return the fingerprint after removing the paragraphs of ``right`` from ``left``."""
    return F.zip_with(left, right, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def _dot_product(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' paragraph counts to about +/-0.09.

    The lanes are random projections of those counts and overflow only when a paragraph repeats
    over 65,000 times. Equal fingerprints have similarity 1, including those of empty texts.
    """
    cosine = F.try_divide(
        _dot_product(left, right),
        F.sqrt(_dot_product(left, left) * _dot_product(right, right)),
    )
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def as_hex(fingerprint_col: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    hex_lanes = F.transform(
        fingerprint_col, lambda lane: F.substring(F.hex(lane + F.lit(1 << 33)), -8, 8)
    )
    return F.lower(F.array_join(hex_lanes, ""))


def sum_fingerprints(df: DataFrame, key: Column, fingerprint_col: Column) -> DataFrame:
    """Sum fingerprints by ``key``, including null keys, into a ``fingerprint`` column.

    Two shards or corpora with equal sums contain the same paragraphs, in any order or grouping.
    """
    lanes = df.select(
        key.alias("key"), F.posexplode(fingerprint_col).alias("lane", "number")
    )
    lane_sums = lanes.groupBy("key", "lane").agg(
        _wrap_to_int32(F.sum("number")).alias("number")
    )
    sorted_lanes = F.array_sort(F.collect_list(F.struct("lane", "number")))
    return lane_sums.groupBy("key").agg(sorted_lanes["number"].alias("fingerprint"))
