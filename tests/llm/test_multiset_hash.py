from collections import Counter
from hashlib import shake_128
from struct import unpack

import pytest
from pyspark.sql import functions as F

from starforge.llm import multiset_hash as hashing
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


def reference_fingerprint(text):
    paragraphs = Counter(
        filter(None, map(bytes.strip, (text or "").encode().split(b"\n")))
    )
    vectors = [
        (unpack("<128h", shake_128(p).digest(256)), n) for p, n in paragraphs.items()
    ]
    return "".join(
        f"{sum(v[lane] * n for v, n in vectors) % 2**32:08x}" for lane in range(128)
    )


def of(text):
    return hashing.fingerprint(F.lit(text))


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def test_fingerprints_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, "wraps around\n" * 200_000),
        (31, prose(1, 9000).replace(" ", " 1\n")),
    ]
    hex_col = hashing.as_hex(hashing.fingerprint(F.col("text")))
    actual = documents(spark, rows).select("doc_id", hex_col).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (d, reference_fingerprint(text)) for d, text in rows
    )
    assert documents(spark, []).select(hex_col).collect() == []


def test_fingerprint_ignores_order_but_counts_duplicates(value):
    assert value(of("a\nb\nc") == of("c\r\n\r\n a\nb\n"))
    assert value(of("a\nb\nc") != of("a\nb\nc\na"))


def test_fingerprint_supports_incremental_insertions_and_deletions(value):
    repeated = "c\n" * 150_000
    delta = hashing.change(F.lit("a\nb\nb"), F.lit("b\nd\na"))
    assert value(hashing.add(of("a\nb\nb"), delta) == of("a\nb\nd"))
    assert value(
        hashing.add(of(repeated), of(repeated + "a")) == of(repeated * 2 + "a")
    )
    assert value(
        hashing.subtract(of(repeated * 2 + "a"), of(repeated)) == of(repeated + "a")
    )


@pytest.mark.parametrize("shared", [0, 10, 30, 40])
def test_cosine_similarity_estimates_fraction_of_shared_paragraphs(value, shared):
    left, right = (
        "\n".join(map(str, range(start, start + 40))) for start in (0, 40 - shared)
    )
    assert value(
        hashing.estimate_cosine_similarity(of(left), of(right))
    ) == pytest.approx(shared / 40, abs=0.2)


def test_cosine_similarity_of_empty_texts(value):
    assert value(hashing.estimate_cosine_similarity(of(""), of("\n"))) == 1
    assert value(hashing.estimate_cosine_similarity(of(""), of("a"))) == 0


def test_group_fingerprint_matches_fingerprint_of_concatenated_texts(spark):
    rows = [
        (1, "a\nb"),
        (1, "c"),
        (1, None),
        (2, "c\na"),
        (2, "b"),
        (None, "a"),
        (None, "a"),
    ]
    fingerprint_col = hashing.fingerprint(F.col("text"))
    sums_df = hashing.sum_fingerprints(
        documents(spark, rows), F.col("doc_id"), fingerprint_col
    )
    actual = dict(sums_df.select("key", hashing.as_hex(F.col("fingerprint"))).collect())
    concatenated = {1: "a\nb\nc", 2: "a\nb\nc", None: "a\na"}
    assert actual == {
        key: reference_fingerprint(text) for key, text in concatenated.items()
    }
