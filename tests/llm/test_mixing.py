from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import mixing, recipe
from starforge.llm.mixing import CorpusTokenCounts, rake
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import to_row_multiset, get_executed_plan

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": {"0": 1, "1": 1, "2": 2},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus skewed towards one source, with language correlated with source."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(id % 7 < if(id % 10 < 7, 6, 3), 'en', 'fr') AS lang",
        "id % 3 AS topic",
        "1 + id % 11 * (1 + id % 3) AS tokens",
    )


@pytest.fixture(scope="module")
def census(corpus):
    return CorpusTokenCounts(
        corpus, {name: F.col(name) for name in TARGETS}, F.col("tokens")
    )


def sum_tokens_by(df, dimension, tokens_col="tokens"):
    return Counter(
        dict(
            df.groupBy(F.col(dimension).cast("string")).agg(F.sum(tokens_col)).collect()
        )
    )


def test_raking_matches_marginals_and_preserves_odds_ratio():
    cells = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    tokens = np.array([900.0, 100, 200, 300])
    probabilities, gap = rake(
        cells, tokens, [np.array([50.0, 50]), np.array([30.0, 70])]
    )
    a, b, c, d = probabilities * tokens
    assert gap <= 1e-6
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((50, 30, 13.5), rel=1e-4)


def test_sample_matches_target_proportions_in_all_dimensions(corpus, census):
    mixture = census.calibrate(TARGETS, 0.3)
    probabilities_df = mixture.draw(corpus).select("row.*", "probability")
    sample_df = mixture.sample(corpus)
    budget = 0.3 * sum_tokens_by(corpus, "lang").total()
    for dimension, weights in TARGETS.items():
        quotas = {
            value: budget * w / sum(weights.values()) for value, w in weights.items()
        }
        expected = sum_tokens_by(
            probabilities_df, dimension, F.col("tokens") * F.col("probability")
        )
        assert expected == pytest.approx(quotas, rel=1e-4)
        assert sum_tokens_by(sample_df, dimension) == pytest.approx(quotas, rel=0.05)
    assert "Exchange hashpartitioning" not in get_executed_plan(sample_df)
    assert to_row_multiset(sample_df) == to_row_multiset(
        mixture.sample(corpus.repartition(5))
    )
    assert to_row_multiset(sample_df) != to_row_multiset(mixture.sample(corpus, seed=1))


def test_sample_keeps_all_of_undersized_source_and_drops_unlisted_source(
    corpus, census
):
    sample_df = census.calibrate({"source": {"web": 1, "books": 9}}, 0.5).sample(corpus)
    before = sum_tokens_by(corpus, "source")
    after = sum_tokens_by(sample_df, "source")
    assert after["books"] == before["books"] and None not in after
    assert after.total() == pytest.approx(before.total() / 2, rel=0.02)


def test_tempered_targets_assign_weight_to_every_value(corpus, census):
    source_tokens = sum_tokens_by(corpus, "source")
    assert dict(census.tempered_targets(0.5)["source"].collect()) == pytest.approx(
        {source: tokens**0.5 for source, tokens in source_tokens.items()}
    )


def test_many_equal_sized_sources_get_equal_sampling_probability(spark):
    docs = spark.range(1000).selectExpr(
        "id doc_id", "'' text", "string(id) source", "'en' lang"
    )
    probabilities_df = recipe.build_tempered_mixture(docs, 0.6).draw(docs)
    assert [row.probability for row in probabilities_df.collect()] == pytest.approx(
        [0.6] * 1000
    )


def test_join_based_raking_matches_in_memory_and_upweights_rare_sources(
    spark, monkeypatch
):
    docs = spark.range(600).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE id % 300 WHEN 50 THEN NULL WHEN 60 THEN '' ELSE string(id % 300) END AS source",
        "id div 300 AS lang",
        "(1 + id % 300) * (20 + id % 7) AS tokens",
    )
    token_counts = CorpusTokenCounts(
        docs, {name: F.col(name) for name in ("source", "lang")}, F.col("tokens")
    )

    def compute_probabilities():
        mixture = token_counts.calibrate(token_counts.tempered_targets(), 0.3)
        assert mixture.gap <= 1e-6
        return mixture.draw(docs).select("row.*", "probability")

    in_memory = dict(compute_probabilities().select("doc_id", "probability").collect())
    monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", 0)
    join_based_df = compute_probabilities()
    assert dict(
        join_based_df.select("doc_id", "probability").collect()
    ) == pytest.approx(in_memory)

    source_tokens = sum_tokens_by(docs, "source")
    weighted_tokens = sum_tokens_by(
        join_based_df, "source", F.col("tokens") * F.col("probability")
    )
    scale = weighted_tokens["299"] / source_tokens["299"] ** 0.7
    assert weighted_tokens == pytest.approx(
        {s: min(n, scale * n**0.7) for s, n in source_tokens.items()}, rel=1e-3
    )
    assert weighted_tokens["0"] == pytest.approx(source_tokens["0"], rel=1e-3)


def test_conflicting_targets_are_reported(corpus, caplog):
    token_counts = CorpusTokenCounts(
        corpus, {"one": F.col("lang"), "other": F.col("lang")}, F.col("tokens")
    )
    mixture = token_counts.calibrate(
        {"one": {"en": 1, "fr": 1}, "other": {"en": 3, "fr": 1}}, 0.1
    )
    assert mixture.gap == pytest.approx(0.25) and "cannot all hold" in caplog.text


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, None), (2, "")], []])
def test_full_token_budget_keeps_all_edge_case_rows(spark, rows):
    metadata_cols = {
        "source": F.col("doc_id").cast("string"),
        "lang": F.lit(None).cast("string"),
    }
    docs = documents(spark, rows).withColumns(metadata_cols)
    assert to_row_multiset(
        recipe.build_tempered_mixture(docs, 1.0).sample(docs)
    ) == to_row_multiset(docs)
