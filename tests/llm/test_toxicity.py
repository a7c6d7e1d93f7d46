"""Tests for the toxicity tagger. The insults here are made-up words."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from starforge.llm.crf import forward_backward
from starforge.llm.toxicity import drop_toxic, score_toxicity
from starforge.llm.toxicity_training import SampleLimit, fit_on_documents, fit_on_spans
from starforge.operators.frames import create_small_dataframe
from tests.llm.corpora import COLLIDING_COLUMNS, EDGE_CASE_ROWS, documents, prose

INSULTS = [
    "zorx",
    "quaxwit",
    *(f"vyxjo{suffix}" for suffix in ["ba", "le", "ru", "ti", "ms"]),
]


def generate_labelled_text(doc_id):
    rng = random.Random(doc_id)
    words = prose(doc_id, 60).split()
    for _ in range(rng.randint(1, 4) if doc_id % 5 == 0 else 0):
        words.insert(rng.randrange(61), rng.choice(INSULTS))
    return " ".join(words)


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_labelled_text(doc_id)) for doc_id in range(100, 900)),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 900)]
    labels += [
        (None, 1),
        (1, 1),
        (2, 0),
        (4, None),
        (7, 0),
        (7, 0),
        (100, 1),
        (5000, 1),
    ]
    return fit_on_documents(
        documents(spark, rows), create_labels_df(spark, labels), SampleLimit(400)
    )


@pytest.mark.parametrize("seed", range(10))
def test_forward_backward_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    chains = [rng.normal(0, 3, n) for n in (1, 8, 2, 5)]
    transitions = rng.normal(0, 3, (2, 2))
    node_marginals, edge_marginals = [], []
    for emissions in chains:
        paths = np.array(list(product([0, 1], repeat=len(emissions))))
        transition_scores = [
            sum(transitions[pair] for pair in pairwise([0, *tags, 0])) for tags in paths
        ]
        weights = np.exp(paths @ emissions + transition_scores)
        node_marginals += [*(weights @ paths / weights.sum())]
        edge_marginals += [
            0,
            *(weights @ (paths[:, 1:] * paths[:, :-1]) / weights.sum()),
        ]
    is_first = np.concatenate([np.arange(len(emissions)) == 0 for emissions in chains])
    actual = forward_backward(np.concatenate(chains), is_first, transitions)
    assert np.allclose(actual, [node_marginals, edge_marginals], atol=1e-9)


def test_classifies_held_out_documents_accurately(spark, model):
    rows = [(doc_id, generate_labelled_text(doc_id)) for doc_id in range(1000, 1400)]
    predictions = score_toxicity(documents(spark, rows), model).collect()
    assert sum(
        (row.score >= 0.3) == (row.doc_id % 5 == 0) for row in predictions
    ) >= 0.99 * len(rows)


def test_spans_locate_toxic_words_across_full_text(spark, model):
    texts = [
        "😀 “ZORX, quaxwit” déjà vyxjonew!",
        "zorx",
        prose(1, 100_000) + " quaxwit",
    ]
    predictions = score_toxicity(
        documents(spark, enumerate(texts)).coalesce(1), model
    ).collect()
    span_texts = {
        d: [texts[d][start:end] for start, end in spans] for d, _, spans in predictions
    }
    assert span_texts == {0: ["ZORX, quaxwit", "vyxjonew"], 1: ["zorx"], 2: ["quaxwit"]}


def test_edge_case_rows_are_scored_independently(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, "a zorx"), (7, "you quaxwit")])
    non_toxic_rows = Counter(map(tuple, drop_toxic(docs, model).collect()))
    assert non_toxic_rows == Counter(
        (*row, *COLLIDING_COLUMNS) for row in EDGE_CASE_ROWS
    )
    blank_scores_df = score_toxicity(docs, model).filter("doc_id BETWEEN 1 AND 3")
    assert sorted(blank_scores_df.collect()) == [(1, 0, []), (2, 0, []), (3, 0, [])]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_fit_on_spans_learns_context_dependent_toxicity(spark):
    texts = [f"{'zorx' if n % 2 else 'nice'} face {prose(n, 20)}" for n in range(200)]
    spans = [(n, [{"start": 0, "end": 9}] * (n % 2)) for n in range(200)]
    labels_df = create_small_dataframe(
        spark, spans, "doc_id long, spans array<struct<start: int, end: int>>"
    )
    tagger = fit_on_spans(documents(spark, enumerate(texts)), labels_df)
    scores_df = score_toxicity(
        documents(spark, [(1, "a zorx face it"), (2, "a kind face it")]), tagger
    )
    assert {row.doc_id: row.spans for row in scores_df.collect()} == {
        1: [(2, 11)],
        2: [],
    }


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 0), (5, 0)], [(1, 1), (3, 0)]])
def test_drops_nothing_when_training_data_is_missing_a_class(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = fit_on_documents(docs, create_labels_df(spark, labels))
    assert drop_toxic(docs, model).count() == len(EDGE_CASE_ROWS)


def test_training_on_sample_runs_on_executor(spark, monkeypatch):
    # The patch only affects the driver process; Python workers import the library separately.
    monkeypatch.setattr("starforge.llm.toxicity_training.fit_chain", None)
    rows = [(n, prose(n, 30) + " zorx" * (n % 2)) for n in range(200)]
    labels_df = create_labels_df(spark, [(n, n % 2) for n, _ in rows])
    docs = documents(spark, rows)
    non_toxic_rows = drop_toxic(docs, fit_on_documents(docs, labels_df)).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == list(range(0, 200, 2))
