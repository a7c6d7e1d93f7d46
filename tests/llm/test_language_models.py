"""Tests for PPM and unigram scoring against pure-Python reference models."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from starforge.llm.ppm import PpmModel
from starforge.llm.scoring import score_documents
from starforge.llm.unigram import UnigramModel
from starforge.operators.frames import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

TRAINING_ROWS = [*EDGE_CASE_ROWS[:12], *((100 + n, prose(n, 40)) for n in range(60))]
SCORING_ROWS = [
    *EDGE_CASE_ROWS,
    (50, prose(999, 80)),
    (51, "Zq~ never seen"),
    (52, "tied twin row"),
]


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def fit_reference_ppm(rows, order):
    def extract_ngrams(text):
        data = b"\xff" * order + to_lowercase_bytes(text) + b"\xff"
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    trie = defaultdict(Counter)
    for context, symbol in (
        ngram for _, text in rows for ngram in extract_ngrams(text)
    ):
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1

    @cache
    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                s: n for s, n in trie[context[start:]].items() if s not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*ngram)) for ngram in extract_ngrams(text)
    )


def fit_reference_unigram(rows):
    def tokenize(text):
        return [*to_lowercase_bytes(text).split(), None]

    counts = Counter(token for _, text in rows for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    return lambda text: (
        len(tokenize(text)),
        sum(token in counts for token in tokenize(text)),
        sum(math.log10((counts[token] + 0.5) / total) for token in tokenize(text)),
    )


@pytest.mark.parametrize(
    ("training", "order", "broadcast_items"),
    [
        (TRAINING_ROWS, 4, 500_000),
        (TRAINING_ROWS, 2, 300),
        (TRAINING_ROWS, 6, 0),
        ([], 4, 500_000),
    ],
)
def test_scores_match_reference_models(spark, training, order, broadcast_items):
    docs = documents(spark, training)
    models = [UnigramModel(docs), PpmModel(docs, order)]
    scores_df = score_documents(documents(spark, SCORING_ROWS), models, broadcast_items)
    assert scores_df.columns == ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def sort_rows(rows):
        return sorted((str(doc_id), *metrics) for doc_id, *metrics in rows)

    unigram = fit_reference_unigram(training)
    ppm = fit_reference_ppm(training, order)
    expected = [(doc_id, *unigram(text), ppm(text)) for doc_id, text in SCORING_ROWS]
    for row, expected_row in zip(
        sort_rows(scores_df.collect()), sort_rows(expected), strict=True
    ):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_ppm_probabilities_sum_to_one_for_each_context(spark):
    contexts = [
        int.from_bytes(text) for text in (b"twin", b"qqin", b"~~~~", b"\xff" * 4)
    ]
    ngrams = [[context << 8 | symbol] for context in contexts for symbol in range(256)]
    scores_df = PpmModel(documents(spark, TRAINING_ROWS)).values(
        create_small_dataframe(spark, ngrams, "item long")
    )
    totals = Counter()
    for ngram, score in scores_df.collect():
        totals[ngram >> 8] += 10**score
    assert totals == pytest.approx(dict.fromkeys(contexts, 1.0))


def test_held_out_text_scores_higher_than_reversed_text(spark):
    text = prose(777, 200)
    model = PpmModel(documents(spark, TRAINING_ROWS))
    docs = documents(spark, enumerate([text, text[::-1]]))
    scores = dict(score_documents(docs, [model]).collect())
    assert scores[0] > 0.8 * scores[1]
    assert score_documents(documents(spark, []), [model]).isEmpty()
