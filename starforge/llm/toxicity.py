"""Document toxicity scoring and toxic span detection with a conditional random field (CRF).

``toxicity_training`` fits the model. This module computes each word's marginal probability of
being toxic. Inference runs map-side, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.crf import ChainModel
from starforge.llm.documents import text_or_empty
from starforge.llm.tasks import slice_texts_by_bytes
from starforge.llm.word_features import extract_word_features
from starforge.session import ship_library

TOXICITY_THRESHOLD = 0.3

_SPAN_MARGINAL_THRESHOLD = 0.5
# Exclude smaller marginals from the sum, or any sufficiently long text would score as toxic.
_EVIDENCE_MARGINAL_THRESHOLD = 0.1
_PREDICTION_SCHEMA = (
    "struct<score: double, spans: array<struct<start: long, end: long>>>"
)


def compute_calibration_features(
    marginals: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return one column per text: an intercept term and log1p of its expected toxic word count."""
    expected_counts = np.bincount(
        text_indices, marginals * (marginals >= _EVIDENCE_MARGINAL_THRESHOLD), num_texts
    )
    return np.stack([np.ones(num_texts), np.log1p(expected_counts)])


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the weights that map a text's calibration features to log odds."""

    chain: ChainModel
    calibration: np.ndarray

    def assess(self, texts: list[str]) -> pa.StructArray:
        """Predict the toxicity ``score`` and toxic ``spans`` of each text."""
        words = extract_word_features(texts)
        is_first = words.is_first
        marginals = self.chain.marginals(self.chain.scores(words.features), is_first)
        calibration_features = compute_calibration_features(
            marginals, words.text, len(texts)
        )
        scores = (calibration_features[1] > 0) / (
            1 + np.exp(-self.calibration @ calibration_features)
        )

        is_toxic = marginals >= _SPAN_MARGINAL_THRESHOLD
        continues_span = is_toxic & np.roll(is_toxic, 1) & ~is_first
        starts_span = is_toxic & ~continues_span
        ends_span = is_toxic & ~np.roll(continues_span, -1)
        spans = pa.ListArray.from_arrays(
            np.searchsorted(words.text[starts_span], np.arange(len(texts) + 1)),
            pa.StructArray.from_arrays(
                [words.start[starts_span], words.end[ends_span]], ["start", "end"]
            ),
        )
        return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        chunks = slice_texts_by_bytes(texts, 1 << 18)
        return pa.concat_arrays(
            [model.assess(texts[chunk].to_pylist()) for chunk in chunks]
        )

    ship_library(docs.sparkSession)
    return F.arrow_udf(predict_batch, _PREDICTION_SCHEMA)(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and toxic ``spans`` with ``start`` and ``end``.

    The score is the calibrated probability of a toxic label, given the text's marginals. A span is
    a run of words that are more likely toxic than not. Offsets are in code points, end-exclusive.

    Predictions depend only on the text. Each input row produces one output row, including
    duplicates and rows with a null id. A text with no word reaching the evidence threshold scores
    0, as does empty or null text. Long texts are not truncated.
    """
    prediction = _predict_toxicity(docs, model).alias("assessment")
    return docs.select(F.col("doc_id").cast("long"), prediction).select(
        "doc_id", "assessment.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows with a toxicity score below ``threshold``."""
    return docs.filter(_predict_toxicity(docs, model)["score"] < threshold)
