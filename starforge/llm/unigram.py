"""A smoothed unigram model, used as the baseline for language model scores."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.scoring import count_items


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words. An appended space yields an empty end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


class UnigramModel:
    """Unigram counts over the ASCII-lowercased training texts, with one end token per text.

    The metrics are ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (log10
    probability with additive ``smoothing`` over the vocabulary plus one unknown token).
    """

    split = staticmethod(_tokenize)

    def __init__(self, train_df: DataFrame, smoothing: float = 0.5):
        self.counts = count_items(train_df, _tokenize, "string")
        token_count, self.distinct_tokens = self.counts.agg(
            F.sum("count"), F.count("*")
        ).first()
        self.tokens = token_count or 0
        self._smoothing = smoothing

    def values(self, items: DataFrame) -> DataFrame:
        """Return each distinct token's contribution to the metrics."""
        count = F.coalesce("count", F.lit(0))
        smoothed_total = self.tokens + self._smoothing * (self.distinct_tokens + 1)
        return items.join(self.counts, "item", "left").select(
            "item",
            F.lit(1).cast("long").alias("n_tokens"),
            (count > 0).cast("long").alias("n_known"),
            F.log10((count + self._smoothing) / smoothed_total).alias("base_score"),
        )
