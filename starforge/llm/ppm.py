"""Prediction by partial matching (PPM): a pretrained byte-level model with escapes and exclusion.

See Moffat, "Implementing the PPM Data Compression Scheme" (1990). A byte is coded in the longest
context in which it was observed. Each longer observed context emits an escape, weighted by the
number of distinct bytes it predicts (method C), and those bytes are excluded from shorter contexts.

The trie is stored as a table of n-gram counts over the training corpus, with each n-gram packed
into an integer whose least significant byte is the predicted byte. All contexts of two or more
bytes on a backoff path end in the same two bytes, so each such branch is built and queried in a
single task. Orders 0 and 1 need at most 65,536 counts and are sent to every task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starforge.llm.scoring import count_items
from starforge.llm.tasks import to_bytes_and_offsets
from starforge.session import get_shuffle_partitions

# Marks the end of a text and pads the context before its start. This byte never occurs in UTF-8.
BOUNDARY_SYMBOL = 0xFF
ALPHABET_SIZE = 256

_NGRAMS_PER_SHARD = 200_000


def _grams(texts: pa.Array, order: int) -> pa.ListArray:
    """Return each text's n-grams: every byte and the end marker, with ``order`` context bytes."""
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    starts = offsets + np.arange(len(offsets))
    terminated = np.insert(data, offsets[1:], BOUNDARY_SYMBOL)
    padded = np.concatenate([np.zeros(7, np.uint8), terminated])
    ngrams = np.ndarray(len(terminated), ">i8", padded, strides=(1,)).astype(np.int64)
    for context_length in range(order):
        positions = starts[:-1] + context_length
        ngrams[positions[positions < starts[1:]]] |= -1 << 8 * (context_length + 1)
    ngrams &= ALPHABET_SIZE ** (order + 1) - 1
    return pa.ListArray.from_arrays(starts, ngrams)


def _find_key_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is missing."""
    positions = np.searchsorted(sorted_keys, query_keys)
    return np.where(np.append(sorted_keys, -1)[positions] == query_keys, positions, -1)


class _Level:
    """Trie nodes for one context length. Count arrays end in a 0 sentinel for missing keys."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, shorter: "_Level | None" = None
    ):
        self.shorter = shorter
        self._mask = (shorter._mask << 8 if shorter else 0) | ALPHABET_SIZE - 1
        self._grams, ngram_indices = np.unique(ngrams & self._mask, return_inverse=True)
        self._counts = np.bincount(ngram_indices, counts, len(self._grams) + 1)
        self._contexts, node_indices = np.unique(self._grams >> 8, return_inverse=True)
        sum_by_node = partial(
            np.bincount, node_indices, minlength=len(self._contexts) + 1
        )
        self._symbols = sum_by_node()
        self._totals = sum_by_node(self._counts[:-1])
        self._excluded_below = sum_by_node(
            shorter._count(self._grams) if shorter else None
        )

    def _count(self, ngrams: np.ndarray) -> np.ndarray:
        return self._counts[_find_key_indices(self._grams, ngrams & self._mask)]

    def probabilities(
        self, ngrams: np.ndarray, num_excluded=0, excluded_total=0
    ) -> np.ndarray:
        """Return each n-gram's last-byte probability, excluding bytes seen in a longer context."""
        node_indices = _find_key_indices(self._contexts, (ngrams & self._mask) >> 8)
        num_symbols = self._symbols[node_indices] - num_excluded
        total_weight = np.maximum(
            self._totals[node_indices] - excluded_total + num_symbols, 1
        )
        probs = self._count(ngrams) / total_weight
        is_escape = probs == 0
        node_indices = node_indices[is_escape]
        if self.shorter:
            backoff_probs = self.shorter.probabilities(
                ngrams[is_escape],
                self._symbols[node_indices],
                self._excluded_below[node_indices],
            )
        else:
            backoff_probs = 1 / (ALPHABET_SIZE - self._symbols[node_indices])
        # A context with no symbols left after exclusion escapes with probability 1.
        probs[is_escape] = (np.maximum(num_symbols, 1) / total_weight)[
            is_escape
        ] * backoff_probs
        return probs


def _build_next_level(
    level: _Level | None, counts: pa.Table, num_levels: int
) -> _Level:
    for _ in range(num_levels):
        level = _Level(counts["item"].to_numpy(), counts["count"].to_numpy(), level)
    return level


class PpmModel:
    """A PPM model over the UTF-8 bytes of the training texts, with ASCII letters lowercased.

    Contexts are up to ``order`` bytes long. The ``score`` measure is the log10 probability of a
    text including its end marker, so the code length in bits is ``-score / log10(2)``. With no
    training data, the distribution over bytes is uniform.
    """

    def __init__(self, train_docs: DataFrame, order: int = 4):
        if not 2 <= order <= 6:
            raise ValueError("the order must be from 2 to 6")
        self.order = order
        self.split = partial(_grams, order=order)
        self.counts = count_items(train_docs, self.split, "long")
        bigrams = self.counts.groupBy((F.col("item") % ALPHABET_SIZE**2).alias("item"))
        self._trunk = _build_next_level(
            None, bigrams.agg(F.sum("count").alias("count")).toArrow(), 2
        )
        self._shards = max(
            self.counts.count() // _NGRAMS_PER_SHARD,
            get_shuffle_partitions(train_docs.sparkSession),
        )

    def _by_branch(self, ngrams: DataFrame) -> GroupedData:
        branch = F.shiftright("item", 8) % ALPHABET_SIZE**2
        shard = F.pmod(F.xxhash64(branch), F.lit(self._shards)).alias("shard")
        return ngrams.select(
            shard, *[F.col(c).alias(c) for c in ngrams.columns]
        ).groupBy("shard")

    def values(self, items: DataFrame) -> DataFrame:
        """Return the log10 probability of each distinct n-gram's last byte given its context."""
        base_level = self._trunk
        num_levels = self.order - 1

        def score_shard(counts: pa.Table, query_items: pa.Table) -> pa.Table:
            ngrams = query_items["item"].to_numpy()
            probs = _build_next_level(base_level, counts, num_levels).probabilities(
                ngrams
            )
            return pa.table({"item": ngrams, "score": np.log10(probs)})

        cogrouped = self._by_branch(self.counts).cogroup(self._by_branch(items))
        return cogrouped.applyInArrow(score_shard, "item long, score double")
