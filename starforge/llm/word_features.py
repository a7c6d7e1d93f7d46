"""Tokenize a batch of texts into words with offsets and hashed features."""

import sys
from collections.abc import Sequence
from functools import cache
from hashlib import shake_128
from typing import NamedTuple

import numpy as np

# Features are the full word and its stems (prefixes of these lengths). Each stem is hashed with and
# without the word length, which distinguishes its inflections from longer compounds.
STEM_LENGTHS = (4, 5, 6)

_POSITION_WEIGHTS = np.frombuffer(
    shake_128(b"place in word").digest(8 * 64), "<u8"
) | np.uint64(1)


class WordFeatures(NamedTuple):
    """Per-word arrays: source text index, code-point offsets in that text, and feature hashes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    @property
    def is_first(self) -> np.ndarray:
        """Boolean mask marking the first word of each text."""
        return np.diff(self.text, prepend=-1) != 0


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map each code point to its lowercase form, or to 0 if it is not alphanumeric."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    alnum_codes = np.flatnonzero(np.char.isalnum(characters))
    table = np.zeros(len(characters), np.uint32)
    table[alnum_codes] = [ord(chr(code).lower()[0]) for code in alnum_codes.tolist()]
    return table


def extract_word_features(texts: Sequence[str]) -> WordFeatures:
    """Extract offsets and case-insensitive features for each alphanumeric run in ``texts``."""
    code_points = np.frombuffer(" ".join(texts).encode("utf-32-le", "replace"), "<u4")
    chars = _build_lowercase_table()[code_points]
    start, end = (
        np.flatnonzero(np.diff(chars > 0, prepend=False, append=False)).reshape(-1, 2).T
    )
    lengths = end - start
    offsets = np.cumsum(lengths) - lengths

    # Cumulative sums of position-weighted code points give the hash of any word prefix.
    chars = chars[chars > 0]
    positions = np.arange(len(chars)) - offsets.repeat(lengths)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(
        _POSITION_WEIGHTS[positions & len(_POSITION_WEIGHTS) - 1] * chars, out=sums[1:]
    )
    prefix_lengths = [
        lengths,
        *(np.minimum(lengths, stem_length) for stem_length in STEM_LENGTHS),
    ]
    features = (
        sums[offsets[:, None] + np.stack(prefix_lengths, axis=1)] - sums[offsets, None]
    )
    features += np.arange(len(prefix_lengths), dtype=np.uint64)
    features = np.hstack(
        [features, features[:, 1:] + (lengths[:, None] << 8).astype(np.uint64)]
    )

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_id = np.arange(len(texts)).repeat(np.diff(np.searchsorted(start, text_starts)))
    return WordFeatures(
        text_id, start - text_starts[text_id], end - text_starts[text_id], features
    )
