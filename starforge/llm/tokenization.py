"""Tokenization with a ``tokenizers`` vocabulary file, caching token ids per distinct word.

Texts are split before each space that follows a non-whitespace character, and before each period or
comma that follows a letter. Byte-level and word-level tokenizers never merge across these
boundaries, so concatenating the pieces' token ids gives those of the full text, and most pieces are
cache hits. If a probe text shows that a tokenizer behaves differently, texts are encoded unsplit.
"""

import os
from dataclasses import dataclass, field
from functools import cache, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starforge.llm.tasks import to_binary_array, to_bytes_and_offsets

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 64 << 20
_MARKER = " ^"
_PROBE_TEXT = "It's one of the 1,234 tests,  in New York: é ü 中 文 !\n\n  x = y\t z . "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, shipped with each task, and its end-of-document id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(
        cls, name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load the file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the largest token id that ``encode`` can produce."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@cache
def _build_whitespace_end_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x3001))):
        *prefix, last_byte = character.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, from 0 to ``len(data)``, that are safe split points."""
    is_boundary = np.zeros(len(data) + 1, bool)
    follows_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:-1] = follows_letter & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    spaces = np.flatnonzero(data[2:] == ord(" "))
    is_boundary[2:][spaces] = ~_build_whitespace_end_table()[
        data[spaces], data[1:][spaces]
    ]
    return is_boundary


class _CachingEncoder:
    """A tokenizer with a size-limited cache of encoded words."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.large_binary())
        self._by_word = True
        self._marker, expected_ids = self._plain_ids([_MARKER, _PROBE_TEXT])
        self._by_word = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        self._words = self._ids = self._words[:0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = (
            _word_start_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        ids, word_offsets = to_bytes_and_offsets(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct ``words``, evicting all others if the cache is full."""
        # Build the hash table on the few requested words, not the many cached, to keep it small.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = (
            self._encode_each(misses[i : i + 1024]) for i in range(0, len(misses), 1024)
        )
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._words = pa.concat_arrays([self._words, misses])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = words, ids
        return ids

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode each word, joining words with a delimiter to amortize per-call overhead."""
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        if self._by_word and len(self._marker) == 1:
            can_join = [b[0] == " " and not a[-1].isspace() for a, b in pairwise(texts)]
            bounds = [0, *(np.flatnonzero(np.logical_not(can_join)) + 1), len(texts)]
            runs = self._plain_ids(
                [_MARKER.join(texts[a:b]) for a, b in pairwise(bounds)]
            )
            ids = np.fromiter(
                chain.from_iterable(run + self._marker for run in runs), ID_TYPE
            )
            marker_indices = np.flatnonzero(ids == self._marker[0])
            if len(marker_indices) == len(texts):
                offsets = (
                    np.r_[0, marker_indices - np.arange(len(marker_indices))]
                    * ID_TYPE.itemsize
                )
                return to_binary_array(np.delete(ids, marker_indices), offsets)
        ids_per_word = self._plain_ids(texts)
        offsets = np.cumsum([0, *map(len, ids_per_word)]) * ID_TYPE.itemsize
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids_per_word), ID_TYPE), offsets
        )

    def _plain_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return this Python worker's shared encoder, so that its cache is reused across tasks."""
    return _CachingEncoder(definition)
