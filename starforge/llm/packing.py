"""Cost-balanced packing of documents into training sequences.

With attention masked at document boundaries, a sequence holding one long document costs more than
one holding many short documents, and each training step waits for its most expensive sequence.
Documents are therefore assigned longest first, each to the lowest-cost sequence it fits in.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import select_id_and_text
from starforge.llm.tokenization import Vocabulary
from starforge.session import ship_library

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of n tokens: ``linear * n + quadratic * n * n``.

    A transformer with hidden size d uses 24 d^2 n FLOPs in its dense layers and 4 d n^2 in
    attention. The defaults match that ratio for a hidden size of 2048.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, num_tokens):
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of a document, placed at ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def assign_to_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> Iterator[Piece]:
    """Assign documents of the given lengths to the fewest sequences that can hold their tokens.

    A document that fits in no sequence is split: it fills the sequence with the most free space
    and the remainder is requeued. Ties are broken by lowest document and sequence index.
    """
    queue = [
        (-length, doc_index, 0) for doc_index, length in enumerate(lengths) if length
    ]
    heapq.heapify(queue)
    # Lengths are non-increasing, so a sequence with room for one document fits any later one.
    fill_heap = [
        (0, 0.0, seq_index) for seq_index in range(-(-sum(lengths) // capacity))
    ]
    candidate_heap: list[tuple[float, int, int]] = []
    while queue:
        neg_length, doc_index, start = heapq.heappop(queue)
        length = -neg_length
        while fill_heap and fill_heap[0][0] + length <= capacity:
            seq_length, seq_cost, seq_index = heapq.heappop(fill_heap)
            heapq.heappush(candidate_heap, (seq_cost, seq_index, seq_length))
        if candidate_heap:
            seq_cost, seq_index, seq_length = heapq.heappop(candidate_heap)
        else:
            seq_length, seq_cost, seq_index = heapq.heappop(fill_heap)
            length = capacity - seq_length
            heapq.heappush(queue, (neg_length + length, doc_index, start + length))
        yield Piece(doc_index, start, length, seq_index, seq_length)
        heapq.heappush(
            fill_heap, (seq_length + length, seq_cost + cost(length), seq_index)
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = 3 << 20,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (within the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence), ``cost`` and ``ids``
    (little-endian 32-bit integers). Sequence ids are unique but not consecutive.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, and each pool is
    packed independently. This takes one shuffle, mixes the sources, leaves less than one sequence
    of padding per pool, and makes the result independent of the input partitioning.

    An empty or null text encodes to just the end token, and long texts are split into as many
    pieces as needed. Duplicate rows and rows with a null id are packed as usual. Documents of
    equal length are ordered by id, then text.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = select_id_and_text(docs)
    # Add a fixed overhead per row so that a pool's row count is bounded even with empty texts.
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    pool_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(total_bytes // pool_bytes + 1))

    def pack_pool(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, offsets = vocabulary.encode(table["text"].combine_chunks())
        lengths = np.diff(offsets)
        pieces = Piece(
            *np.array(list(assign_to_sequences(lengths.tolist(), capacity, cost))).T
        )
        piece_starts = offsets[pieces.document] + pieces.start
        return pa.table(
            {
                "doc_id": table["doc_id"].take(pieces.document),
                "start": pieces.start,
                "length": pieces.length,
                "doc_tokens": lengths[pieces.document],
                "sequence_id": (key[0].as_py() << _SEQUENCE_BITS) + pieces.sequence,
                "offset": pieces.offset,
                "cost": cost(pieces.length.astype(float)),
                "ids": [
                    token_ids[i : i + n].tobytes()
                    for i, n in zip(piece_starts, pieces.length)
                ],
            }
        )

    ship_library(docs.sparkSession)
    return (
        texts.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )
