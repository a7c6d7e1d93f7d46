"""An inverted index from byte trigrams to the documents that contain them.

The index is a table split into segments, each covering a couple of megabytes of documents. Each row
is a posting list: the positions of the documents in one segment that contain one trigram. Building
the index therefore needs no shuffle, and posting lists stay short even for frequent trigrams.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import select_id_and_text, materialize
from starforge.llm.tasks import Batches, map_texts, to_bytes_and_offsets
from starforge.llm.trigram_query import AllOf, Query, trigrams_in

_INDEX_SCHEMA = "segment long, trigram int, postings array<int>, keys array<long>"
# Sentinel trigram for the row that stores a segment's document keys instead of postings.
_DIRECTORY_TRIGRAM = -1


def index_key() -> Column:
    """Return a document's index key. On a hash collision, both documents become candidates."""
    return F.xxhash64("doc_id", "text")


def _build_postings(texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct trigrams in ``texts`` and a posting list of text positions for each."""
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    byte_values = data.astype(np.int32)
    trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    pairs = (trigrams.astype(np.int64) << 32 | text_indices[2:])[
        text_indices[:-2] == text_indices[2:]
    ]
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    trigrams = (pairs >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(trigrams, prepend=-1))
    postings = pa.ListArray.from_arrays(
        np.r_[starts, len(pairs)], pairs.astype(np.int32)
    )
    return trigrams[starts], postings


def _index_segments(batches: Batches) -> Batches:
    for segment, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        trigrams, postings = _build_postings(batch["text"])
        keys = pa.ListArray.from_arrays([0, len(batch)], batch["key"])
        yield pa.record_batch(
            {
                "segment": np.full(len(trigrams) + 1, segment),
                "trigram": np.r_[_DIRECTORY_TRIGRAM, trigrams].astype(np.int32),
                "postings": pa.concat_arrays([pa.nulls(1, postings.type), postings]),
                "keys": pa.concat_arrays([keys, pa.nulls(len(trigrams), keys.type)]),
            }
        )


def build_index(docs: DataFrame) -> DataFrame:
    """Build a trigram index over all texts. Save the result to reuse it for other patterns."""
    keyed_docs = select_id_and_text(docs).select(index_key().alias("key"), "text")
    return materialize(
        map_texts(keyed_docs, _index_segments, _INDEX_SCHEMA), "trigram-index"
    )


def _matching_positions(query: Query) -> Column:
    if isinstance(query, int):
        return F.coalesce(F.col("postings")[query], F.array().cast("array<int>"))
    combine = F.array_intersect if isinstance(query, AllOf) else F.array_union
    return reduce(combine, map(_matching_positions, query.terms))


def search(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each matching document's ``key`` and the ids of the ``queries`` it matches.

    ``queries`` must be non-empty, and each query must require at least one trigram.
    """
    query_trigrams = set().union(*map(trigrams_in, queries.values()))
    segments = (
        index.filter(F.col("trigram").isin(_DIRECTORY_TRIGRAM, *query_trigrams))
        .groupBy("segment")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "postings"))).alias(
                "postings"
            ),
            F.first("keys", ignorenulls=True).alias("keys"),
        )
    )

    def find_matches(query_id: int) -> Column:
        return F.transform(
            _matching_positions(queries[query_id]),
            lambda pos: F.struct(
                F.col("keys")[pos].alias("key"), F.lit(query_id).alias("query")
            ),
        )

    matches = segments.select(F.inline(F.concat(*map(find_matches, queries))))
    return matches.groupBy("key").agg(F.collect_set("query").alias("queries"))
