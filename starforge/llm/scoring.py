"""Document scoring with count-based language models that may not fit on a single machine.

A model splits a text into items (words or byte n-grams), and each measure is a sum over those
items. Values for a bounded number of frequent items are broadcast, so nearly all of the text,
including every hot key, is scored map-side. The remaining items are joined to the model. Both
paths produce the same values.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import select_id_and_text, materialize
from starforge.llm.tasks import Batches, map_texts
from starforge.operators.frames import union_all
from starforge.operators.joins import lookup

Splitter = Callable[[pa.Array], pa.ListArray]

_MAX_BROADCAST_BYTES = 64


class CountModel(Protocol):
    """Interface for count-based language models.

    ``counts`` holds the ``count`` of each training ``item``. ``split`` must return at least one
    item per text.
    """

    counts: DataFrame
    split: Splitter

    def values(self, items: DataFrame) -> DataFrame:
        """Return each distinct ``item``, seen or unseen, with its contribution to each measure."""


def count_items(docs: DataFrame, split: Splitter, item_type: str) -> DataFrame:
    """Return a materialized table with the ``count`` of each ``item`` across all texts."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            batch_counts = pc.value_counts(split(batch["text"]).flatten())
            yield pa.record_batch(batch_counts.flatten(), names=["item", "count"])

    partial_counts = map_texts(
        select_id_and_text(docs).select("text"),
        count_per_batch,
        f"item {item_type}, count long",
    )
    return materialize(
        partial_counts.groupBy("item").agg(F.sum("count").alias("count")), "item-counts"
    )


def _select_frequent_items(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` short items, taking whole log-frequency buckets from highest down."""
    counts = counts.filter(
        F.octet_length(F.col("item").cast("string")) <= _MAX_BROADCAST_BYTES
    )
    count_bucket = F.floor(2 * F.log2("count"))
    for bucket, num_items in sorted(
        counts.groupBy(count_bucket).count().collect(), reverse=True
    ):
        limit -= num_items
        if limit < 0:
            return counts.filter(count_bucket > bucket).select("item")
    return counts.select("item")


def _sum_known_measures(items: pa.ListArray, lookup_table: pa.Table) -> list[pa.Array]:
    """Return each text's measure sums for items in ``lookup_table``, then its unmatched items."""
    flat_items = items.flatten()
    offsets = items.offsets.to_numpy()
    indices = (
        pc.index_in(flat_items, lookup_table["item"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    sums = [
        pa.array(
            np.add.reduceat(np.append(values.to_numpy(), 0)[indices], offsets[:-1])
        )
        for values in lookup_table.drop_columns("item").columns
    ]
    unmatched = np.flatnonzero(indices < 0)
    return [
        *sums,
        pa.ListArray.from_arrays(
            np.searchsorted(unmatched, offsets), flat_items.take(unmatched)
        ),
    ]


def score_documents(
    docs: DataFrame, models: Sequence[CountModel], broadcast_items: int = 500_000
) -> DataFrame:
    """Return ``doc_id`` and the measures of all ``models``, using a single pass over the texts.

    Produces one output row per input row, including duplicates and rows with a null id. An empty
    or null text is scored as just the end marker, and long texts are not truncated.
    ``broadcast_items`` caps the number of items broadcast per model and does not affect the result.
    """
    lookup_dfs = [
        model.values(_select_frequent_items(model.counts, broadcast_items))
        for model in models
    ]
    fields, measures = {"doc_id": "long"}, []
    for i, lookup_df in enumerate(lookup_dfs):
        dtypes = dict(lookup_df.dtypes)
        item_type = dtypes.pop("item")
        fields |= {**dtypes, f"others{i}": f"array<{item_type}>"}
        measures += dtypes
    splitters = [model.split for model in models]
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        [df.toArrow().combine_chunks() for df in lookup_dfs]
    )

    def score_frequent_items(batches: Batches) -> Batches:
        for batch in batches:
            columns = [batch["doc_id"]]
            for split, table in zip(splitters, broadcast_tables.value):
                columns += _sum_known_measures(split(batch["text"]), table)
            yield pa.record_batch(columns, names=list(fields))

    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    partial_scores = map_texts(select_id_and_text(docs), score_frequent_items, schema)
    # Materialize so that the generated row ids stay stable across task retries.
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )
    broadcast_tables.unpersist()

    score_dfs = [partial_scores.select("row", "doc_id", *measures)]
    for i, model in enumerate(models):
        unmatched_df = partial_scores.select(
            "row", F.explode(f"others{i}").alias("item")
        )
        values_df = model.values(unmatched_df.select("item").distinct())
        score_dfs.append(lookup(unmatched_df, values_df, "item").drop("item"))
    sums = [F.sum(measure).alias(measure) for measure in measures]
    return (
        union_all(score_dfs)
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *sums)
        .drop("row")
    )
