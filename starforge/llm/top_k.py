"""Exact top-k inner-product search by distributed histogram selection.

Each pass scores a broadcast block of queries against every candidate partition and aggregates a
small histogram per query. The bin containing the k-th score becomes the range of the next pass,
until it narrows to a single score. A final pass keeps only candidates that meet that threshold.
The full candidate set and its scores are never shuffled, and ties at the threshold are capped at k
per query in each batch.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.documents import materialize
from starforge.llm.tasks import Batches, map_batches
from starforge.session import scratch_folder

_BIN_BITS = 8
_SCORES_PER_BATCH = 1 << 19
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dtype: type) -> "_Vectors":
        """Build a matrix sorted by ``vec_id``, zero-padding shorter vectors."""
        table = table.sort_by("vec_id")
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        matrix = np.zeros((len(table), lengths.max(initial=0)), dtype)
        has_value = np.arange(matrix.shape[1]) < lengths[:, None]
        matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
        return cls(table["vec_id"].to_numpy(), matrix)


def _iter_score_margins(
    batches: Batches, queries: _Vectors, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted candidate ids and margins (score minus query threshold; -1 for self-matches)."""
    chunk_size = max(1, _SCORES_PER_BATCH // len(thresholds))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            ids, matrix = _Vectors.of(
                batch[start : start + chunk_size], queries.matrix.dtype
            )
            num_dims = min(matrix.shape[1], queries.matrix.shape[1])
            margins = (queries.matrix[:, :num_dims] @ matrix[:, :num_dims].T).astype(
                np.int64
            )
            margins -= thresholds[:, None]
            margins[queries.ids[:, None] == ids] = -1
            yield ids, margins


def _counts_above(histograms: np.ndarray) -> np.ndarray:
    return histograms.sum(axis=1, keepdims=True) - histograms.cumsum(axis=1)


def _build_score_histograms(
    candidates: DataFrame,
    query_block: Broadcast,
    lower_bounds: np.ndarray,
    shift: int,
    num_bins: int,
    k: int,
) -> np.ndarray:
    """Count each query's scores in ``num_bins`` bins of width 2 ** ``shift`` from its lower bound.

    Each task prunes bins below its local k-th score, as they cannot contain the global k-th score.
    """

    def count_scores(batches: Batches) -> Batches:
        counts = np.zeros(len(lower_bounds) * num_bins, np.int64)
        row_offsets = np.arange(len(lower_bounds))[:, None] * num_bins
        for _, margins in _iter_score_margins(batches, query_block.value, lower_bounds):
            margins >>= shift
            cells = (margins + row_offsets)[(margins >= 0) & (margins < num_bins)]
            counts += np.bincount(cells, minlength=len(counts))
        cells = np.flatnonzero(
            (counts > 0) & (_counts_above(counts.reshape(-1, num_bins)).ravel() < k)
        )
        yield pa.record_batch({"cell": cells, "scores": counts[cells]})

    partial_counts = map_batches(candidates, count_scores, "cell long, scores long")
    cells, totals = partial_counts.groupBy("cell").sum("scores").toArrow().columns
    counts = np.zeros((len(lower_bounds), num_bins), np.int64)
    counts.flat[cells.to_numpy()] = totals.to_numpy()
    return counts


def _find_kth_scores(
    candidates: DataFrame, query_block: Broadcast, k: int, score_bound: int
) -> np.ndarray:
    """Return each query's k-th highest score, or ``-score_bound`` with fewer than k candidates."""
    query_indices = np.arange(len(query_block.value.ids))
    lower_bounds = np.full(len(query_indices), -score_bound)
    ranks = np.full(len(query_indices), k)
    remaining_bits = (2 * score_bound).bit_length()
    while remaining_bits:
        bin_bits = min(_BIN_BITS, remaining_bits)
        remaining_bits -= bin_bits
        counts_above = _counts_above(
            _build_score_histograms(
                candidates, query_block, lower_bounds, remaining_bits, 1 << bin_bits, k
            )
        )
        kth_bins = (counts_above < ranks[:, None]).argmax(axis=1)
        lower_bounds = lower_bounds + (kth_bins << remaining_bits)
        ranks = ranks - counts_above[query_indices, kth_bins]
    return lower_bounds


def _rank_candidates(
    candidates: DataFrame, query_block: Broadcast, thresholds: np.ndarray, k: int
) -> DataFrame:
    def filter_candidates(batches: Batches) -> Batches:
        for ids, margins in _iter_score_margins(batches, query_block.value, thresholds):
            is_tied = margins == 0
            query_indices, match_indices = np.nonzero(
                (margins > 0) | is_tied & (is_tied.cumsum(axis=1) <= k)
            )
            yield pa.record_batch(
                {
                    "query_id": query_block.value.ids[query_indices],
                    "vec_id": ids[match_indices],
                    "score": margins[query_indices, match_indices]
                    + thresholds[query_indices],
                }
            )

    matches = map_batches(
        candidates, filter_candidates, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _max_norm(vectors: DataFrame) -> float:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return math.sqrt(vectors.agg(F.max(squared_norm)).first()[0] or 0)


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_size: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column. Queries are processed in blocks
    of about ``block_size``, so there is no limit on their number.

    Self-matches (same id) are excluded, ties are broken by ascending id, and a query with fewer
    than ``k`` candidates returns them all. Rows with a null id, vector or component are dropped.
    Shorter vectors are zero-padded. Duplicate candidates are ranked separately, while queries are
    deduplicated by id, keeping the smallest vector. Raises ``ValueError`` if inner products could
    overflow 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    candidates = _filter_valid_vectors(candidates)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries = materialize(queries, "search-queries")
    # By Cauchy-Schwarz, a score's magnitude is at most the product of the two norms.
    score_bound = int(_max_norm(queries) * _max_norm(candidates) * 1.000001) + 1
    if score_bound >= 1 << 61:
        raise ValueError("the inner products could overflow; scale the vectors down")
    # Floating-point products are much faster, and exact below 2 ** 53.
    dtype = np.float64 if score_bound < 1 << 53 else np.int64

    output_dir = scratch_folder(spark, "top-k")
    num_blocks = queries.count() // block_size + 1
    result_paths = []
    for block_id in range(num_blocks):
        query_table = queries.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)) == block_id
        ).toArrow()
        if len(query_table):
            query_block = spark.sparkContext.broadcast(_Vectors.of(query_table, dtype))
            thresholds = _find_kth_scores(candidates, query_block, k, score_bound)
            result_paths.append(f"{output_dir}/{block_id}")
            _rank_candidates(candidates, query_block, thresholds, k).write.parquet(
                result_paths[-1]
            )
            query_block.unpersist()
    return spark.read.schema(_RESULT_SCHEMA).parquet(*result_paths)
