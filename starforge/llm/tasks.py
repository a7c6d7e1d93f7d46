"""Helpers for running Python functions on size-bounded Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.session import ship_library

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Like ``map_batches``, with about ``BATCH_BYTES`` of ``text`` per batch. No text is split."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                batch[row_slice] for row_slice in slice_texts_by_bytes(batch["text"])
            )

    return map_batches(docs, lambda batches: func(split_batches(batches)), schema)


def slice_by_size(sizes: np.ndarray, max_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; a larger item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(
                cumulative_sizes,
                cumulative_sizes[start] - sizes[start] + max_size,
                "right",
            )
        )
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``; a longer text gets its own slice."""
    return slice_by_size(np.diff(to_bytes_and_offsets(texts)[1]), max_bytes)


def slice_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal ``values``."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return (
        slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if start < stop
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their n + 1 boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
