"""Helpers for reading streams and starting streaming queries."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.frames import create_small_dataframe, union_all
from starforge.operators.joins import anti_join
from starforge.session import scratch_folder
from starforge.sources.store import Draft, TableStore
from starforge.sources.tables import read_table

BatchHandler = Callable[[DataFrame, int], None]


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Read ``<table>.parquet`` in ``data_dir`` as a stream, including files added later."""
    reader = spark.readStream.schema(read_table(spark, data_dir, table).schema)
    # A glob pattern lets the path match either a single file or a directory.
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
        f"{data_dir}/{{{table}.parquet}}"
    )


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    root: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID, checkpointing under ``root``.

    After a restart, the last batch may be replayed to ``handler``.
    """
    # A stateful stream runs in its own session, with adaptive query execution disabled. A union with
    # an empty DataFrame from the caller's session restores skew handling for the handler's joins.
    empty_df = create_small_dataframe(stream.sparkSession, [], stream.schema)

    def handle_in_caller_session(batch: DataFrame, batch_id: int) -> None:
        handler(empty_df.union(batch), batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(handle_in_caller_session)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_polling(
    spark: SparkSession, poll: Callable[[], None], interval: str
) -> StreamingQuery:
    """Call ``poll`` every ``interval`` until stopped, for jobs that track their own progress."""
    rate_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return start_foreach_batch(
        rate_stream, lambda *_: poll(), scratch_folder(spark, "ticks"), interval
    )


def _deduplicate_batch(
    batch: DataFrame, key: str, stored_dfs: list[DataFrame]
) -> DataFrame:
    """Deduplicate ``batch`` by ``key`` and drop rows whose key is already stored.

    Only stored keys in the batch's key range are read, so Parquet statistics can prune the scan.
    """
    deduplicated = batch.dropDuplicates([key])
    if not stored_dfs:
        return deduplicated
    key_range = batch.agg(F.min(key), F.max(key)).first()
    existing_keys = union_all(df.select(key) for df in stored_dfs).filter(
        F.col(key).between(*key_range)
    )
    return anti_join(deduplicated, existing_keys)


def start_deduplicated_append(
    stream: DataFrame,
    key: str,
    append: Callable[[DataFrame, Draft], None],
    store: TableStore,
    tables: Collection[str],
    interval: str | None,
) -> StreamingQuery:
    """Deduplicate ``stream`` by ``key`` across batches and write the new rows with ``append``.

    ``append`` must write every row's key to one of ``tables``, which serve as the deduplication
    state. A batch's writes are committed atomically, so redelivered rows and replayed batches add
    nothing. Unlike a streaming ``dropDuplicates``, this keeps no state on the executors and drops
    bursts of duplicates before the shuffle.
    """

    def commit_batch(batch: DataFrame, _: int) -> None:
        with store.update() as draft:
            stored_dfs = [
                draft.read(table) for table in draft.list_tables() if table in tables
            ]
            append(_deduplicate_batch(batch, key, stored_dfs), draft)

    return start_foreach_batch(stream, commit_batch, store.root.path, interval)
