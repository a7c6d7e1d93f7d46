"""Queries that run the streaming jobs on a directory of ``<table>.parquet`` feeds.

Each query processes the available files and returns the job's stored output. With an ``interval``
such as '15 minutes', it polls until stopped. With a ``root``, it stores its tables and checkpoint
there so that a later call can resume from them; otherwise it starts in a new directory in the
shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.predicates import all_not_null
from starforge.history.changes import MonthlyFact
from starforge.history.daily_revenue import DailyRevenue
from starforge.session import scratch_folder
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table, read_tables
from starforge.star.fact import FACT
from starforge.streaming import files, logs, orders
from starforge.streaming.refresh import start_snapshot_refresh
from starforge.streaming.runtime import read_table_stream


def _store(spark: SparkSession, root: str | None, label: str) -> TableStore:
    return TableStore(spark, root or scratch_folder(spark, label))


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Refresh the warehouse from raw snapshots recorded in the ledger and return the fact table."""
    warehouse = _store(spark, root, "warehouse")
    start_snapshot_refresh(
        read_table_stream(spark, data_dir, "run_history"),
        lambda: read_table(spark, data_dir, "order_snapshot"),
        warehouse,
        interval,
    ).awaitTermination()
    return warehouse.read(FACT)


def stream_consume_once(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each landed file's final path, with the size and SHA-256 of its stored content."""
    store = _store(spark, root, "objects")
    landed_files = read_table_stream(spark, data_dir, "landed_file")
    files.start_object_ingestion(landed_files, store, interval).awaitTermination()
    return store.read(files.OBJECTS).select(
        "file_id",
        "consumed",
        F.col("path").alias("final_path"),
        F.length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def stream_text(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each landed file's decoded text, or a status explaining why it has none."""
    store = _store(spark, root, "texts")
    landed_files = read_table_stream(spark, data_dir, "landed_file")
    files.start_text_ingestion(landed_files, store, interval).awaitTermination()
    return store.read(files.TEXTS)


def stream_order_files(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each landed order file's load status and its valid and invalid record counts."""
    store = _store(spark, root, "order-files")
    landed_files = read_table_stream(spark, data_dir, "landed_file")
    files.start_loading_order_files(landed_files, store, interval).awaitTermination()
    return store.read(files.FILE_OUTCOMES)


def stream_error_alarm(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return one alert for each 60-second period in which the extract stage logged an error."""
    store = _store(spark, root, "alerts")
    log = read_table_stream(spark, data_dir, "job_log")
    logs.start_error_alarm(log, store, interval=interval).awaitTermination()
    return store.read(logs.ALERTS)


def stream_call_outcomes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each worker call's outcome, including calls that failed without logging an error."""
    store = _store(spark, root, "calls")
    log = read_table_stream(spark, data_dir, "job_log")
    logs.start_call_outcomes(log, store, interval).awaitTermination()
    return store.read(logs.OUTCOMES).drop(logs.HOUR)


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply the change feed incrementally and return the fact rows it inserted or updated."""
    fact = MonthlyFact(_store(spark, root, "fact"))
    fact.seed(read_table(spark, data_dir, "sales_order"))
    changes = read_table_stream(spark, data_dir, "order_change")
    orders.start_fact_upsert(changes, fact, interval).awaitTermination()
    fact.merge()
    return fact.rows().filter(all_not_null("change_id"))


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply the change feed incrementally and return daily revenue per currency."""
    revenue = DailyRevenue(_store(spark, root, "revenue"))
    revenue.seed(read_table(spark, data_dir, "sales_order"))
    changes = read_table_stream(spark, data_dir, "order_change")
    orders.start_daily_revenue(changes, revenue, interval).awaitTermination()
    return revenue.totals()


def stream_enrich_changes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enrich incoming orders with buyer, design and currency; mark them ready, or held if unmatched."""
    store = _store(spark, root, "enriched")
    changes = read_table_stream(spark, data_dir, "order_change")
    dimensions = read_tables(spark, data_dir, ["counterparty", "design", "currency"])
    orders.start_order_enrichment(
        changes, store, **dimensions, interval=interval
    ).awaitTermination()
    return store.read(orders.READY).unionByName(store.read(orders.HELD))
