"""Jobs that process order snapshots and changes from a directory of ``<table>.parquet`` files.

Jobs that persist tables write them under ``root``, which defaults to the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from starforge.history import changes, raw_orders, snapshots
from starforge.session import scratch_folder
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table, read_tables
from starforge.star.fact import FACT, get_latest_versions


def _store(spark: SparkSession, root: str | None, label: str) -> TableStore:
    return TableStore(spark, root or scratch_folder(spark, label))


def _load_complete_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[int]]:
    snapshots_df, ledger = read_tables(
        spark, data_dir, ["order_snapshot", "run_history"]
    ).values()
    return snapshots_df, snapshots.complete_runs(snapshots_df, ledger)


def _init_monthly_fact(
    spark: SparkSession, data_dir: str, root: str | None
) -> changes.MonthlyFact:
    fact = changes.MonthlyFact(_store(spark, root, "fact"))
    fact.seed(read_table(spark, data_dir, "sales_order"))
    return fact


def fact_from_snapshots(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill a typed fact table from all retained raw snapshots, quarantining invalid rows."""
    store = _store(spark, root, "backfill")
    raw_orders.backfill(read_table(spark, data_dir, "order_snapshot"), store)
    return store.read(FACT)


def order_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine raw rows that fail to parse and report each invalid field."""
    invalid_df = raw_orders.rejected(read_table(spark, data_dir, "order_snapshot"))
    quarantine_df = _store(spark, root, "quarantine").replace(
        raw_orders.QUARANTINE_TABLE, invalid_df
    )
    return raw_orders.count_invalid_fields(quarantine_df)


def lake_snapshot(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish snapshots partitioned by run, republish the oldest, and return the zone inventory."""
    snapshots_df, ledger = read_tables(
        spark, data_dir, ["order_snapshot", "run_history"]
    ).values()
    zone = snapshots.SnapshotZone(_store(spark, root, "snapshots"))
    zone.publish(snapshots_df)
    zone.publish(zone.fetch(zone.runs()[:1]))
    return zone.inventory(ledger)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted, updated or deleted between consecutive complete snapshots."""
    return snapshots.snapshot_diff(*_load_complete_snapshots(spark, data_dir))


def order_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and store an SCD Type 2 order history, with validity ranges given as run IDs."""
    history = snapshots.order_history(*_load_complete_snapshots(spark, data_dir))
    return _store(spark, root, "history").replace("order_history", history)


def latest_order_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order."""
    return get_latest_versions(read_table(spark, data_dir, "sales_order"))


def fact_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge order changes into the stored fact table and return the full table."""
    fact = _init_monthly_fact(spark, data_dir, root)
    fact.merge(read_table(spark, data_dir, "order_change"))
    return fact.rows().drop("change_id")


def fact_month_rewrite(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge order changes into the fact table and report the rewritten monthly partitions."""
    fact = _init_monthly_fact(spark, data_dir, root)
    before = fact.rows()
    rewritten = fact.merge(read_table(spark, data_dir, "order_change"))
    return changes.build_month_report(before, fact.rows(), rewritten)
