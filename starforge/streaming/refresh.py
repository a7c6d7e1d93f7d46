"""Streaming jobs that refresh the warehouse when the ledger records a complete snapshot."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.predicates import all_not_null
from starforge.history import raw_orders
from starforge.history.snapshots import complete_runs
from starforge.plans.lake import Lake
from starforge.plans.ledger import EXTRACT
from starforge.plans.refresh import resume
from starforge.session import run_in_parallel
from starforge.sources.store import TableStore
from starforge.sources.warehouse import Warehouse
from starforge.star.calendar import CALENDAR_TABLE, dim_date
from starforge.star.fact import FACT, FACT_DATE_COLUMNS
from starforge.streaming.runtime import start_foreach_batch

POLLING_INTERVAL = "15 minutes"


def start_lake_refresh(
    lake: Lake, warehouse: Warehouse, interval: str | None = POLLING_INTERVAL
) -> StreamingQuery:
    """Run transform and load after each extract recorded in the lake's ledger."""

    def resume_pipeline(ledger_entries: DataFrame, _: int) -> None:
        if not ledger_entries.isEmpty():
            resume(lake, warehouse)

    extracts = (
        lake.ledger.stream()
        .filter(F.col("stage") == EXTRACT)
        .filter(all_not_null("delivered"))
    )
    return start_foreach_batch(extracts, resume_pipeline, lake.root.path, interval)


def _load_run(snapshots: DataFrame, run_id: int, warehouse: TableStore) -> None:
    snapshot = snapshots.filter(F.col("run_id") == run_id)
    tables = raw_orders.split_fact_and_quarantine(snapshot, ["run_id"])
    with warehouse.update() as draft:
        run_in_parallel(
            warehouse.spark, lambda name: draft.replace(name, tables[name]), tables
        )
        draft.replace(CALENDAR_TABLE, dim_date(draft.read(FACT), FACT_DATE_COLUMNS))
        draft.notes["run_id"] = run_id


def start_snapshot_refresh(
    ledger: DataFrame,
    read_snapshots: Callable[[], DataFrame],
    warehouse: TableStore,
    interval: str | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Refresh the fact and calendar tables from the highest ledger run that has a raw snapshot.

    ``read_snapshots`` is called for every batch to pick up new files. The loaded run ID is
    committed with its tables as a high-water mark, so late or duplicate ledger entries are
    ignored. Rows that cannot be parsed go to a quarantine table.
    """
    if not warehouse.holds(FACT):
        fact = raw_orders.build_valid_fact(read_snapshots(), ["run_id"])
        with warehouse.update() as draft:
            draft.create(FACT, fact.schema)
            draft.create(CALENDAR_TABLE, dim_date(fact, FACT_DATE_COLUMNS).schema)

    def load_latest_run(ledger_entries: DataFrame, _: int) -> None:
        snapshots = read_snapshots()
        if (loaded_run_id := warehouse.current().notes.get("run_id")) is not None:
            snapshots = snapshots.filter(F.col("run_id") > loaded_run_id)
        if run_ids := complete_runs(snapshots, ledger_entries):
            _load_run(snapshots, run_ids[-1], warehouse)

    return start_foreach_batch(ledger, load_latest_run, warehouse.root.path, interval)
