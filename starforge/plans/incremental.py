"""Extract only the orders that are new or changed since the last run."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.plans.lake import ZONES
from starforge.plans.ledger import EXTRACT
from starforge.sources.formats import CSV
from starforge.sources.store import TableStore

_TABLE = "sales_order"


@dataclass(frozen=True)
class Increment:
    """A completed run and its high watermark, the latest change time exported so far."""

    run_id: int
    high_mark: datetime | None


def change_time() -> Column:
    """Return an order's update time, falling back to its creation time."""
    return F.coalesce("last_updated", "created_at")


def _changed_after(watermark: str | None) -> Column:
    """Build the watermark filter, avoiding ``coalesce`` to allow predicate pushdown."""
    updated = F.col("last_updated")
    created = F.col("created_at")
    if watermark is None:
        return updated.isNotNull() | created.isNotNull()
    watermark_ts = F.lit(watermark).cast("timestamp_ntz")
    return (updated > watermark_ts) | (updated.isNull() & (created > watermark_ts))


class OrderIncrements:
    """Incremental CSV exports in the lake's input zone, one per run, tracked by a high watermark.

    Each export is committed atomically with its watermark, so a failed run changes neither. Rows
    without a change time are only exported by the first run.
    """

    def __init__(self, spark: SparkSession, lake_root: str):
        self._store = TableStore(
            spark, f"{lake_root}/{ZONES[EXTRACT].input}/increments", CSV
        )

    def export(self, orders_df: DataFrame) -> Increment:
        """Export the rows of ``orders_df`` that changed after the stored watermark."""
        with self._store.update() as txn:
            watermark = txn.notes.get("high_mark")
            changed_df = (
                orders_df
                if txn.number == 1
                else orders_df.filter(_changed_after(watermark))
            )
            observation = Observation()
            max_change_time = F.max(change_time()).cast("string").alias("latest")
            txn.append(
                _TABLE,
                changed_df.observe(observation, max_change_time),
                part=str(txn.number),
            )
            watermark = txn.notes["high_mark"] = observation.get["latest"] or watermark
        return Increment(
            txn.number, datetime.fromisoformat(watermark) if watermark else None
        )

    def read(self, run_id: int) -> DataFrame:
        """Read the rows exported by the given run."""
        return self._store.current().read(_TABLE, [str(run_id)])
