"""Store and diff full per-run snapshots of the order table, and derive order history from them.

Fields are compared as raw strings, with empty strings treated as null. Run IDs are safe to collect
to the driver because there is only one per retained snapshot, regardless of snapshot size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.text import empty_to_null
from starforge.operators.frames import union_all
from starforge.operators.joins import semi_join, lookup
from starforge.plans.ledger import get_finished_extract_runs
from starforge.schemas import ORDER_FIELDS, ORDER_ID
from starforge.session import truncate_lineage
from starforge.sources.store import TableStore

TRACKED_COLUMNS = ("units_sold", "unit_price", "agreed_delivery_date")

_TABLE = "order_snapshot"

# A set of runs is encoded as a bitmask in a 64-bit integer.
_RUNS_PER_SET = 63


def complete_runs(snapshots: DataFrame, ledger: DataFrame) -> list[int]:
    """Return the sorted run IDs in ``snapshots`` that the ledger lists as finished extracts."""
    finished_runs = semi_join(
        snapshots.select("run_id").distinct(), get_finished_extract_runs(ledger)
    )
    return sorted(row.run_id for row in finished_runs.collect())


class SnapshotZone:
    """Snapshot storage partitioned by run, so each run can be written and read independently."""

    def __init__(self, store: TableStore):
        self._store = store

    def publish(self, snapshots: DataFrame) -> None:
        """Write ``snapshots``, overwriting only the partitions of the runs it contains."""
        with self._store.update() as draft:
            draft.replace_parts(_TABLE, snapshots, F.col("run_id"))

    def runs(self) -> list[int]:
        """Return all stored run IDs in ascending order, including incomplete runs."""
        return sorted(map(int, self._store.current().parts(_TABLE)))

    def complete_runs(self, ledger: DataFrame) -> list[int]:
        """Return the sorted IDs of stored runs that the ledger lists as finished extracts."""
        finished_runs = get_finished_extract_runs(ledger).filter(
            F.col("run_id").isin(self.runs())
        )
        return sorted(row.run_id for row in finished_runs.collect())

    def fetch(self, run_ids: Sequence[int]) -> DataFrame:
        """Read only the partitions for ``run_ids``."""
        return self._store.current().read(_TABLE, map(str, run_ids))

    def fetch_current(self, ledger: DataFrame) -> DataFrame:
        """Read the latest complete run (the next stage's input), or no rows if there is none."""
        return self.fetch(self.complete_runs(ledger)[-1:])

    def inventory(self, ledger: DataFrame) -> DataFrame:
        """Return row and order counts per stored run, flagging the complete and current runs."""
        complete_run_ids = self.complete_runs(ledger)
        by_run = self.fetch(self.runs()).groupBy("run_id")
        return by_run.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(empty_to_null(F.col(ORDER_ID))).alias("order_count"),
            F.col("run_id").isin(complete_run_ids).alias("is_complete"),
            F.col("run_id").isin(complete_run_ids[-1:]).alias("is_current"),
        )


def _run_array(run_ids: Sequence[int]) -> Column:
    return F.lit(list(run_ids)).cast("array<bigint>")


def _with_run_index(snapshots: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Select rows of ``run_ids`` with an order ID, adding the zero-based run index as ``step``."""
    run_index = F.array_position(_run_array(run_ids), F.col("run_id")).cast("int") - 1
    fields = [empty_to_null(F.col(name)).alias(name) for name in ORDER_FIELDS]
    filtered_df = snapshots.filter(
        F.col("run_id").isin(list(run_ids)) & (F.col(ORDER_ID) != "")
    )
    return filtered_df.select(run_index.alias("step"), ORDER_ID, *fields)


def _diff_snapshots(snapshots: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    presence_mask = F.col("present")
    change_mask = presence_mask.bitwiseXOR(F.shiftleft(presence_mask, 1))
    field_change_masks = [
        F.bit_or(F.when(F.col("field") == field_index, change_mask)).alias(name)
        for field_index, name in enumerate(ORDER_FIELDS)
    ]
    merged_masks = [F.bit_or(name).alias(name) for name in ("present", "changed")]
    versions = truncate_lineage(
        _with_run_index(snapshots, run_ids)
        .groupBy(ORDER_ID, *ORDER_FIELDS)
        .agg(F.bit_or(F.expr("shiftleft(1L, step)")).alias("present"))
    )
    # Orders with a single version have no updates, so skip the per-field comparison for them.
    multi_version_orders = versions.groupBy(ORDER_ID).count().filter(F.col("count") > 1)
    field_values = F.when(F.col("count").isNotNull(), F.array(*ORDER_FIELDS))
    order_masks = (
        lookup(versions, multi_version_orders, ORDER_ID)
        .withColumn("changed", change_mask)
        .select("*", F.posexplode_outer(field_values).alias("field", "value"))
        .groupBy(ORDER_ID, "field", "value")
        .agg(*merged_masks)
        .groupBy(ORDER_ID)
        .agg(*merged_masks, *field_change_masks)
    )

    run_index = F.col("step")

    def is_bit_set(mask_col: str, position: Column = run_index) -> Column:
        return F.bit_get(mask_col, position) == 1

    change_type = F.when(~is_bit_set("present"), "delete").when(
        ~is_bit_set("present", run_index - 1), "insert"
    )
    changed_columns = F.concat_ws(
        ",", *[F.when(is_bit_set(name), name) for name in ORDER_FIELDS]
    )
    later_run_indices = F.lit(list(range(1, len(run_ids)))).cast("array<int>")
    return (
        order_masks.withColumn("step", F.explode(later_run_indices))
        .filter(is_bit_set("changed"))
        .select(
            F.get(_run_array(run_ids), run_index).alias("run_id"),
            F.get(_run_array(run_ids), run_index - 1).alias("previous_run_id"),
            ORDER_ID,
            change_type.otherwise("update").alias("change"),
            F.when(change_type.isNull(), changed_columns).alias("changed_columns"),
        )
    )


def snapshot_diff(snapshots: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Return the orders inserted, updated or deleted between consecutive runs in ``run_ids``.

    An order's state is its set of distinct rows. To avoid collecting or joining those sets, each
    distinct row, and then each distinct field value, gets a bitmask of the runs that contain it.
    A difference between adjacent bits marks a change to that order or column.
    """
    offsets = range(0, max(len(run_ids) - 1, 1), _RUNS_PER_SET - 1)
    return union_all(
        _diff_snapshots(snapshots, run_ids[i : i + _RUNS_PER_SET]) for i in offsets
    )


def order_history(snapshots: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Build an SCD Type 2 history of each order's ``TRACKED_COLUMNS`` across ``run_ids``.

    Each row covers consecutive runs in which the order is present with the same tracked values.
    ``to_run_id`` is exclusive: the first run after that range. Orders are first deduplicated to
    one row per run, so a window partition never has more rows than there are runs.
    """
    latest_values = F.max(
        F.struct("last_updated", F.struct(*TRACKED_COLUMNS).alias("terms"))
    )["terms"]
    deduped_df = (
        _with_run_index(snapshots, run_ids)
        .groupBy(ORDER_ID, "step")
        .agg(latest_values.alias("terms"))
    )

    order_window = Window.partitionBy(ORDER_ID).orderBy("step")
    is_same_version = (F.lag("step").over(order_window) == F.col("step") - 1) & (
        F.lag("terms").over(order_window).eqNullSafe(F.col("terms"))
    )
    return (
        deduped_df.withColumn("starts", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(order_window).cast("int"))
        .groupBy(ORDER_ID, "version", "terms")
        .agg(
            F.get(_run_array(run_ids), F.min("step")).alias("from_run_id"),
            F.get(_run_array(run_ids), F.max("step") + 1).alias("to_run_id"),
        )
        .select(ORDER_ID, "version", "from_run_id", "to_run_id", "terms.*")
    )
