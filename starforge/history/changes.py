"""Apply a CDC feed of inserts, updates and deletes to the stored fact table.

The change with the highest ``change_id`` determines each order's state, so late, duplicate and
out-of-order changes are safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import month_start
from starforge.functions.measures import total
from starforge.functions.predicates import all_not_null
from starforge.operators.joins import anti_join, lookup
from starforge.schemas import ORDER_FIELDS, ORDER_ID, SALES_ORDER
from starforge.session import truncate_lineage
from starforge.sources.merge import (
    RangePartitionedTable,
    date_partition_name,
    replace_by_key,
)
from starforge.sources.store import IS_DELETED, Draft, TableStore
from starforge.star.fact import FACT, fact_sales_order

_PENDING_TABLE = "pending_changes"
_APPLIED_TABLE = "applied_changes"


def is_delete() -> Column:
    """Check whether a change is a delete. All other operations are treated as upserts."""
    return F.col("op") == "D"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order, with ``change_id``, ``op`` and the order columns."""
    # Rows sharing a change_id are duplicates, so per-column max_by still yields a single change.
    # Aggregating only non-string values avoids a sort-based aggregation.
    latest_fields = [F.max_by(name, "change_id").alias(name) for name in ORDER_FIELDS]
    op = F.when(F.max_by(is_delete(), "change_id"), "D").otherwise("U")
    by_order = changes.filter(all_not_null(ORDER_ID)).groupBy(ORDER_ID)
    return by_order.agg(
        F.max("change_id").alias("change_id"), op.alias("op"), *latest_fields
    )


def filter_unapplied_changes(
    latest_changes: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Keep the ``get_latest_changes`` rows newer than their order's stored ``change_id``, if any."""
    applied = stored_df.select(ORDER_ID, F.col("change_id").alias("applied"))
    joined_df = lookup(
        latest_changes, applied.filter(all_not_null("applied")), ORDER_ID
    )
    is_new = F.col("applied").isNull() | (F.col("change_id") > F.col("applied"))
    return joined_df.filter(is_new).drop("applied")


def as_inserts(orders: DataFrame) -> DataFrame:
    """Convert orders to inserts with a null ``change_id``, so any CDC change supersedes them."""
    return orders.withColumns({"change_id": F.lit(None).cast("long"), "op": F.lit("I")})


def _to_stored_schema(changes: DataFrame) -> DataFrame:
    cdc_columns = ["change_id", IS_DELETED]
    fact_df = fact_sales_order(
        changes.withColumn(IS_DELETED, is_delete()), keep=cdc_columns
    )
    return fact_df.select(*fact_df.drop(*cdc_columns).columns, *cdc_columns)


def _month_partition() -> Column:
    return date_partition_name(month_start("created_date"))


def _upsert_rows(updates: DataFrame, target: DataFrame) -> DataFrame:
    return anti_join(target, updates.select(ORDER_ID)).unionByName(
        updates.select(*target.columns)
    )


class MonthlyFact:
    """Parquet fact table partitioned by creation month, with a ``change_id`` on each row.

    ``merge`` rewrites the affected partitions. That is too expensive for frequent small batches,
    so ``record`` stages changes in the table's overlay until the next merge. In both cases, the
    changes are immediately visible when the fact table is read from the store.

    A separate narrow table tracks the highest ``change_id`` applied to each order, including
    deletes. This allows stale changes to be discarded without ``record`` reading the fact table.
    """

    def __init__(
        self,
        store: TableStore,
        rows_per_part: int = RangePartitionedTable.rows_per_part,
    ):
        self.store = store
        self._applied = RangePartitionedTable(_APPLIED_TABLE, ORDER_ID, rows_per_part)

    def seed(self, orders: DataFrame) -> None:
        """Initialize the fact table with one row per row of ``orders``, unless it exists."""
        if not self.store.holds(FACT):
            fact_df = _to_stored_schema(
                as_inserts(orders.select(*SALES_ORDER.names))
            ).drop(IS_DELETED)
            with self.store.update() as draft:
                draft.replace_parts(FACT, fact_df, _month_partition())
                draft.create_overlay(FACT, _PENDING_TABLE, ORDER_ID)
                draft.create(
                    _APPLIED_TABLE, fact_df.select(ORDER_ID, "change_id").schema
                )

    def record(self, changes: DataFrame) -> None:
        """Write ``changes`` to the overlay without rewriting any monthly partition."""
        with self.store.update() as draft:
            draft.replace(_PENDING_TABLE, self._pending_with(draft, changes))

    def merge(self, changes: DataFrame | None = None) -> list[str]:
        """Merge pending and new changes into the fact table; return the rewritten partitions."""
        with self.store.update() as draft:
            pending = (
                draft.read(_PENDING_TABLE)
                if changes is None
                else self._pending_with(draft, changes)
            )
            draft.create(_PENDING_TABLE, pending.schema)
            upserts = pending.filter(~F.col(IS_DELETED)).drop(IS_DELETED)
            return replace_by_key(
                draft, FACT, pending.select(ORDER_ID), upserts, _month_partition()
            )

    def rows(self) -> DataFrame:
        """Return the current fact rows. ``change_id`` is null where no change has been applied."""
        return self.store.read(FACT)

    def _pending_with(self, draft: Draft, changes: DataFrame) -> DataFrame:
        """Mark the latest unapplied changes as applied; return them merged with pending rows."""
        latest_changes = truncate_lineage(get_latest_changes(changes))
        applied = draft.read(
            _APPLIED_TABLE, self._applied.parts_for(draft, latest_changes)
        )
        new_changes = filter_unapplied_changes(latest_changes, applied)
        self._applied.write(draft, _upsert_rows(new_changes, applied))
        return _upsert_rows(_to_stored_schema(new_changes), draft.read(_PENDING_TABLE))


def build_month_report(
    before: DataFrame, after: DataFrame, rewritten: list[str]
) -> DataFrame:
    """Report monthly row counts before and after a merge, and which partitions were rewritten."""
    is_after = F.col("is_after")
    return (
        before.withColumn("is_after", F.lit(False))
        .unionByName(after.withColumn("is_after", F.lit(True)))
        .groupBy(month_start("created_date").alias("month_start"))
        .agg(
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            total(F.when(is_after, F.col("units_sold"))).alias("units_after"),
        )
        .withColumn(
            "rewritten", date_partition_name(F.col("month_start")).isin(rewritten)
        )
    )
