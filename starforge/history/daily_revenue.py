"""Maintain daily revenue per currency incrementally by adding and retracting order contributions."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.measures import MONEY_TYPE, sum_money, order_value
from starforge.functions.predicates import all_not_null
from starforge.history.changes import (
    as_inserts,
    get_latest_changes,
    is_delete,
    filter_unapplied_changes,
)
from starforge.operators.frames import union_all
from starforge.operators.joins import semi_join, anti_join
from starforge.schemas import ORDER_ID
from starforge.session import truncate_lineage, run_in_parallel
from starforge.sources.merge import RangePartitionedTable
from starforge.sources.store import TableStore

_TOTALS_TABLE = "daily_revenue"
_CONTRIBUTIONS_TABLE = "order_shares"

_DAILY_KEYS = ("created_date", "currency_id")


def _shares(orders: DataFrame) -> DataFrame:
    """Compute each order row's contribution to its daily total. Deletes contribute nothing."""
    is_active = ~is_delete()
    return orders.select(
        ORDER_ID,
        "change_id",
        F.to_date("created_at").alias("created_date"),
        "currency_id",
        is_active.cast("long").alias("order_rows"),
        F.when(is_active, order_value()).cast(MONEY_TYPE).alias("revenue"),
    )


def _sum_contributions(*contributions: DataFrame) -> DataFrame:
    return (
        union_all(
            df.select(*_DAILY_KEYS, "order_rows", "revenue") for df in contributions
        )
        .groupBy(*_DAILY_KEYS)
        .agg(
            F.sum("order_rows").alias("order_rows"),
            sum_money("revenue").alias("revenue"),
        )
        .filter(F.col("order_rows") > 0)
    )


class DailyRevenue:
    """Daily totals, stored with each order's contribution so a later change can retract it.

    Contributions are range-partitioned by order ID, so a batch touches only affected partitions.
    """

    def __init__(
        self,
        store: TableStore,
        rows_per_part: int = RangePartitionedTable.rows_per_part,
    ):
        self.store = store
        self._shares = RangePartitionedTable(
            _CONTRIBUTIONS_TABLE, ORDER_ID, rows_per_part
        )

    def seed(self, orders: DataFrame) -> None:
        """Initialize totals and contributions from ``orders``, unless totals already exist."""
        if not self.store.holds(_TOTALS_TABLE):
            contributions = _shares(as_inserts(orders))
            self._publish(
                _sum_contributions(contributions),
                contributions.filter(all_not_null(ORDER_ID)),
            )

    def merge(self, changes: DataFrame) -> None:
        """Update totals and contributions atomically, ignoring duplicate and stale changes."""
        version = self.store.current()
        latest_changes = truncate_lineage(get_latest_changes(changes))
        existing = version.read(
            _CONTRIBUTIONS_TABLE, self._shares.parts_for(version, latest_changes)
        )
        additions = truncate_lineage(
            _shares(filter_unapplied_changes(latest_changes, existing))
        )
        changed_ids = additions.select(ORDER_ID)
        negated_measures = {name: -F.col(name) for name in ("order_rows", "revenue")}
        retractions = semi_join(existing, changed_ids).withColumns(negated_measures)
        totals = _sum_contributions(version.read(_TOTALS_TABLE), retractions, additions)
        self._publish(totals, anti_join(existing, changed_ids).unionByName(additions))

    def _publish(self, totals: DataFrame, contributions: DataFrame) -> None:
        with self.store.update() as draft:
            writes = (
                lambda: draft.replace(_TOTALS_TABLE, totals),
                lambda: self._shares.write(draft, contributions),
            )
            run_in_parallel(self.store.spark, operator.call, writes)

    def totals(self) -> DataFrame:
        """Return ``order_rows`` and ``revenue`` for each creation date and currency with orders."""
        return self.store.read(_TOTALS_TABLE)
