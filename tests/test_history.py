from datetime import datetime

import pytest

from starforge.history import raw_orders, snapshots
from starforge.history.changes import MonthlyFact
from starforge.sources.formats import Parquet
from starforge.sources.store import TableStore
from starforge.star.fact import FACT
from tests.support import (
    to_row_multiset,
    change,
    with_failing_column,
    create_table_df,
    order,
    make_raw_order,
)


def create_run_history_df(spark, **runs_by_stage):
    records = [
        {"stage": stage, "run_id": run_id}
        for stage, run_ids in runs_by_stage.items()
        for run_id in run_ids
    ]
    return create_table_df(spark, "run_history", records)


def test_backfill_overwrites_fact_and_quarantine_only_for_corrected_run(spark, store):
    invalid_order = make_raw_order(2, unit_price="3,75", created_at="2024-02-30")
    raw_orders.backfill(
        create_table_df(
            spark,
            "order_snapshot",
            [make_raw_order(1), make_raw_order(2), invalid_order],
        ),
        store,
    )
    first_run_partition = store.current().parts(FACT)["1"]
    (quarantined_row,) = store.read(raw_orders.QUARANTINE_TABLE).collect()
    assert quarantined_row.asDict() == {
        **invalid_order,
        "invalid_fields": ["created_at", "unit_price"],
    }

    raw_orders.backfill(
        create_table_df(spark, "order_snapshot", [make_raw_order(2)] * 2), store
    )
    assert to_row_multiset(store.read(FACT).select("run_id")) == {(1,): 1, (2,): 2}
    assert store.read(raw_orders.QUARANTINE_TABLE).isEmpty()
    assert store.current().parts(FACT)["1"] == first_run_partition


def test_fetch_current_reads_only_latest_complete_run(spark, store):
    zone = snapshots.SnapshotZone(store)
    zone.publish(
        create_table_df(
            spark, "order_snapshot", [make_raw_order(run_id) for run_id in (9, 10, 11)]
        )
    )
    zone.publish(
        create_table_df(
            spark, "order_snapshot", [make_raw_order(10, units_sold="")] * 2
        )
    )
    current_df = zone.fetch_current(
        create_run_history_df(spark, extract=[9, 10, 12], load=[11])
    )
    assert to_row_multiset(current_df.select("run_id", "units_sold")) == {(10, ""): 2}
    assert all("=10/" in path for path in current_df.inputFiles())
    assert zone.runs() == [9, 10, 11]
    assert zone.fetch_current(create_run_history_df(spark, Extract=[9])).isEmpty()


def test_values_swapped_between_order_rows_yield_update_with_no_changed_columns(spark):
    rows = [
        make_raw_order(run_id, design_id=design_id, staff_id=staff_id)
        for run_id, design_id, staff_id in [
            (1, "1", "1"),
            (1, "2", "2"),
            (2, "1", "2"),
            (2, "2", "1"),
        ]
    ]
    diff_df = snapshots.snapshot_diff(
        create_table_df(spark, "order_snapshot", rows), [1, 2]
    )
    assert diff_df.collect() == [(2, 1, "1", "update", "")]


def test_snapshot_diff_handles_more_runs_than_fit_in_one_bitmask(spark):
    run_ids = list(range(126))
    rows = [make_raw_order(run_id, units_sold=str(run_id % 2)) for run_id in run_ids]
    diff_df = snapshots.snapshot_diff(
        create_table_df(spark, "order_snapshot", rows), run_ids
    )
    assert sorted(diff_df.collect()) == [
        (n, n - 1, "1", "update", "units_sold") for n in run_ids[1:]
    ]


def test_reinserted_or_reverted_order_starts_new_version(spark):
    units_by_run = {1: "5", 2: "5", 4: "5", 5: "6", 7: "5"}
    rows = [
        make_raw_order(run_id, units_sold=units)
        for run_id, units in units_by_run.items()
    ]
    history_df = snapshots.order_history(
        create_table_df(spark, "order_snapshot", rows), [1, 2, 3, 4, 5, 7]
    )
    assert sorted(
        to_row_multiset(
            history_df.select("version", "from_run_id", "to_run_id", "units_sold")
        )
    ) == [
        (1, 1, 3, "5"),
        (2, 4, 5, "5"),
        (3, 5, 7, "6"),
        (4, 7, None, "5"),
    ]


@pytest.fixture
def fact(spark, store):
    """Return a seeded fact table in which order n was created in month n."""
    orders = [
        order(sales_order_id=n, created_at=datetime(2024, n, 9)) for n in (1, 2, 3, 3)
    ]
    monthly_fact = MonthlyFact(store)
    monthly_fact.seed(create_table_df(spark, "sales_order", orders))
    return monthly_fact


def test_merge_rewrites_only_affected_partitions(spark, fact):
    partitions_before = fact.store.current().parts(FACT)
    cross_partition_update = change(2, "U", 3, created_at=datetime(2024, 4, 1))
    changes_df = create_table_df(
        spark, "order_change", [change(1, "D", 2), cross_partition_update]
    )
    assert fact.merge(changes_df) == ["2024-02-01", "2024-03-01", "2024-04-01"]
    partitions_after = fact.store.current().parts(FACT)
    assert sorted(partitions_after) == ["2024-01-01", "2024-04-01"]
    assert partitions_after["2024-01-01"] == partitions_before["2024-01-01"]
    assert fact.merge(changes_df) == []
    assert to_row_multiset(fact.rows().select("sales_order_id", "change_id")) == {
        (1, None): 1,
        (3, 2): 1,
    }


def test_recorded_changes_are_visible_immediately_and_stale_changes_are_ignored(
    spark, fact
):
    def apply_and_read(apply_changes, *changes):
        apply_changes(create_table_df(spark, "order_change", changes))
        return sorted(
            to_row_multiset(
                fact.store.read(FACT).select("sales_order_id", "units_sold")
            ).elements()
        )

    partitions_before = fact.store.current().parts(FACT)
    expected = [(1, 1), (3, 8)]
    assert (
        apply_and_read(fact.record, change(7, "D", 2), change(8, "U", 3, units_sold=8))
        == expected
    )
    assert apply_and_read(fact.record, change(5, "U", 2)) == expected
    assert fact.store.current().parts(FACT) == partitions_before
    assert apply_and_read(fact.merge) == expected
    assert apply_and_read(fact.record, change(4, "U", 2), change(6, "D", 3)) == expected
    assert apply_and_read(fact.record, change(9, "U", 2, units_sold=9)) == [
        (1, 1),
        (2, 9),
        (3, 8),
    ]


def test_failed_merge_leaves_fact_table_unchanged(spark, fact):
    class FailingParquet(Parquet):
        def writer(self, df):
            return super().writer(with_failing_column(df))

    rows_before = to_row_multiset(fact.rows())
    failing_fact = MonthlyFact(
        TableStore(spark, fact.store.root.path, FailingParquet())
    )
    with pytest.raises(Exception, match="made to fail"):
        failing_fact.merge(create_table_df(spark, "order_change", [change(1, "D", 2)]))
    assert to_row_multiset(fact.rows()) == rows_before
