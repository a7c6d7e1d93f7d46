import csv
import logging
import threading
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from starforge import cli
from starforge.monitoring.calls import summarize_refresh_calls
from starforge.operators.frames import create_small_dataframe
from starforge.plans import queries, refresh
from starforge.plans.incremental import Increment, OrderIncrements
from starforge.plans.key_ranges import compute_key_ranges
from starforge.plans.lake import Lake, create_next_run
from starforge.plans.ledger import EXTRACT, TRANSFORM, Ledger, Run
from starforge.schemas import SOURCE_TABLES, InputError
from starforge.session import run_in_parallel
from starforge.sources.store import Version
from starforge.sources.tables import DataFrameSource, FolderSource
from starforge.streaming.logs import ALERTS
from tests.support import (
    to_row_multiset,
    with_failing_column,
    create_table_df,
    order,
    read_records,
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


def create_source(spark, num_orders=1, **overrides):
    tables = {table: create_table_df(spark, table, []) for table in SOURCE_TABLES}
    tables["sales_order"] = create_table_df(
        spark, "sales_order", [order()] * num_orders
    )
    return DataFrameSource(
        {name: df for name, df in (tables | overrides).items() if df is not None}
    )


def get_latest_run_ids(lake):
    return [run.run_id for run in lake.ledger.latest_runs().values()]


def deliveries(lake, zone):
    return (lake.root / zone).names()


def test_extract_copies_all_catalog_tables(spark, lake):
    payments_df = create_small_dataframe(spark, [(1, "x")], "ID int, `a.b` string")
    run = refresh.extract(
        DataFrameSource({"PAYMENT": payments_df, "_odd/*name": payments_df}), lake
    )
    assert lake.ledger.row_counts(run) == {"payment": 1, "_odd/*name": 1}
    for table in ("payment", "_odd/*name"):
        assert lake.read(run, table).first().asDict() == {"id": "1", "a.b": "x"}


def test_extract_fails_without_tables_and_logs_an_error(lake, caplog):
    with pytest.raises(InputError, match="no table to publish"):
        refresh.extract(DataFrameSource({}), lake)
    assert "ERROR: extract failed" in caplog.text
    assert get_latest_run_ids(lake) == [0, 0, 0]


def test_snapshot_is_isolated_from_commits_between_table_reads(
    spark, lake, store, monkeypatch
):
    df = create_small_dataframe(spark, [[1]], "id int")
    original_read = Version.read
    lock = threading.Lock()

    def commit():
        with store.update() as txn:
            for table in ("buyers", "orders"):
                txn.append(table, df)

    def read_then_commit(version, table, parts=None):
        if parts is not None or version.store.root.path != store.root.path:
            return original_read(version, table, parts)
        with lock:
            result_df = original_read(version, table)
            commit()
            return result_df

    commit()
    with monkeypatch.context() as patch:
        patch.setattr(Version, "read", read_then_commit)
        path_args = ["--source", store.root.path, "--lake", lake.root.path]
        cli.main(["refresh", *path_args, "--stages", EXTRACT])
    assert lake.ledger.row_counts(Run(EXTRACT, 1)) == {"buyers": 1, "orders": 1}
    assert store.read("orders").count() == 3


def test_ledger_records_concurrent_runs_from_two_stages(spark, tmp_path):
    def record_runs(stage):
        for run_id in range(1, 41):
            Ledger(spark, tmp_path).record(Run(stage, run_id), {"t": run_id})

    run_in_parallel(spark, record_runs, [EXTRACT, TRANSFORM])
    recorded_runs = to_row_multiset(
        Ledger(spark, tmp_path).entries().select("stage", "run_id")
    )
    assert recorded_runs == {
        (stage, n): 1 for stage in (EXTRACT, TRANSFORM) for n in range(1, 41)
    }


def test_failed_extract_raises_one_alert(spark, store, tmp_path, capsys):
    lake = Lake(spark, tmp_path / "lake", log=str(tmp_path / "log"))
    refresh.extract(create_source(spark, 3), lake)
    with pytest.raises(InputError):
        refresh.extract(DataFrameSource({}), lake)
    for _ in range(2):
        cli.main(
            [
                "alarm",
                "--log",
                f"{tmp_path}/log",
                "--alerts",
                store.root.path,
                "--interval=",
            ]
        )
    assert [alert.error_count for alert in store.read(ALERTS).collect()] == [1]
    calls_df = summarize_refresh_calls(lake.log.lines(), store.read(ALERTS)).orderBy(
        "started_at"
    )
    assert [call[3:] for call in calls_df.collect()] == [
        ("ok", False, 3),
        ("failed", True, None),
    ]
    assert "|failed " in capsys.readouterr().out


def test_extract_reads_csv_folder_and_rejects_zero_byte_files(spark, lake, tmp_path):
    (tmp_path / "currency.csv").write_bytes(b"currency_code,currency_id\r\nGBP,1\r\n")
    run = refresh.extract(FolderSource(spark, tmp_path), lake)
    assert lake.read(run, "currency", SOURCE_TABLES["currency"]).collect() == [
        ("GBP", 1)
    ]
    (tmp_path / "staff.csv").touch()
    with pytest.raises(InputError, match="staff.csv - input has no bytes"):
        refresh.extract(FolderSource(spark, tmp_path), lake)


def test_transform_recovers_from_interruption_between_recording_and_archiving(
    spark, lake, monkeypatch
):
    snapshot = refresh.extract(create_source(spark), lake)
    with monkeypatch.context() as patch:
        patch.setattr(lake, "archive", lambda run: None)
        refresh.transform(lake)
    assert refresh.transform(lake) is None
    assert deliveries(lake, "processed_csv_key") == [snapshot.delivered]


def test_ledger_writes_one_file_per_run_with_finish_time(spark, tmp_path):
    ledger = Ledger(spark, tmp_path)
    assert ledger.entries().collect() == []
    ledger.record(
        create_next_run(ledger.latest_runs()[EXTRACT]), {"a": 1, "b": 0, "c": 2}
    )
    assert len(list(tmp_path.glob("*.parquet"))) == 1
    assert all(
        row.run_id == 1 and row.finished_at for row in ledger.entries().collect()
    )


def test_high_watermark_advances_only_after_successful_export(spark, tmp_path):
    early = datetime(2024, 3, 31, 1, 30)
    late = datetime(2024, 3, 31, 1, 30, 0, 1)
    rows = [
        {"sales_order_id": 1},
        {"created_at": early},
        {"created_at": early, "last_updated": late},
    ]
    snapshots = [
        create_table_df(spark, "sales_order", rows[:count]) for count in (1, 2, 3)
    ]
    increments = OrderIncrements(spark, tmp_path)
    assert increments.export(snapshots[0]) == Increment(1, None)
    assert increments.export(snapshots[1]) == Increment(2, early)
    with pytest.raises(Exception, match="made to fail"):
        increments.export(with_failing_column(snapshots[2]))
    assert increments.export(snapshots[2]) == Increment(3, late)
    assert increments.export(snapshots[2]) == Increment(4, late)
    assert sum(
        (to_row_multiset(increments.read(run_id)) for run_id in (1, 2, 3, 4)), Counter()
    ) == to_row_multiset(snapshots[2])


def assert_balanced(ranges, ids):
    non_null_ids = [key for key in ids if key is not None]
    expected = [(0, None, None, len(ids) - len(non_null_ids))] if None in ids else []
    bounds = sorted((row.low_id, row.high_id) for row in ranges if row.range_no)
    for range_no, (low, high) in enumerate(bounds, 1):
        ids_in_range = [key for key in non_null_ids if low <= key <= high]
        expected.append(
            (range_no, min(ids_in_range), max(ids_in_range), len(ids_in_range))
        )
        assert len(ids_in_range) <= 1.1 * len(non_null_ids) / 32 + max(
            Counter(non_null_ids).values()
        )
    assert sorted(ranges) == expected and len(bounds) <= 32
    assert sum(row.row_count for row in ranges) == len(ids)


def test_order_id_ranges_are_balanced(spark, data_dir):
    ids = [row["sales_order_id"] for row in read_records(data_dir, "sales_order")]
    assert_balanced(queries.extract_key_ranges(spark, data_dir).collect(), ids)


@pytest.mark.parametrize(
    "ids",
    [[None], [5, 5, 5], list(range(33)), [-(2**63), *range(2**62, 2**62 + 40_000)]],
    ids=["only null", "one id", "few ids", "beyond doubles"],
)
def test_key_ranges_are_balanced_for_edge_case_ids(spark, ids):
    df = create_small_dataframe(spark, [[key] for key in ids], "id bigint").repartition(
        3
    )
    assert_balanced(compute_key_ranges(df, "id", 32).collect(), ids)


def test_cli_runs_stages_and_queries(spark, data_sets, tmp_path, capsys, caplog):
    caplog.set_level(logging.INFO, "starforge")
    lake_args = ["--lake", str(tmp_path / "lake")]
    data_dir = data_sets["awkward"]
    cli.main(["refresh", *lake_args, "--source", data_dir, "--stages", "extract"])
    cli.main(
        [
            "follow",
            *lake_args,
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--interval",
            "",
        ]
    )
    cli.main(["runs", *lake_args])
    cli.main(
        [
            "query",
            "dim_currency",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    cli.main(
        ["query", "payments_due", "--data", data_dir, "--reporting-day", "2025-03-01"]
    )
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert (
        "extract: run 1" in stdout and "|load " in stdout and "snapshot_diff" in stdout
    )
    assert "2025-03-02" in stdout and "2025-01-01" not in stdout
    assert "START load" in caplog.text and "END load" in caplog.text
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_records(data_dir, "currency")
    )
    with pytest.raises(SystemExit):
        cli.main(["refresh", *lake_args])
