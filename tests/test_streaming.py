"""The streaming jobs give the same result however their input is cut up and interrupted."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge.catalog import get_module_queries, load_sql_statements
from starforge.history.changes import MonthlyFact
from starforge.history.daily_revenue import DailyRevenue
from starforge.history.raw_orders import QUARANTINE_TABLE
from starforge.sources.formats import Parquet
from starforge.sources.tables import read_table, read_tables
from starforge.star.calendar import CALENDAR_TABLE
from starforge.star.fact import FACT
from starforge.streaming import files, logs, orders, queries
from starforge.streaming.refresh import start_snapshot_refresh
from starforge.streaming.runtime import start_foreach_batch
from tests.support import (
    BASE_TIMESTAMP,
    SCHEMAS,
    to_row_multiset,
    change,
    create_table_df,
    make_landed_file,
    order,
    make_raw_order,
    read_records,
    run_sql,
)


class FileStreamSource:
    """A folder to which a test adds batches of a table's rows."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.root = folder
        self.table = table
        self.path = str(folder / "feed")

    def deliver(self, records, start):
        """Add ``records`` and run a job until it has taken them."""
        create_table_df(self.spark, self.table, records).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)
        self.run(start)

    def run(self, start):
        stream = self.spark.readStream.schema(SCHEMAS[self.table]).parquet(self.path)
        start(stream).awaitTermination()

    def lose_last_commit(self):
        """Make it look as if the job had died after its output, but before its checkpoint."""
        commit = max(
            self.root.glob("*/_checkpoint/commits/[0-9]*"), key=lambda p: int(p.name)
        )
        for path in commit.parent.glob(f"*{commit.name}*"):
            path.unlink()

    def deliver_roughly(self, data_dir, start):
        """Deliver a table in shuffled, overlapping batches, one of which is run twice."""
        records = read_records(data_dir, self.table)
        random.Random(5).shuffle(records)
        third = len(records) // 3
        self.deliver(records[:third], start)
        self.deliver(records[third // 2 : 2 * third], start)
        self.lose_last_commit()
        self.run(start)
        self.deliver(records[2 * third :] + records[:5], start)


@pytest.fixture
def data(data_sets):
    return data_sets["awkward"]


@pytest.fixture
def feed(spark, tmp_path):
    return lambda table: FileStreamSource(spark, tmp_path, table)


def run_reference_query(data, query):
    return run_sql(data, load_sql_statements()[query])


def test_alerts(feed, data, store):
    feed("job_log").deliver_roughly(
        data, lambda log: logs.start_error_alarm(log, store)
    )
    assert to_row_multiset(store.read(logs.ALERTS)) == to_row_multiset(
        run_reference_query(data, "stream_error_alarm")
    )


def test_an_alert_appears_as_soon_as_late_lines_reach_the_threshold(feed, store):
    def errors(*seconds):
        line = {"stage": "extract", "message": "ERROR"}
        return [
            {**line, "log_id": s, "ts": BASE_TIMESTAMP + timedelta(seconds=s)}
            for s in seconds
        ]

    def start(log):
        return logs.start_error_alarm(log, store, threshold=2)

    feed("job_log").deliver(errors(59, 60, 99_999), start)
    assert store.read(logs.ALERTS).isEmpty()
    feed("job_log").deliver(errors(0, 60), start)
    assert store.read(logs.ALERTS).collect() == [
        (BASE_TIMESTAMP, BASE_TIMESTAMP + timedelta(minutes=1), 2)
    ]


def test_call_outcomes(feed, data, store):
    feed("job_log").deliver_roughly(
        data, lambda log: logs.start_call_outcomes(log, store)
    )
    outcomes = store.read(logs.OUTCOMES).drop(logs.HOUR)
    assert to_row_multiset(outcomes) == to_row_multiset(
        run_reference_query(data, "stream_call_outcomes")
    )


@pytest.mark.parametrize("merge_every", [2, 96])
def test_the_whole_fact_is_kept_current(spark, feed, data, store, merge_every):
    fact = MonthlyFact(store)

    def start(changes):
        fact.seed(read_table(spark, data, "sales_order"))
        return orders.start_fact_upsert(changes, fact, merge_every=merge_every)

    feed("order_change").deliver_roughly(data, start)
    assert to_row_multiset(store.read(FACT).drop("change_id")) == to_row_multiset(
        run_reference_query(data, "fact_upsert")
    )


def test_daily_revenue(spark, feed, data, store):
    revenue = DailyRevenue(store, rows_per_part=40)

    def start(changes):
        revenue.seed(read_table(spark, data, "sales_order"))
        return orders.start_daily_revenue(changes, revenue)

    feed("order_change").deliver_roughly(data, start)
    assert to_row_multiset(revenue.totals()) == to_row_multiset(
        run_reference_query(data, "stream_daily_revenue")
    )


def test_ready_and_held_changes(spark, feed, data, store):
    known = read_tables(spark, data, ["counterparty", "design", "currency"])
    feed("order_change").deliver_roughly(
        data, lambda s: orders.start_order_enrichment(s, store, **known)
    )
    expected = to_row_multiset(run_reference_query(data, "stream_enrich_changes"))
    for status in (orders.READY, orders.HELD):
        assert to_row_multiset(store.read(status)) == {
            row: 1 for row in expected if row[-1] == status
        }


def test_texts(feed, data, store):
    feed("landed_file").deliver_roughly(
        data, lambda s: files.start_text_ingestion(s, store)
    )
    assert to_row_multiset(store.read(files.TEXTS)) == to_row_multiset(
        run_reference_query(data, "stream_text")
    )


def test_consumed_objects(feed, data, store):
    feed("landed_file").deliver_roughly(
        data, lambda s: files.start_object_ingestion(s, store)
    )
    stored = store.read(files.OBJECTS)
    places = stored.filter("consumed").select(F.input_file_name()).collect()
    assert places and all("=processed_" in place for (place,) in places)
    found = stored.select("file_id", "consumed", "path", F.sha2("content", 256))
    assert to_row_multiset(found) == to_row_multiset(
        run_reference_query(data, "stream_consume_once").drop_columns("size_bytes")
    )


def test_order_files_end_up_in_the_fact_or_in_quarantine(spark, feed, data, store):
    feed("landed_file").deliver_roughly(
        data, lambda s: files.start_loading_order_files(s, store)
    )
    outcomes = store.read(files.FILE_OUTCOMES)
    assert to_row_multiset(outcomes) == to_row_multiset(
        queries.stream_order_files(spark, data)
    )
    totals = [
        F.sum("good_rows"),
        F.sum("bad_rows"),
        F.count_if(F.col("status") == "rejected"),
    ]
    stored = [
        store.read(table).count()
        for table in (FACT, QUARANTINE_TABLE, files.REJECTED_FILES)
    ]
    assert stored == list(outcomes.agg(*totals).first()) and all(stored)


def test_the_warehouse_only_ever_moves_to_a_newer_announced_snapshot(
    spark, feed, store
):
    rows = [
        make_raw_order(run, agreed_payment_date=f"2024-03-2{run}")
        for run in (1, 2, 3, 4)
    ]
    snapshots = create_table_df(
        spark, "order_snapshot", [*rows, make_raw_order(3, units_sold="NA")]
    )

    def announce(*entries):
        feed("run_history").deliver(
            [{"stage": stage, "run_id": run} for stage, run in entries],
            lambda ledger: start_snapshot_refresh(
                ledger, lambda: snapshots, store, None
            ),
        )
        return [row.run_id for row in store.read(FACT).collect()], store.read(
            CALENDAR_TABLE
        ).count()

    assert announce(("load", 4), ("extract", 9)) == ([], 0)
    assert announce(("extract", 1)) == ([1], 17)
    assert announce(("extract", 3)) == ([3], 19)
    version = store.current().number
    feed("run_history").lose_last_commit()
    assert announce(("extract", 2), ("extract", 3)) == ([3], 19)
    assert store.current().number == version
    assert store.read(QUARANTINE_TABLE).first().invalid_fields == ["units_sold"]


SOURCE_TABLE_BY_QUERY = {
    "stream_refresh": "run_history",
    "stream_consume_once": "landed_file",
    "stream_text": "landed_file",
    "stream_order_files": "landed_file",
    "stream_error_alarm": "job_log",
    "stream_call_outcomes": "job_log",
    "stream_fact_upsert": "order_change",
    "stream_daily_revenue": "order_change",
    "stream_enrich_changes": "order_change",
}


@pytest.mark.parametrize(
    "query", get_module_queries(queries).values(), ids=lambda query: query.__name__
)
def test_every_stream_resumes_after_a_lost_commit(spark, feed, data, tmp_path, query):
    table = SOURCE_TABLE_BY_QUERY[query.__name__]
    folder = tmp_path / "tables"
    root = str(tmp_path / "job")
    folder.mkdir()
    for other in set(SCHEMAS) - {table}:
        (folder / f"{other}.parquet").symlink_to(f"{data}/{other}.parquet")

    def run_with(records):
        create_table_df(spark, table, records).write.mode("append").parquet(
            f"{folder}/{table}.parquet"
        )
        return query(spark, str(folder), root)

    records = read_records(data, table)
    run_with(records[1::2])
    feed(table).lose_last_commit()
    resumed = run_with(records[::2] + records[:9])
    is_stated = query.__name__ in load_sql_statements()
    assert to_row_multiset(resumed) == to_row_multiset(
        run_reference_query(data, query.__name__) if is_stated else query(spark, data)
    )


@pytest.fixture
def rows_read(monkeypatch):
    """How many stored rows lie in the files that an action opens."""
    read, folders = Parquet.read, set()

    def noting(self, spark, paths, schema=None):
        folders.update(paths)
        return read(self, spark, paths, schema)

    def measure(root, action):
        folders.clear()
        action()
        own = [Path(folder) for folder in list(folders) if folder.startswith(root)]
        return sum(
            pq.read_metadata(file).num_rows for f in own for file in f.glob("*.parquet")
        )

    monkeypatch.setattr(Parquet, "read", noting)
    return measure


@pytest.mark.parametrize("start", [logs.start_call_outcomes, logs.start_error_alarm])
def test_a_log_batch_reads_no_more_after_ten_times_the_history(
    feed, store, rows_read, start
):
    def deliver(days, calls):
        # These log lines are made up for the test.
        line = {"stage": "extract", "message": "START with an ERROR"}
        ids = {
            100 * day + call: BASE_TIMESTAMP + timedelta(day)
            for day in days
            for call in calls
        }
        lines = [
            {**line, "log_id": n, "request_id": str(n), "ts": ts}
            for n, ts in ids.items()
        ]
        feed("job_log").deliver(lines, lambda log: start(log, store))

    deliver(range(2), range(50))
    early = rows_read(store.root.path, lambda: deliver([0], [1, 50]))
    deliver(range(2, 20), range(50))
    assert 0 < rows_read(store.root.path, lambda: deliver([1], [1, 50])) == early


@pytest.mark.parametrize(
    ("kind", "apply"), [(DailyRevenue, "merge"), (MonthlyFact, "record")]
)
def test_a_change_reads_one_id_range_however_many_there_are(
    spark, store, rows_read, kind, apply
):
    job = kind(store, rows_per_part=100)
    job.seed(
        create_table_df(
            spark, "sales_order", [order(sales_order_id=n) for n in range(200)]
        )
    )
    for orders in (200, 2000):
        job.merge(
            create_table_df(
                spark, "order_change", [change(n, "U", n) for n in range(orders)]
            )
        )
        batch = create_table_df(spark, "order_change", [change(10 * orders, "D", 77)])
        assert 0 < rows_read(store.root.path, lambda: getattr(job, apply)(batch)) <= 101


def test_batches_of_a_stream_with_state_are_handled_adaptively(feed, tmp_path):
    seen = []

    def note(batch, _):
        seen.append(
            (batch.count(), batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        )

    def start(log):
        return start_foreach_batch(
            log.dropDuplicates(["log_id"]), note, tmp_path / "job", None
        )

    feed("job_log").deliver([{"log_id": 1}] * 3, start)
    assert seen == [(1, "true")]


def test_a_query_with_a_root_takes_only_the_files_added_since(spark, tmp_path):
    for file_ids in ([1, 2], [], [2, 3]):
        arrivals = create_table_df(
            spark,
            "landed_file",
            [make_landed_file(n, "a.txt", b"hi") for n in file_ids],
        )
        arrivals.write.mode("append").parquet(str(tmp_path / "landed_file.parquet"))
        texts = queries.stream_text(spark, str(tmp_path), root=str(tmp_path / "texts"))
    assert sorted(row.file_id for row in texts.collect()) == [1, 2, 3]
    assert len(list(tmp_path.glob("texts/_checkpoint/commits/[0-9]"))) == 3
