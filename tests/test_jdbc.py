"""Tests for the JDBC source and warehouse, using an embedded Derby database."""

import uuid
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from starforge.operators.frames import create_small_dataframe
from starforge.plans.key_ranges import build_range_predicates
from starforge.plans.lake import Lake
from starforge.plans.refresh import load_warehouse_tables, refresh
from starforge.sources.jdbc import JdbcDatabase
from starforge.sources.tables import read_tables
from starforge.star.fact import FACT, FACT_DATE_COLUMNS
from starforge.star.keyed import build_keyed_star
from starforge.star.model import ORDER_FOREIGN_KEYS
from tests.support import to_row_multiset


def create_database(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    # Disable predicate pushdown: Derby stores Spark strings as CLOBs, which it cannot compare.
    return JdbcDatabase(
        spark, url, "APP", {"pushDownPredicate": "false"}, connections=3
    )


@pytest.fixture
def database(spark):
    return create_database(spark)


def ids(spark, *values):
    return create_small_dataframe(spark, [[value] for value in values], "id bigint")


def execute(database, *statements):
    with database.transaction() as statement:
        for sql in statements:
            statement.execute(sql)


def test_catalog_lists_tables_and_views_with_current_schema(database):
    execute(
        database,
        'CREATE TABLE "transaction" ("note" VARCHAR(9), "gone" INT, "at" TIMESTAMP)',
        'ALTER TABLE "transaction" DROP COLUMN "gone"',
        'CREATE VIEW "a ""view""" AS SELECT "note" FROM "transaction"',
        "CREATE TABLE other.hidden (n INT)",
    )
    assert database.list_tables() == ['a "view"', "transaction"]
    assert (
        database.columns("transaction").simpleString()
        == "struct<note:string,at:timestamp_ntz>"
    )
    assert database.read('a "view"').collect() == []


def test_partitioned_read_returns_all_rows(spark, database):
    df = ids(spark, None, -5, 1, 1, 2, 3, 2**40)
    database.append("t", df)
    assert database.read("t").rdd.getNumPartitions() == 3
    assert to_row_multiset(database.read("t")) == to_row_multiset(df)


def test_outlier_ids_do_not_skew_partitions(spark, database):
    database.append("t", ids(spark, -(2**63), *range(900), 2**40, 2**63 - 1))
    partition_sizes = to_row_multiset(database.read("t").select(F.spark_partition_id()))
    assert (
        partition_sizes.total() == 903
        and len(partition_sizes) == 3
        and max(partition_sizes.values()) <= 1.25 * 301
    )


def test_read_uses_configured_partition_column(spark, database):
    rows = [(7, date(2024, 1, day)) for day in range(1, 32)]
    df = create_small_dataframe(spark, [*rows, (7, None)], "kind int, day date")
    database.append("t", df)
    result_df = replace(database, split_columns={"t": "day"}).read("t")
    assert (
        to_row_multiset(result_df) == to_row_multiset(df)
        and len(to_row_multiset(result_df.select(F.spark_partition_id()))) == 3
    )


def test_stale_range_predicates_read_every_row_exactly_once(spark, database):
    df = ids(spark, None, -5, *range(40), 2**40)
    database.append("t", df)
    predicates = build_range_predicates(ids(spark, *range(10, 30)), "id", 4)
    assert len(predicates) == 5
    assert to_row_multiset(database.read("t", predicates)) == to_row_multiset(df)


def test_append_matches_columns_by_name_and_applies_configured_casts(spark, database):
    execute(database, 'CREATE TABLE "t" ("a" INT, "b" CHAR(1))')
    database_with_casts = replace(database, casts={"b": "CHAR(1)"})
    database_with_casts.append(
        "t", create_small_dataframe(spark, [(1, 2)], "a int, b int")
    )
    database_with_casts.append(
        "t", create_small_dataframe(spark, [(2, 1)], "b int, a int")
    )
    assert to_row_multiset(database.read("t")) == {(1, "2"): 2}


def test_refresh_respects_foreign_keys_and_is_atomic(spark, database):
    execute(
        database,
        'CREATE TABLE "dim" ("id" BIGINT PRIMARY KEY)',
        'CREATE TABLE "fact" ("id" BIGINT REFERENCES "dim")',
    )
    for key in (1, 2, 2):
        database.replace_all({"dim": ids(spark, key)}, {"fact": ids(spark, key, key)})
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.replace_all({"dim": ids(spark, 3)}, {"fact": ids(spark, 4)})
    assert to_row_multiset(database.read("dim")) == {(2,): 1}
    assert to_row_multiset(database.read("fact")) == {(2,): 2}
    assert database.list_tables() == ["dim", "fact"]


def test_rows_staged_twice_by_task_retry_are_loaded_once(spark, database, monkeypatch):
    original_writer = JdbcDatabase._writer
    tables_with_duplicates = []

    def duplicate_first_write(self, df, table):
        if not tables_with_duplicates and not df.isEmpty():
            tables_with_duplicates.append(table)
            df = df.union(df)
        return original_writer(self, df, table)

    monkeypatch.setattr(JdbcDatabase, "_writer", duplicate_first_write)
    database.append("t", ids(spark, 1, 2))
    assert tables_with_duplicates and to_row_multiset(database.read("t")) == Counter(
        [(1,), (2,)]
    )


def test_postgresql_readers_use_exported_snapshot(spark, monkeypatch):
    # The query result is mocked; the host and password are dummy values.
    statement = Mock(**{"executeQuery.return_value.getString.return_value": "0003-1B"})
    monkeypatch.setattr(
        JdbcDatabase, "transaction", lambda self: nullcontext(statement)
    )
    source = JdbcDatabase(
        spark, "jdbc:postgresql://db.invalid/shop", options={"password": "pw"}
    )
    with source.frozen() as snapshot:
        assert snapshot.options["sessionInitStatement"].endswith(
            "SET TRANSACTION SNAPSHOT '0003-1B'"
        )
        assert "pw" not in repr(snapshot)


def test_connection_failure_is_logged_with_sqlstate(spark, tmp_path, caplog):
    with pytest.raises(Py4JJavaError):
        refresh(
            JdbcDatabase(spark, "jdbc:derby:memory:nowhere"),
            Lake(spark, tmp_path),
            None,
        )
    assert "ERROR: extract failed, sqlstate=XJ004" in caplog.text


def test_keyed_star_satisfies_primary_and_foreign_key_constraints(
    spark, data_sets, database
):
    star_tables = build_keyed_star(read_tables(spark, data_sets["awkward"]))
    load_warehouse_tables(database, star_tables)
    for table, df in star_tables.items():
        execute(
            database,
            f'ALTER TABLE "{table}" ALTER COLUMN "{df.columns[0]}" NOT NULL',
            f'ALTER TABLE "{table}" ADD PRIMARY KEY ("{df.columns[0]}")',
        )
    foreign_keys = {
        key: table for table, key in ORDER_FOREIGN_KEYS.items() if key != "staff_id"
    }
    foreign_keys |= {
        "sales_staff_id": "dim_staff",
        **dict.fromkeys(FACT_DATE_COLUMNS, "dim_date"),
    }
    for key, table in foreign_keys.items():
        execute(
            database,
            f'ALTER TABLE "{FACT}" ADD FOREIGN KEY ("{key}") REFERENCES "{table}"',
        )
