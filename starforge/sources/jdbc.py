"""JDBC access to a relational source database or warehouse.

Executors transfer all rows. A separate driver connection runs only the statements that Spark's
JDBC source does not support: holding a snapshot open, and loading staged rows in a transaction.
"""

import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from starforge.session import run_in_parallel

logger = logging.getLogger(__name__)

# List a schema's tables and views. Derby is the only supported database without information_schema.
STANDARD_CATALOG = (
    "SELECT table_name FROM information_schema.tables WHERE table_schema = {}"
)
DERBY_CATALOG = (
    "SELECT t.tablename FROM sys.systables t JOIN sys.sysschemas s ON s.schemaid = t.schemaid "
    "WHERE s.schemaname = {}"
)

REPEATABLE_READ = "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ"
STAGING_ATTEMPTS = 3

_SLICES_PER_TASK = 8


class _Slice(NamedTuple):
    low: int
    high: int
    rows: int


def quote_identifier(identifier: str) -> str:
    """Quote a SQL identifier to preserve its case and allow keywords such as ``transaction``."""
    return '"' + identifier.replace('"', '""') + '"'


def build_partition_predicates(key: str, boundaries: Sequence[int]) -> list[str]:
    """Build a predicate for null keys, and one per range defined by the ascending ``boundaries``.

    The outer ranges are unbounded, so every row matches exactly one predicate even if data changes.
    """
    quoted_key = quote_identifier(key)
    lower = [
        f"{quoted_key} IS NOT NULL",
        *(f"{quoted_key} > {bound}" for bound in boundaries),
    ]
    upper = [*(f" AND {quoted_key} <= {bound}" for bound in boundaries), ""]
    return [
        f"{quoted_key} IS NULL",
        *(low + high for low, high in zip(lower, upper, strict=True)),
    ]


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def sqlstate(error: Exception) -> str | None:
    """Return the SQLSTATE code of ``error``, if any, such as 28P01 for an invalid password."""
    code = None
    cause = error.java_exception if isinstance(error, Py4JJavaError) else None
    while cause is not None:
        if "getSQLState" in dir(cause):
            code = cause.getSQLState() or code
        cause = cause.getCause()
    return code and code[:5]


@dataclass(frozen=True)
class JdbcDatabase:
    """A single database schema accessed over JDBC.

    ``options`` are Spark JDBC options, such as the user and password. ``connections`` limits how
    many tasks read or write one table at a time. ``casts`` maps a column to the SQL type that it
    must be cast to on loading, such as ``{"created_time": "TIME"}``. ``split_columns`` maps a table
    to the partition column used for parallel reads.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = "public"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    casts: Mapping[str, str] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=dict)

    def list_tables(self) -> list[str]:
        """Return the sorted names of the schema's tables and views from the database catalog."""
        catalog_query = (
            DERBY_CATALOG if self.url.startswith("jdbc:derby:") else STANDARD_CATALOG
        )
        names = self._query(catalog_query.format(_quote_literal(self.schema)))
        return sorted(row[0] for row in names.collect())

    def columns(self, table: str) -> StructType:
        """Return the current schema of ``table``, with columns in table order."""
        return self._reader().option("dbtable", self._name(table)).load().schema

    def read(self, table: str, predicates: Sequence[str] = ()) -> DataFrame:
        """Read ``table`` in parallel, with one partition for each of ``predicates``, if given.

        Otherwise, partition by the table's ``split_columns`` entry, its first integral column, or
        its first numeric, date or timestamp column, in that order. An integral column gives ranges
        with roughly equal row counts; other types give equal-width ranges.
        """
        key = None if predicates else self._split_column(table)
        if key and isinstance(key.dataType, IntegralType):
            is_null, first, *rest = build_partition_predicates(
                key.name, self._cuts(table, key.name)
            )
            predicates = [f"{is_null} OR {first}", *rest]
        if predicates:
            return self.spark.read.jdbc(
                self.url,
                self._name(table),
                predicates=list(predicates),
                properties=self._options(),
            )
        reader = self._reader().option("dbtable", self._name(table))
        if key:
            quoted_key = quote_identifier(key.name)
            bounds_query = f"SELECT MIN({quoted_key}) AS low, MAX({quoted_key}) AS high FROM {self._name(table)}"
            bound_type = "bigint" if isinstance(key.dataType, NumericType) else "string"
            bounds = self._query(bounds_query)
            low, high = bounds.select(
                *[bounds[i].try_cast(bound_type) for i in (0, 1)]
            ).first()
            if low is not None and high is not None:
                reader = reader.options(
                    partitionColumn=quoted_key,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.connections,
                )
        return reader.load()

    def _split_column(self, table: str) -> StructField | None:
        columns = self.columns(table)
        if table in self.split_columns:
            return columns[self.split_columns[table]]
        preferred_types = (IntegralType, (NumericType, DateType, TimestampType))
        return next(
            (
                c
                for types in preferred_types
                for c in columns
                if isinstance(c.dataType, types)
            ),
            None,
        )

    def _cuts(self, table: str, key: str) -> list[int]:
        """Compute partition boundaries from a histogram of ``key``, splitting oversized buckets."""
        buckets = self._slices(table, key, None)
        rows_per_task = sum(bucket.rows for bucket in buckets) / self.connections
        while oversized := [
            b for b in buckets if b.rows > rows_per_task / 4 and b.low < b.high
        ]:
            splits = run_in_parallel(
                self.spark, lambda bucket: self._slices(table, key, bucket), oversized
            )
            buckets = [
                child for bucket in buckets for child in splits.get(bucket, [bucket])
            ]
        cumulative_rows = list(accumulate(bucket.rows for bucket in buckets))
        boundary_indices = {
            bisect_left(cumulative_rows, rows_per_task * task)
            for task in range(1, self.connections)
        }
        return [
            buckets[i].high for i in sorted(boundary_indices) if i < len(buckets) - 1
        ]

    def _slices(self, table: str, key: str, parent: _Slice | None) -> list[_Slice]:
        """Query the non-empty equal-width buckets in ``parent``, or one for all non-null keys."""
        quoted_key = quote_identifier(key)
        bucket_expr = "0"
        condition = "IS NOT NULL"
        if parent:
            low, high, _ = parent
            bounds = range(
                low, high, -((low - high) // (_SLICES_PER_TASK * self.connections))
            )
            cases = " ".join(
                f"WHEN {quoted_key} <= {bound} THEN {i}"
                for i, bound in enumerate(bounds)
            )
            bucket_expr = f"CASE {cases} ELSE -1 END"
            condition = f"BETWEEN {low} AND {high}"
        filtered_table = f"{self._name(table)} WHERE {quoted_key} {condition}"
        subquery = (
            f"SELECT {quoted_key} AS id, {bucket_expr} AS n FROM {filtered_table}"
        )
        histogram_query = f"SELECT MIN(id) AS low, MAX(id) AS high, COUNT(*) AS c FROM ({subquery}) ids GROUP BY n"
        return sorted(_Slice(*row) for row in self._query(histogram_query).collect())

    @contextmanager
    def frozen(self) -> Iterator["JdbcDatabase"]:
        """Yield a database whose read connections all share one consistent snapshot.

        PostgreSQL exports a snapshot that each read task imports, without blocking writers. Other
        databases cannot share a snapshot between connections, so their reads see live data.
        """
        if not self.url.startswith("jdbc:postgresql:"):
            logger.warning(
                "this database shares no snapshots; tables are read one by one"
            )
            yield self
            return
        with self.transaction() as statement:
            statement.execute(REPEATABLE_READ)
            result_set = statement.executeQuery("SELECT pg_export_snapshot()")
            result_set.next()
            init_sql = f"{REPEATABLE_READ}; SET TRANSACTION SNAPSHOT {_quote_literal(result_set.getString(1))}"
            yield replace(
                self, options={**self.options, "sessionInitStatement": init_sql}
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` atomically by column name, creating the table if it does not exist."""
        self._load({table: df}, emptied=[])

    def replace_all(
        self, dimensions: Mapping[str, DataFrame], facts: Mapping[str, DataFrame]
    ) -> dict[str, int]:
        """Replace these tables' rows in one transaction, in an order that respects foreign keys."""
        return self._load({**dimensions, **facts}, emptied=[*facts, *dimensions])

    @contextmanager
    def transaction(self) -> Iterator[JavaObject]:
        """Yield a ``java.sql.Statement``, committing on success and rolling back on failure."""
        jvm = self.spark._jvm
        if "driver" in self.options:
            # Make a JDBC driver that was shipped with --jars visible to java.sql.
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.options["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _load(
        self, tables: Mapping[str, DataFrame], emptied: Sequence[str]
    ) -> dict[str, int]:
        existing_tables = self.list_tables()
        for table, df in tables.items():
            if table not in existing_tables:
                self._writer(df.limit(0), table).save()
        staging_tables: list[str] = []
        try:
            staged = run_in_parallel(
                self.spark, lambda t: self._stage(tables[t], staging_tables), tables
            )
            with self.transaction() as statement:
                for table in emptied:
                    statement.execute(f"DELETE FROM {self._name(table)}")
                inserts = {
                    t: self._copy_statement(staged[t], t, tables[t].columns)
                    for t in tables
                }
                return {
                    table: statement.executeLargeUpdate(sql)
                    for table, sql in inserts.items()
                }
        finally:
            with self.transaction() as statement:
                for table in staging_tables:
                    statement.execute(f"DROP TABLE {self._name(table)}")

    def _stage(self, df: DataFrame, staging_tables: list[str]) -> str:
        """Write ``df`` to a new staging table, record it in ``staging_tables`` and return its name.

        Tasks commit independently, so losing an executor just after a commit causes a retry that
        inserts duplicates. A row count check detects this, and the write is retried in a new table.
        """
        expected_count = df.count()
        for _ in range(STAGING_ATTEMPTS):
            table = f"staging_{uuid.uuid4().hex}"
            self._writer(df.limit(0), table).save()
            staging_tables.append(table)
            self._writer(df, table).mode("append").save()
            if self._count(table) == expected_count:
                return table
        raise RuntimeError(
            "ERROR: staged rows keep differing from the rows that were sent"
        )

    def _count(self, table: str) -> int:
        return self._query(f"SELECT COUNT(*) AS n FROM {self._name(table)}").first()[0]

    def _copy_statement(self, source: str, target: str, columns: Sequence[str]) -> str:
        column_list = ", ".join(quote_identifier(name) for name in columns)
        select_list = ", ".join(
            (
                f"CAST({quote_identifier(name)} AS {self.casts[name]})"
                if name in self.casts
                else quote_identifier(name)
            )
            for name in columns
        )
        select_query = f"SELECT {select_list} FROM {self._name(source)}"
        return f"INSERT INTO {self._name(target)} ({column_list}) {select_query}"

    def _name(self, table: str) -> str:
        return f"{quote_identifier(self.schema)}.{quote_identifier(table)}"

    def _options(self) -> dict[str, str]:
        defaults = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        return {**defaults, **self.options}

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self._options())

    def _query(self, sql: str) -> DataFrame:
        return self._reader().option("query", sql).load()

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(url=self.url, **self._options())
        return writer.options(dbtable=self._name(table), numPartitions=self.connections)
