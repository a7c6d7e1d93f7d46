"""Data sources that expose a catalog of readable tables."""

from collections.abc import Collection, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import product
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import SOURCE_TABLES
from starforge.session import run_in_parallel
from starforge.sources.files import Folder
from starforge.sources.formats import CSV, PARQUET, FileFormat, read_csv_text


class Tables(Protocol):
    """An interface for listing and reading tables."""

    def list_tables(self) -> list[str]:
        """Return the names of all tables."""

    def read(self, table: str) -> DataFrame:
        """Read all rows and columns of ``table``."""


class Source(Protocol):
    """A data source for the extract stage."""

    def frozen(self) -> AbstractContextManager[Tables]:
        """Open a snapshot of all tables that stays consistent while they are read."""


class DataFrameSource:
    """A source backed by existing DataFrames."""

    def __init__(self, tables: dict[str, DataFrame]):
        self._tables = tables

    def list_tables(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def read(self, table: str) -> DataFrame:
        """Return the DataFrame registered as ``table``."""
        return self._tables[table]

    @contextmanager
    def frozen(self) -> Iterator[Tables]:
        """Yield this source as its own snapshot."""
        yield self


class FolderSource:
    """A source backed by a folder of ``<table>.parquet`` and ``<table>.csv`` files or datasets.

    If the folder also contains unrelated data, pass ``only`` as an allowlist of table names.
    """

    def __init__(
        self, spark: SparkSession, folder: str, only: Collection[str] | None = None
    ):
        self._folder = Folder(spark, folder)
        self._only = only

    def list_tables(self) -> list[str]:
        """Return the sorted names of the tables currently in the folder."""
        return sorted(self._catalog())

    def frozen(self) -> AbstractContextManager[Tables]:
        """Snapshot every table's file listing up front, so files added later are excluded."""
        spark = self._folder.spark
        catalog = self._catalog()

        def load_table(table: str) -> DataFrame:
            paths = [f"{self._folder.path}/{table}{catalog[table].suffix}"]
            if catalog[table] is CSV:
                return read_csv_text(spark, paths, SOURCE_TABLES.get(table))
            return PARQUET.read(spark, paths)

        return DataFrameSource(run_in_parallel(spark, load_table, catalog)).frozen()

    def _catalog(self) -> dict[str, FileFormat]:
        """Map each table to its file format, preferring Parquet when both formats exist."""
        formats = {
            name.removesuffix(file_format.suffix): file_format
            for file_format, name in product((CSV, PARQUET), self._folder.names())
            if name.endswith(file_format.suffix)
        }
        return {
            table: formats[table]
            for table in formats
            if self._only is None or table in self._only
        }


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``folder``."""
    return PARQUET.read(spark, [f"{folder}/{table}{PARQUET.suffix}"])


def read_tables(
    spark: SparkSession, folder: str, tables: Iterable[str] = tuple(SOURCE_TABLES)
) -> dict[str, DataFrame]:
    """Read ``tables`` from ``folder``, keyed by name. Defaults to the seven source tables."""
    return run_in_parallel(
        spark, lambda table: read_table(spark, folder, table), tables
    )
