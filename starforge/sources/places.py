"""Open a source or warehouse from a path."""

import json
from pathlib import Path

from pyspark.sql import SparkSession

from starforge.sources.jdbc import JdbcDatabase
from starforge.sources.tables import FolderSource, Source
from starforge.sources.warehouse import ParquetWarehouse, Warehouse


def _open_database(spark: SparkSession, config_path: str) -> JdbcDatabase:
    """Open a JDBC database from a config file, which keeps passwords out of the process list."""
    return JdbcDatabase(
        spark, **json.loads(Path(config_path).read_text(encoding="utf-8"))
    )


def open_source(spark: SparkSession, path: str) -> Source:
    """Open a database for a ``.json`` config file, otherwise a versioned store or plain folder."""
    if path.endswith(".json"):
        return _open_database(spark, path)
    warehouse = ParquetWarehouse(spark, path)
    return warehouse if warehouse.store.current().number else FolderSource(spark, path)


def open_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Open a database for a ``.json`` config file, otherwise a versioned Parquet store."""
    return (
        _open_database(spark, path)
        if path.endswith(".json")
        else ParquetWarehouse(spark, path)
    )
