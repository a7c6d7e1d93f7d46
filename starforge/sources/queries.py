"""Queries that export source tables in each file format and read them back.

Jobs write their tables under ``root``, which defaults to the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.frames import union_all
from starforge.session import scratch_folder
from starforge.sources.formats import CSV, HEADERLESS_CSV, PARQUET, FileFormat
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table, read_tables
from starforge.star.fact import FACT, fact_sales_order


def _round_trip_table(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    table: str,
    file_format: FileFormat,
) -> DataFrame:
    store = TableStore(spark, root or scratch_folder(spark, "export"), file_format)
    return store.replace(table, read_table(spark, data_dir, table))


def csv_round_trip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Round-trip addresses, including free-text columns, through CSV with a header."""
    return _round_trip_table(spark, data_dir, root, "address", CSV)


def csv_sink(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Round-trip designs, whose paths contain quotes and backslashes, through CSV with a header."""
    return _round_trip_table(spark, data_dir, root, "design", CSV)


def csv_scan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Round-trip orders through CSV with a header, restoring types by column name."""
    return _round_trip_table(spark, data_dir, root, "sales_order", CSV)


def csv_export_headerless(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Round-trip orders through headerless CSV, restoring types by column position."""
    return _round_trip_table(spark, data_dir, root, "sales_order", HEADERLESS_CSV)


def csv_sink_headerless(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Round-trip counterparties, including free-text columns, through headerless CSV."""
    return _round_trip_table(spark, data_dir, root, "counterparty", HEADERLESS_CSV)


def parquet_sink(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Commit orders to a Parquet table and read them back."""
    return _round_trip_table(spark, data_dir, root, "sales_order", PARQUET)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source orders from Parquet unchanged."""
    return read_table(spark, data_dir, "sales_order")


def require_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's row count, failing if a table is missing or zero bytes."""
    return union_all(
        df.agg(F.lit(table).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in read_tables(spark, data_dir).items()
    )
