"""Jobs that read the ``landed_file`` table from a folder of ``<table>.parquet`` files.

Output tables are written under ``root``, which defaults to the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.parsing import parse_or_null
from starforge.landing import csv_files, objects, text_objects
from starforge.landing.conversion import convert_star_files, with_header_names
from starforge.quality.profile import profile_columns
from starforge.schemas import ADDRESS
from starforge.session import scratch_folder
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_file")


def select_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files selected for Parquet conversion, with their table names and sizes."""
    star_files_df = objects.filter_star_csv_files(_read_landed_files(spark, data_dir))
    size_bytes = F.length("content").cast("long").alias("size_bytes")
    return star_files_df.select("file_id", "path", "table_name", size_bytes)


def csv_scan_by_header(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read pending address files into one table, and record skipped files with their reasons."""
    pending_df = objects.filter_pending_csv_files(
        _read_landed_files(spark, data_dir), "address"
    )
    required_columns = F.lit(ADDRESS.names)
    invalid_df = csv_files.skipped_files(
        csv_files.validate_csv_files(pending_df, required_columns)
    )
    report_store = TableStore(spark, root or scratch_folder(spark, "skipped-files"))
    csv_files.report_skipped(objects.deduplicate_files(invalid_df), report_store)
    validated_df = csv_files.validate_csv_files(
        objects.deduplicate_files(pending_df), required_columns
    )
    address_id = parse_or_null(F.col("address_id"), ADDRESS["address_id"].dataType)
    return csv_files.parse_records_by_header(validated_df, ADDRESS.names).withColumn(
        "address_id", address_id
    )


def csv_to_parquet(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert dimension and fact CSV files to Parquet, then read back and profile each column."""
    store = TableStore(spark, root or scratch_folder(spark, "converted"))
    tables = convert_star_files(_read_landed_files(spark, data_dir), store)
    converted_dfs = {table: with_header_names(store.read(table)) for table in tables}
    return profile_columns(converted_dfs).select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        "distinct_count",
    )


def input_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pending source file is non-empty UTF-8 with all required columns."""
    return csv_files.check_source_files(_read_landed_files(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's header layouts with their first and last arrival times."""
    return csv_files.summarize_header_layouts(_read_landed_files(spark, data_dir))


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each text object."""
    return text_objects.get_latest_texts(_read_landed_files(spark, data_dir))
