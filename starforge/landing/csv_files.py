"""Validate and parse landed CSV files using each file's own header."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions import csv_text
from starforge.functions.text import empty_to_null, file_name, utf8_or_null
from starforge.landing.objects import CSV_ZONES, in_zone, table_name
from starforge.operators.joins import lookup
from starforge.schemas import SOURCE_TABLES
from starforge.sources.store import TableStore

logger = logging.getLogger(__name__)

STATUS_OK = "ok"


def validate_csv_files(files_df: DataFrame, required_columns: Column) -> DataFrame:
    """Validate each file, adding ``text``, ``header``, ``status`` and ``missing_columns``.

    The status is the first match among 'empty', 'not_utf8', 'missing_column' and 'ok'.
    """
    status = (
        F.when(F.length("content") == 0, "empty")
        .when(F.col("text").isNull(), "not_utf8")
        .when(F.col("missing_columns") != "", "missing_column")
        .otherwise(STATUS_OK)
    )
    missing_columns = F.array_join(
        F.sort_array(F.array_except(required_columns, "header")), ","
    )
    return (
        files_df.withColumn("text", utf8_or_null(F.col("content")))
        .withColumn("header", csv_text.parse_header_names(F.col("text")))
        .withColumn("missing_columns", missing_columns)
        .withColumn("status", status)
        .withColumn(
            "missing_columns",
            F.when(F.col("status") == "missing_column", F.col("missing_columns")),
        )
    )


def split_records(files_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode validated files into one row per data record: ``keep_columns`` and raw ``fields``."""
    records_df = files_df.select(
        *keep_columns,
        F.explode(csv_text.extract_data_records(F.col("text"))).alias("record"),
    )
    return records_df.select(
        *keep_columns, csv_text.split_raw_fields(F.col("record")).alias("fields")
    )


def header_position(name: str) -> Column:
    """Return the zero-based index of ``name`` in ``header``, or -1 if it is missing."""
    return F.array_position("header", name).cast("int") - 1


def field_value(position: Column) -> Column:
    """Return the unquoted value at ``position`` in ``fields``, or null if empty or missing."""
    return empty_to_null(csv_text.unquoted(F.get("fields", position)))


def parse_records_by_header(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse files that passed validation into rows of ``file_id`` and string-typed ``columns``."""
    positions = {name: header_position(name) for name in columns}
    valid_df = files_df.filter(F.col("status") == STATUS_OK).withColumns(positions)
    values = [field_value(F.col(name)).alias(name) for name in columns]
    return split_records(valid_df, ["file_id", *columns]).select("file_id", *values)


def skipped_files(files_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reason for each."""
    invalid_df = files_df.filter(F.col("status") != STATUS_OK)
    return invalid_df.select("file_id", "path", "status", "missing_columns", "content")


def report_skipped(files_df: DataFrame, store: TableStore) -> None:
    """Publish the ``skipped_files`` table and log its location if it is not empty."""
    observation = Observation()
    store.replace(
        "skipped_files",
        skipped_files(files_df).observe(observation, F.count("*").alias("n")),
    )
    if skipped_count := observation.get["n"]:
        logger.warning(
            "skipped %d files; the reasons are stored in %s",
            skipped_count,
            store.root.path,
        )


def check_source_files(
    files_df: DataFrame, table_schemas: Mapping[str, StructType] = SOURCE_TABLES
) -> DataFrame:
    """Return the validation status and row count of each pending source table file.

    Validation runs before deduplication, so only the results are shuffled, not the file contents.
    """
    required_columns = F.map_from_arrays(
        F.lit(list(table_schemas)),
        F.array(*[F.lit(schema.names) for schema in table_schemas.values()]),
    )
    source_files_df = (
        files_df.filter(in_zone(CSV_ZONES.input, ".csv"))
        .withColumn("table_name", table_name())
        .filter(F.col("table_name").isin(*table_schemas))
    )
    row_count = F.size(csv_text.extract_data_records(F.col("text"))).cast("long")
    return (
        validate_csv_files(source_files_df, required_columns[F.col("table_name")])
        .withColumn("row_count", F.when(F.col("status") == STATUS_OK, row_count))
        .select("file_id", "table_name", "status", "missing_columns", "row_count")
        .distinct()
    )


def summarize_header_layouts(files_df: DataFrame) -> DataFrame:
    """Summarize the header lines of pending CSV files by file name, flagging the most common."""
    # Latin-1 decodes any byte, so the first line can be extracted even if the rest is not UTF-8.
    first_line = F.substring_index(F.decode("content", "ISO-8859-1"), "\n", 1)
    header = utf8_or_null(
        F.encode(F.regexp_replace(first_line, r"\r\z", ""), "ISO-8859-1")
    )
    layouts_df = (
        files_df.filter(in_zone(CSV_ZONES.input, ".csv"))
        .groupBy(file_name(F.col("path")).alias("file_name"), header.alias("header"))
        .agg(
            F.count_distinct("file_id").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("header") != "")
    )
    most_common_header = F.min_by("header", F.struct(-F.col("file_count"), "header"))
    most_common_df = layouts_df.groupBy("file_name").agg(
        most_common_header.alias("usual")
    )
    is_most_common = F.col("header") == F.col("usual")
    return lookup(layouts_df, most_common_df, "file_name").select(
        *layouts_df.columns, is_most_common.alias("is_usual")
    )
