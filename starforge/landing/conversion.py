"""Convert dimension and fact CSV files to Parquet, inferring their schemas."""

import logging
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import is_full_match
from starforge.landing.csv_files import (
    STATUS_OK,
    field_value,
    header_position,
    validate_csv_files,
    split_records,
)
from starforge.landing.objects import filter_star_csv_files
from starforge.schemas import InputError
from starforge.session import run_in_parallel, scratch_folder
from starforge.sources.store import TableStore

logger = logging.getLogger(__name__)

# Values with leading zeros, such as 007, are codes rather than numbers and remain strings.
_INTEGER_PATTERN = r"-?(0|[1-9][0-9]{0,17})"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"([.][0-9]+)?"

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
_TYPES = ("bigint", "double", "string")

_HEADER_NAME = "header_name"


def _required_type_index(value: Column) -> Column:
    return (
        F.when(is_full_match(value, _INTEGER_PATTERN), _TYPES.index("bigint"))
        .when(is_full_match(value, _NUMBER_PATTERN), _TYPES.index("double"))
        .when(value.isNotNull(), _TYPES.index("string"))
    )


def _infer_column_types(files_df: DataFrame) -> dict[str, dict[str, str]]:
    """Infer each table's column types from a full scan of its files."""
    headers_df = files_df.select(
        "table_name", F.posexplode("header").alias("position", "name")
    )
    value_types_df = (
        split_records(files_df, ["table_name", "header"])
        .select(
            "table_name", "fields", F.posexplode("header").alias("position", "name")
        )
        .select(
            *headers_df.columns,
            _required_type_index(field_value(F.col("position"))).alias("needed")
        )
    )
    column_types_df = (
        value_types_df.unionByName(headers_df, allowMissingColumns=True)
        .groupBy("table_name", "name")
        .agg(F.avg("position").alias("position"), F.max("needed").alias("needed"))
        .fillna({"needed": _TYPES.index("string")})
    )
    types_by_table: dict[str, dict[str, str]] = defaultdict(dict)
    for column in sorted(
        column_types_df.collect(), key=lambda row: (row.position, row.name)
    ):
        types_by_table[column.table_name][column.name] = _TYPES[column.needed]
    return types_by_table


def _build_typed_table(files_df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Parse CSV records and cast their fields to ``column_types``.

    Spark cannot write column names that differ only in case, so later ones get underscore suffixes.
    """
    columns = {}
    for header_name, data_type in column_types.items():
        name = header_name
        while name.lower() in columns:
            name += "_"
        value = field_value(header_position(header_name)).cast(data_type)
        columns[name.lower()] = value.alias(name, metadata={_HEADER_NAME: header_name})
    return split_records(files_df, ["header"]).select(*columns.values())


def with_header_names(converted_df: DataFrame) -> DataFrame:
    """Restore the original CSV header names on a converted table."""
    return converted_df.toDF(
        *[field.metadata[_HEADER_NAME] for field in converted_df.schema]
    )


def convert_star_files(landed_df: DataFrame, store: TableStore) -> list[str]:
    """Publish one Parquet table per ``dim_*`` or ``fact_*`` file name and return the table names.

    Files with the same name are unioned by column name. Non-UTF-8 files are logged and skipped.
    Raises ``InputError`` if a file is empty or there are no valid files to convert.
    """
    validated_df = validate_csv_files(
        filter_star_csv_files(landed_df), F.array().cast("array<string>")
    )
    with TableStore(
        store.spark, scratch_folder(store.spark, "conversion")
    ).update() as staged:
        staged.replace_parts("files", validated_df.drop("content"), F.col("table_name"))
    files_df = staged.read("files")
    sample_paths = dict(files_df.groupBy("status").agg(F.min("path")).collect())
    if "empty" in sample_paths:
        raise InputError(sample_paths["empty"], "input has no bytes")
    if "not_utf8" in sample_paths:
        logger.error(
            "ERROR: skipping files that are not UTF-8, such as %s",
            sample_paths["not_utf8"],
        )
    if STATUS_OK not in sample_paths:
        raise InputError("conversion", "there is no dimension or fact file to convert")

    types_by_table = _infer_column_types(files_df)
    with store.update() as draft:

        def convert_table(table: str) -> None:
            draft.replace(
                table,
                _build_typed_table(
                    staged.read("files", [table]), types_by_table[table]
                ),
            )

        run_in_parallel(store.spark, convert_table, types_by_table)
    return sorted(types_by_table)
