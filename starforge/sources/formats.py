"""Data lake file formats: typed Parquet, and CSV that preserves text exactly."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from starforge.operators.frames import union_all
from starforge.schemas import InputError, column_named, cast_to_schema
from starforge.sources.files import Folder

# Quotes are doubled inside quoted fields, and a backslash is an ordinary character.
_CSV_QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

_HEADER_BYTES = 1 << 16
_HEADER_WITH_CRLF = re.compile(rb'(?:"[^"]*+"|[^"\r\n])*+\r\n')
_PART_FILE = re.compile(r"part-\d+-([0-9a-f-]{36})[^/]*$")


def _require_non_empty_paths(spark: SparkSession, paths: Sequence[str]) -> None:
    for path in paths:
        source = Folder(spark, path)
        if not source.exists():
            raise InputError(path, "input is missing")
        if source.size() == 0:
            raise InputError(path, "input has no bytes")


def _load(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load ``paths``, checking for missing or empty input only to diagnose a failure."""
    try:
        df = reader.load(list(paths))
    except (AnalysisException, Py4JJavaError):
        _require_non_empty_paths(spark, paths)
        raise
    if not df.columns:
        _require_non_empty_paths(spark, paths)
        raise InputError(paths[0], "input has no columns")
    return df


def _csv_reader(
    spark: SparkSession, multiline: bool, line_sep: str | None
) -> DataFrameReader:
    """Build a CSV reader. Only string columns need ``multiline``, which makes files unsplittable.

    Without an explicit ``line_sep``, Spark also normalizes line endings inside quoted fields.
    """
    reader = spark.read.format("csv").options(**_CSV_QUOTING, multiLine=multiline)
    return reader.option("lineSep", line_sep) if multiline and line_sep else reader


def _has_string_columns(columns: Sequence[str], schema: StructType | None) -> bool:
    non_string_columns = {
        field.name
        for field in schema or ()
        if not isinstance(field.dataType, StringType)
    }
    return not non_string_columns.issuperset(columns)


def _group_by_line_ending(
    spark: SparkSession, files: Iterable[str]
) -> dict[str, list[str]]:
    """Group files by their header's line ending, sampling one part file per Spark write job."""
    line_sep_by_source = {}
    files_by_line_sep = defaultdict(list)
    for file in files:
        source = _PART_FILE.sub(r"\1", file)
        if source not in line_sep_by_source:
            is_crlf = _HEADER_WITH_CRLF.match(
                Folder(spark, file).first_bytes(_HEADER_BYTES)
            )
            line_sep_by_source[source] = "\r\n" if is_crlf else "\n"
        files_by_line_sep[line_sep_by_source[source]].append(file)
    return files_by_line_sep


def read_csv_text(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header as string columns. Each file may use LF or CRLF line endings.

    ``schema`` is only used to determine whether the files are splittable.
    """
    raw_df = _load(spark, _csv_reader(spark, True, None).option("header", True), paths)
    # Spark labels an unnamed column _c<position>, and cannot validate file headers against that.
    has_unnamed = any(
        name == f"_c{position}" for position, name in enumerate(raw_df.columns)
    )
    files_by_line_sep = _group_by_line_ending(spark, map(unquote, raw_df.inputFiles()))

    def read_group(line_sep: str) -> DataFrame:
        reader = _csv_reader(
            spark, _has_string_columns(raw_df.columns, schema), line_sep
        ).schema(raw_df.schema)
        files = files_by_line_sep[line_sep] if len(files_by_line_sep) > 1 else paths
        return _load(
            spark, reader.options(header=True, enforceSchema=has_unnamed), files
        )

    return union_all(map(read_group, files_by_line_sep))


def _read_by_position(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = _csv_reader(spark, _has_string_columns(schema.names, schema), "\n")
    return _load(spark, reader.schema(string_schema), paths)


def _as_csv_field(field: StructField) -> Column:
    column = column_named(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.to_json(column).alias(field.name)
    if isinstance(field.dataType, BinaryType):
        return F.hex(column).alias(field.name)
    return column


@dataclass(frozen=True)
class Parquet:
    """Parquet datasets."""

    suffix = ".parquet"

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that fails if the output path exists."""
        return df.write.format("parquet")

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read files or folders. Passing ``schema`` skips the schema inference job."""
        reader = spark.read.format("parquet")
        return _load(spark, reader.schema(schema) if schema else reader, paths)


@dataclass(frozen=True)
class Csv:
    """UTF-8 CSV datasets. Nulls and empty strings are written as empty fields and read as null.

    A file with quoted line breaks is not splittable and must be read by a single task, so each
    file is capped at ``records_per_file`` records.
    """

    header: bool = True
    records_per_file: int = 1_000_000

    suffix = ".csv"

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that fails if the output path exists. Nested values become JSON."""
        # In single-column output, an unquoted empty field is a blank line, which readers skip.
        empty_field = '""' if len(df.columns) == 1 else ""
        serialized_df = df.select(*[_as_csv_field(field) for field in df.schema])
        return serialized_df.write.format("csv").options(
            **_CSV_QUOTING,
            header=self.header,
            lineSep="\n",
            nullValue=empty_field,
            emptyValue=empty_field,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            timeZone="UTC",
            maxRecordsPerFile=self.records_per_file,
        )

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read files or folders with the same columns; missing or zero-byte input is an error.

        With a header, columns in ``schema`` are cast by name and the others remain strings.
        Without one, ``schema`` is required and is applied by position.
        """
        if self.header:
            raw_df = read_csv_text(spark, paths, schema)
        elif schema:
            raw_df = _read_by_position(spark, paths, schema)
        else:
            raise ValueError("CSV without a header can only be read with a schema")
        return (
            cast_to_schema(raw_df, paths[0].rpartition("/")[2], schema)
            if schema
            else raw_df
        )


FileFormat = Parquet | Csv

PARQUET = Parquet()
CSV = Csv()
HEADERLESS_CSV = Csv(header=False)
