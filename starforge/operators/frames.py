"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starforge.session import get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert a small set of metadata rows to an Arrow table matching a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Rebalance a scan only if it would leave at least three quarters of the cores idle.

    Database reads are limited to a few connections and would otherwise produce equally few files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() * 4 <= num_cores else df


def repartition_for_explode(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Use all shuffle partitions, since Spark would otherwise size them for the unexploded rows."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def group_by_partition_bucket(df: DataFrame, num_buckets: int = 512) -> GroupedData:
    """Group rows by input partition id modulo ``num_buckets``.

    This lets a table-wide sketch be merged per bucket first, rather than all in one final task.
    """
    return df.withColumn("lane", F.spark_partition_id() % num_buckets).groupBy("lane")


def sort_with_tiebreaker(df: DataFrame, key: str) -> DataFrame:
    """Sort by ``key`` ascending, nulls last.

    A row hash breaks ties, which lets the sort spread a hot key across multiple tasks.
    """
    return df.orderBy(F.asc_nulls_last(key), F.xxhash64(*df.columns))


def get_first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first rows deterministically, sorting by all columns left to right, nulls last."""
    return df.orderBy(*[F.asc_nulls_last(name) for name in df.columns]).limit(num_rows)
