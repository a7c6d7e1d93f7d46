"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import repartition_for_explode
from starforge.session import scratch_folder


def _hide_partitioning(col_name: str) -> Column:
    """Wrap a column in a no-op expression that hides its partitioning from the optimizer."""
    return F.greatest(col_name, col_name)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per key.

    No broadcast is forced, because dimensions grow over time. Spark broadcasts ``table`` while it
    is below the session's size threshold, and otherwise shuffles both sides and splits the skewed
    partitions. By default it only splits them if the join shares no shuffle with an upstream or
    downstream aggregation. Re-deriving the join key before and after the join guarantees this, and
    adds no shuffle when the table is broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table_keys = {key: f"_table_{key}" for key in keys}
    conditions = [
        F.col(key) == _hide_partitioning(table_key)
        for key, table_key in table_keys.items()
    ]
    joined_df = rows.join(table.withColumnsRenamed(table_keys), conditions, how)
    return joined_df.drop(*table_keys.values()).withColumns(
        {key: _hide_partitioning(key) for key in keys}
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_tile: int = 128
) -> DataFrame:
    """Run a salted inner join that spreads keys skewed on both sides across many tasks.

    Spark splits a join by input size, which does not reflect output size. Here each key's rows in
    ``right`` are hashed into tiles (salt buckets), and ``left`` rows are replicated to every tile.
    """
    tile_counts_df = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_tile).alias("_tiles")
    )
    hashed_tile = F.pmod(F.xxhash64(*right.columns), F.col("_tiles"))
    all_tiles = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_tiles") - 1))

    def add_salt(df: DataFrame, tile: Column) -> DataFrame:
        salted_df = (
            lookup(df, tile_counts_df, keys, "inner")
            .withColumn("_tile", tile)
            .drop("_tiles")
        )
        return repartition_for_explode(salted_df, *keys, "_tile")

    joined_df = (
        add_salt(left, all_tiles)
        .hint("merge")
        .join(add_salt(right, hashed_tile), [*keys, "_tile"])
    )
    return joined_df.drop("_tile")


def materialize_with_stats(table: DataFrame) -> DataFrame:
    """Write ``table`` to Parquet in shared scratch space and reread it to get size statistics.

    Spark estimates a join's size as the product of its inputs. With a join result as the lookup
    table, it would shuffle all the orders before discovering that a broadcast was possible.
    """
    path = scratch_folder(table.sparkSession, "lookup")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns. Nulls never match.

    Duplicates in ``keys`` don't affect the result, but deduplicate first if there may be many.
    """
    return lookup(rows, keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``semi_join``."""
    return lookup(rows, keys, keys.columns, "left_anti")
