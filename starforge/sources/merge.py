"""Merge changes into a stored table by rewriting only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import semi_join, anti_join
from starforge.operators.ranges import range_upper_bound
from starforge.sources.store import Draft, Version

UNDATED = "undated"

# Number of keys sampled for each new partition boundary.
_KEYS_PER_SPLIT_POINT = 16


def date_partition_name(date_col: Column) -> Column:
    """Return the partition name for a date. Null dates go to a separate partition."""
    return F.coalesce(date_col.cast("string"), F.lit(UNDATED))


def _collect_partition_names(partitions_df: DataFrame) -> list[str]:
    return sorted(str(row[0]) for row in partitions_df.distinct().collect())


def replace_by_key(
    draft: Draft, table: str, keys_df: DataFrame, df: DataFrame, partition_expr: Column
) -> list[str]:
    """Delete the rows of ``table`` that match ``keys_df``, then insert ``df``.

    A first pass reads only the columns needed to find the affected partitions. Only those are
    rewritten, and their names are returned. ``keys_df`` and ``df`` are each evaluated twice.
    """
    matched_df = semi_join(draft.read(table), keys_df)
    partitions = _collect_partition_names(
        matched_df.select(partition_expr).union(df.select(partition_expr))
    )
    if partitions:
        retained_df = anti_join(draft.read(table, partitions), keys_df)
        draft.replace_parts(
            table, retained_df.unionByName(df), partition_expr, partitions, gather=True
        )
    return partitions


def insert_missing_rows(
    draft: Draft, table: str, df: DataFrame, partition_expr: Column
) -> DataFrame:
    """Insert the rows of ``df`` missing from ``table`` and return the partitions ``df`` maps to.

    Those partitions are returned in full, and no others are read. ``df`` is evaluated twice.
    """
    if table not in draft.list_tables():
        draft.replace_parts(table, df.distinct(), partition_expr, gather=True)
        return draft.read(table)
    partitions = _collect_partition_names(df.select(partition_expr))
    if partitions:
        merged_df = draft.read(table, partitions).unionByName(df).distinct()
        draft.replace_parts(table, merged_df, partition_expr, gather=True)
    return draft.read(table, partitions)


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table range-partitioned on an integer ``key``, with partitions named by upper bound.

    Reading or updating a few keys touches only a few partitions of at most roughly
    ``rows_per_part`` rows each, regardless of table size.
    """

    name: str
    key: str
    rows_per_part: int = 4_000_000

    def parts_for(self, version: Version, keys_df: DataFrame) -> list[str]:
        """Return the names of the partitions whose ranges cover the keys in ``keys_df``."""
        return _collect_partition_names(
            keys_df.select(range_upper_bound(F.col(self.key), self._cuts(version)))
        )

    def write(self, draft: Draft, df: DataFrame) -> None:
        """Overwrite the partitions that ``df`` maps to, splitting any that are oversized.

        ``df`` is evaluated at least twice.
        """
        key = F.col(self.key)
        boundaries = self._cuts(draft)
        ranges_df = df.select(key, range_upper_bound(key, boundaries).alias("end"))
        oversized_df = (
            ranges_df.groupBy("end").count().filter(F.col("count") > self.rows_per_part)
        )
        if upper_bounds := [row.end for row in oversized_df.collect()]:
            # Size new partitions at about half the row limit.
            fraction = min(2 * _KEYS_PER_SPLIT_POINT / self.rows_per_part, 1.0)
            sample_df = (
                ranges_df.filter(F.col("end").isin(upper_bounds))
                .select(key)
                .sample(fraction, seed=0)
            )
            keys = sample_df.toArrow()[self.key].sort()
            boundaries = sorted(
                {
                    *boundaries,
                    *keys[_KEYS_PER_SPLIT_POINT::_KEYS_PER_SPLIT_POINT].to_pylist(),
                }
            )
        draft.replace_parts(
            self.name, df, range_upper_bound(key, boundaries), gather=True
        )

    def _cuts(self, version: Version) -> list[int]:
        table_exists = self.name in version.list_tables()
        return sorted(map(int, version.parts(self.name))) if table_exists else []
