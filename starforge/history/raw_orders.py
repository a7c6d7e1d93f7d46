"""Validate raw order rows and quarantine those that fail to parse."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.parsing import is_parseable
from starforge.functions.text import empty_to_null
from starforge.schemas import SALES_ORDER
from starforge.session import run_in_parallel
from starforge.sources.store import TableStore
from starforge.star.fact import FACT, fact_sales_order

QUARANTINE_TABLE = "quarantined_orders"


def _field_parse_checks() -> dict[str, Column]:
    return {
        field.name: is_parseable(F.col(field.name), field.dataType)
        for field in SALES_ORDER
    }


def is_valid_order() -> Column:
    """Check whether every order column is parseable. The result is never null."""
    # coalesce stops Spark from splitting the predicate and pushing it down to the scan, which
    # cannot use it.
    return F.coalesce(
        reduce(operator.and_, _field_parse_checks().values()), F.lit(False)
    )


def rejected(raw_df: DataFrame) -> DataFrame:
    """Return invalid rows unchanged, adding their unparseable columns as ``invalid_fields``."""
    invalid_fields = F.array(
        *[F.when(~is_valid, name) for name, is_valid in _field_parse_checks().items()]
    )
    return raw_df.filter(~is_valid_order()).withColumn(
        "invalid_fields", F.array_compact(invalid_fields)
    )


def build_valid_fact(raw_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Build fact rows from the valid raw rows, with the ``keep`` columns first."""
    casts = {
        f.name: empty_to_null(F.col(f.name)).try_cast(f.dataType) for f in SALES_ORDER
    }
    return fact_sales_order(raw_df.filter(is_valid_order()).withColumns(casts), keep)


def split_fact_and_quarantine(
    raw_df: DataFrame, keep: Sequence[str]
) -> dict[str, DataFrame]:
    """Split raw rows into fact and quarantine DataFrames, keyed by table name."""
    return {FACT: build_valid_fact(raw_df, keep), QUARANTINE_TABLE: rejected(raw_df)}


def backfill(snapshots: DataFrame, store: TableStore) -> None:
    """Publish the typed fact and quarantine tables for ``snapshots``, partitioned by run.

    Other runs in the store are left unchanged, so a corrected run can be backfilled on its own.
    """
    run_ids = [
        str(row.run_id) for row in snapshots.select("run_id").distinct().collect()
    ]
    outputs = split_fact_and_quarantine(snapshots, ["run_id"])
    with store.update() as draft:
        run_in_parallel(
            store.spark,
            lambda table: draft.replace_parts(
                table, outputs[table], F.col("run_id"), emptied=run_ids
            ),
            outputs,
        )


def count_invalid_fields(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows by run, order, column and invalid value."""
    raw_values = F.map_from_arrays(
        F.lit(SALES_ORDER.names), F.array(*SALES_ORDER.names)
    )
    return (
        quarantine_df.withColumn("column_name", F.explode("invalid_fields"))
        .withColumn("bad_value", raw_values[F.col("column_name")])
        .groupBy("run_id", "sales_order_id", "column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )
