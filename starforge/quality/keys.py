"""Audits of the primary and foreign key constraints that the source does not enforce.

Tables are aggregated to row counts per key before joining, so a key duplicated on both sides
multiplies two counts instead of fanning out rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import month_start
from starforge.functions.measures import sum_money, order_value
from starforge.functions.predicates import all_not_null
from starforge.operators.frames import union_all
from starforge.operators.joins import lookup, materialize_with_stats
from starforge.schemas import column_named
from starforge.star.model import ORDER_FOREIGN_KEYS

# Dimensions copied from a single source table.
_COPIED_DIMENSIONS = {
    "dim_design": "design",
    "dim_currency": "currency",
    "dim_location": "address",
}

# Dimensions built by a join, mapped to (base table, join key, referenced table).
_JOINED_DIMENSIONS = {
    "dim_staff": ("staff", "department_id", "department"),
    "dim_counterparty": ("counterparty", "legal_address_id", "address"),
}


def _count_rows_per_id(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    return tables[table].groupBy(f"{table}_id").count()


def _count_join_matches(tables: Mapping[str, DataFrame], dimension: str) -> DataFrame:
    """Count ``source_rows`` and join ``matches`` per row for each dimension member and join key."""
    base_table, join_key, referenced_table = _JOINED_DIMENSIONS[dimension]
    member_counts = tables[base_table].groupBy(f"{base_table}_id", join_key).count()
    return lookup(
        member_counts.toDF("member_id", "join_key", "source_rows"),
        _count_rows_per_id(tables, referenced_table).toDF("join_key", "matches"),
        "join_key",
    ).fillna({"matches": 0})


def _count_dimension_rows(tables: Mapping[str, DataFrame], dimension: str) -> DataFrame:
    """Count ``dimension_rows`` per source ``key_value``; the count is 0 if a join drops the key."""
    if dimension in _COPIED_DIMENSIONS:
        counts = _count_rows_per_id(tables, _COPIED_DIMENSIONS[dimension])
    else:
        by_member = _count_join_matches(tables, dimension).groupBy("member_id")
        counts = by_member.agg(F.sum(F.col("source_rows") * F.col("matches")))
    return counts.toDF("key_value", "dimension_rows")


def audit_join_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the staff and counterparties that their dimension join drops or duplicates."""
    match_counts = union_all(
        _count_join_matches(tables, dimension).withColumn("dimension", F.lit(dimension))
        for dimension in _JOINED_DIMENSIONS
    )
    effect = F.when(F.col("matches") == 0, "dropped").otherwise("multiplied")
    return match_counts.filter(F.col("matches") != 1).select(
        "dimension",
        "member_id",
        "join_key",
        "source_rows",
        "matches",
        effect.alias("effect"),
    )


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return order foreign keys missing from their dimension, with the cause. Scans orders once."""
    fact_keys = (
        tables["sales_order"]
        .select(
            *[
                F.col(key).alias(dimension)
                for dimension, key in ORDER_FOREIGN_KEYS.items()
            ]
        )
        .unpivot([], list(ORDER_FOREIGN_KEYS), "dimension", "key_value")
        .groupBy("dimension", "key_value")
        .agg(F.count("*").alias("fact_rows"))
    )
    dimension_keys = union_all(
        _count_dimension_rows(tables, dimension).withColumn(
            "dimension", F.lit(dimension)
        )
        for dimension in ORDER_FOREIGN_KEYS
    )
    cause = (
        F.when(F.col("key_value").isNull(), "null_key")
        .when(F.col("dimension_rows").isNull(), "not_in_source")
        .when(F.col("dimension_rows") == 0, "lost_in_join")
    )
    return (
        fact_keys.join(dimension_keys, ["dimension", "key_value"], "left")
        .select("dimension", "key_value", cause.alias("cause"), "fact_rows")
        .filter(all_not_null("cause"))
    )


def star_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile source rows and revenue with the fully joined star schema, per month and currency.

    The star schema is not built. Instead, each order is weighted by its join fan-out: the product
    of its matching row counts in each dimension.
    """
    orders, fanout = tables["sales_order"], F.lit(1)
    for dimension, key in ORDER_FOREIGN_KEYS.items():
        counts = _count_dimension_rows(tables, dimension).toDF(key, dimension)
        orders = lookup(
            orders,
            (
                materialize_with_stats(counts)
                if dimension in _JOINED_DIMENSIONS
                else counts
            ),
            key,
        )
        fanout = fanout * F.coalesce(dimension, F.lit(0))
    return orders.groupBy(
        month_start("created_at").alias("month_start"), "currency_id"
    ).agg(
        F.count("*").alias("source_rows"),
        F.count_if(fanout == 0).alias("lost_rows"),
        F.sum(fanout).alias("joined_rows"),
        sum_money(order_value()).alias("source_revenue"),
        sum_money(order_value() * fanout).alias("joined_revenue"),
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null and duplicate keys (each table's first column), separating copies from conflicts."""

    def count_rows_per_key(table: str, df: DataFrame) -> DataFrame:
        distinct_rows = df.groupBy(*map(column_named, df.columns)).agg(
            F.count("*").alias("_copies")
        )
        key = column_named(df.columns[0]).alias("key_value")
        return distinct_rows.groupBy(F.lit(table).alias("table_name"), key).agg(
            F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )

    is_null_key = F.col("key_value").isNull()
    problem = F.when(is_null_key, "null_key").when(
        F.col("distinct_rows") == 1, "copies"
    )
    return (
        union_all(count_rows_per_key(table, df) for table, df in tables.items())
        .filter(is_null_key | (F.col("row_count") > 1))
        .withColumn("problem", problem.otherwise("conflict"))
    )
