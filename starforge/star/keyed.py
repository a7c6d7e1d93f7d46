"""Build a star schema with valid primary and foreign keys from a source that enforces neither."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.predicates import all_not_null
from starforge.schemas import ORDER_ID
from starforge.session import truncate_lineage
from starforge.star.fact import fact_sales_order, get_latest_versions
from starforge.star.model import ORDER_FOREIGN_KEYS, build_star_tables

NULL_ID_ORDERS_TABLE = "orders_without_id"


def _build_keyed_dimension(
    dimension_df: DataFrame, referenced_keys_df: DataFrame
) -> DataFrame:
    key, *attributes = dimension_df.columns
    members_df = dimension_df.groupBy(key).agg(
        F.max(F.struct(*attributes)).alias("member")
    )
    return (
        members_df.join(referenced_keys_df.toDF(key).distinct(), key, "full")
        .filter(all_not_null(key))
        .select(key, "member.*", F.isnull("member").alias("is_placeholder"))
    )


def build_keyed_star(source: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the seven star tables with one row per id and a dimension row for every foreign key.

    Orders are deduplicated to their latest version, and dimension members to their greatest row,
    compared column by column with nulls lowest. Members with no matching department or address
    keep their other attributes. Only keys that appear solely in orders get a row of nulls, flagged
    ``is_placeholder``. Orders with a null id are excluded; see ``orders_without_id``.
    """
    orders = truncate_lineage(get_latest_versions(source["sales_order"]))
    star_tables = build_star_tables({**source, "sales_order": orders}, how="left")
    for dimension, key in ORDER_FOREIGN_KEYS.items():
        star_tables[dimension] = _build_keyed_dimension(
            star_tables[dimension], orders.select(key)
        )
    return star_tables


def orders_without_id(orders: DataFrame) -> DataFrame:
    """Return the fact rows with a null primary key, to be quarantined in a separate table."""
    return fact_sales_order(orders).filter(F.isnull(ORDER_ID))
