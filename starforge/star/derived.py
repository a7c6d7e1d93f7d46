"""Tables derived from the star schema: a denormalized reporting table, a complete list of sellers,
and a sampled dataset for development."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import day_name
from starforge.functions.measures import MONEY_TYPE, order_value
from starforge.functions.predicates import all_not_null
from starforge.operators.frames import union_all
from starforge.operators.joins import semi_join, lookup
from starforge.session import run_in_parallel
from starforge.sources.store import TableStore
from starforge.star import labels

# The foreign keys that reference each source table. Later steps depend on earlier ones.
_REFERENCED_BY = (
    {
        "counterparty": [("sales_order", "counterparty_id")],
        "currency": [("sales_order", "currency_id")],
        "design": [("sales_order", "design_id")],
        "staff": [("sales_order", "staff_id")],
    },
    {
        "address": [
            ("sales_order", "agreed_delivery_location_id"),
            ("counterparty", "legal_address_id"),
        ],
        "department": [("staff", "department_id")],
    },
)


def sales_wide(source: Mapping[str, DataFrame]) -> DataFrame:
    """Return exactly one row per order row, with its revenue and a label from each dimension."""
    orders = labels.with_delivery_country(
        source["sales_order"], source["address"], "delivery_country"
    )
    for lookup_df in (
        labels.buyer_names(source["counterparty"]),
        labels.design_names(source["design"]),
        labels.seller_departments(source["staff"], source["department"]),
        labels.currency_codes(source["currency"]),
    ):
        orders = lookup(orders, lookup_df, lookup_df.columns[0])
    return orders.select(
        "sales_order_id",
        F.to_date("created_at").alias("created_date"),
        day_name("created_at").alias("day_name"),
        "units_sold",
        order_value().cast(MONEY_TYPE).alias("revenue"),
        "counterparty_legal_name",
        "design_name",
        "currency_code",
        "delivery_country",
        "department_name",
    )


def build_seller_members(
    staff: DataFrame, department: DataFrame, sales_order: DataFrame
) -> DataFrame:
    """Return exactly one row per seller, with placeholders for those that appear only in orders."""
    departments_df = labels.department_names(department).withColumn(
        "is_known", F.lit(True)
    )
    origin = F.when(F.count("is_known") > 0, "matched").otherwise("no_department")
    known_staff_df = (
        lookup(staff, departments_df, "department_id")
        .groupBy("staff_id")
        .agg(origin.alias("origin"), F.min("department_name").alias("department_name"))
    )
    order_stats_df = sales_order.groupBy("staff_id").agg(
        F.count("*").alias("order_rows"), F.min("created_at").alias("first_order_at")
    )
    return (
        known_staff_df.join(order_stats_df, "staff_id", "full")
        .filter(all_not_null("staff_id"))
        .fillna(
            {"origin": "placeholder", "department_name": "Unknown", "order_rows": 0}
        )
    )


def write_sample(
    source: Mapping[str, DataFrame],
    store: TableStore,
    share: float = 0.1,
    seed: int = 0,
) -> None:
    """Write all orders for a random ``share`` of buyers, plus exactly the rows they reference.

    Sampling uses a hash of the buyer id, so it is deterministic across runs and independent of row
    order and of a buyer's order count.
    """
    buyer_id = F.col("counterparty_id")
    normalized_hash = F.xxhash64(buyer_id, F.lit(seed)) / 2.0**64 + 0.5
    with store.update() as draft:
        draft.replace(
            "sales_order",
            source["sales_order"].filter(
                buyer_id.isNotNull() & (normalized_hash < share)
            ),
        )

        def copy_referenced_rows(
            table: str, foreign_keys: list[tuple[str, str]]
        ) -> None:
            key_dfs = [
                draft.read(child).select(column).toDF(f"{table}_id")
                for child, column in foreign_keys
            ]
            draft.replace(
                table, semi_join(source[table], union_all(key_dfs).distinct())
            )

        for step in _REFERENCED_BY:
            run_in_parallel(
                store.spark,
                lambda table, step=step: copy_referenced_rows(table, step[table]),
                step,
            )


def buyer_coverage(
    sales_order: DataFrame, design: DataFrame, address: DataFrame
) -> DataFrame:
    """Count each buyer's order rows and the distinct existing designs and locations referenced."""
    orders = sales_order
    for dimension_df, primary_key, foreign_key, alias in (
        (design, "design_id", "design_id", "design"),
        (address, "address_id", "agreed_delivery_location_id", "location"),
    ):
        lookup_df = dimension_df.select(
            F.col(primary_key).alias(foreign_key), F.col(primary_key).alias(alias)
        )
        orders = lookup(orders, lookup_df.distinct(), foreign_key)
    return orders.groupBy("counterparty_id").agg(
        F.count("*").alias("order_rows"),
        F.count_distinct("design").alias("designs"),
        F.count_distinct("location").alias("locations"),
    )
