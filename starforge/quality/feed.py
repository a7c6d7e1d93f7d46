"""Data quality audit of the order change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.predicates import all_not_null
from starforge.history.changes import is_delete
from starforge.operators.joins import lookup
from starforge.operators.ordered import with_running_minima
from starforge.schemas import ORDER_ID


def audit_change_feed(order_change: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Count duplicate, out-of-order and orphaned changes per arrival date and operation.

    ``overtaken`` counts changes that arrived after one with a higher id for the same order.
    ``after_delete`` counts changes with a higher id than a delete of the same order.
    ``unknown_order`` counts changes whose order is neither in ``sales_order`` nor inserted by the feed.
    """
    changes = order_change.groupBy("change_id", "arrived_at", "op", ORDER_ID).count()
    changes = with_running_minima(
        changes.withColumn("highest_first", F.bitwise_not("change_id")),
        [ORDER_ID],
        ["highest_first"],
        {"outranked_at": F.col("arrived_at")},
    )
    is_out_of_order = all_not_null(ORDER_ID) & (
        F.col("arrived_at") > F.col("outranked_at")
    )
    existing_orders = sales_order.select(ORDER_ID, F.lit("I").alias("op"))
    order_stats = (
        order_change.unionByName(existing_orders, allowMissingColumns=True)
        .groupBy(ORDER_ID)
        .agg(
            F.max("change_id").alias("last_change"),
            F.min(F.when(is_delete(), F.col("change_id"))).alias("first_delete"),
            F.bool_or(F.col("op") == "I").alias("is_known"),
        )
        .filter(all_not_null("last_change"))
    )
    return (
        lookup(changes, order_stats, ORDER_ID)
        .groupBy(F.to_date("arrived_at").alias("arrival_date"), "op")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(F.col("count") > 1).alias("redelivered"),
            F.count_if(is_out_of_order).alias("overtaken"),
            F.count_if(F.col("change_id") > F.col("first_delete")).alias(
                "after_delete"
            ),
            F.count_if(~F.col("is_known")).alias("unknown_order"),
            F.count_if(F.isnull(ORDER_ID)).alias("without_order"),
        )
    )
