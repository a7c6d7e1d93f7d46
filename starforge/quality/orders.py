"""Validation of order amounts and dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import month_start
from starforge.functions.predicates import all_not_null
from starforge.operators.joins import lookup
from starforge.operators.quantiles import bucketed_median

# Prices have ten digits, giving 200,000 buckets of at most 100,000 distinct prices each.
_PRICE_BUCKET_WIDTH = 1000


def order_rules() -> dict[str, Column]:
    """Return the order validation rules by name. A rule is null (unknown) if any input is null."""
    created_date = F.to_date("created_at")
    return {
        "units_positive": F.col("units_sold") > 0,
        "price_positive": F.col("unit_price") > 0,
        "updated_after_created": F.col("last_updated") >= F.col("created_at"),
        "delivery_after_created": F.col("agreed_delivery_date") >= created_date,
        "payment_after_created": F.col("agreed_payment_date") >= created_date,
    }


def count_rule_outcomes(orders: DataFrame) -> DataFrame:
    """Count passed, failed and unknown rows per creation month and validation rule."""
    outcomes = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(condition).alias("passed_rows"),
            F.count_if(~condition).alias("failed_rows"),
            F.count_if(condition.isNull()).alias("unknown_rows"),
        )
        for name, condition in order_rules().items()
    ]
    by_month = orders.groupBy(month_start("created_at").alias("month_start"))
    return by_month.agg(F.array(*outcomes).alias("rules")).select(
        "month_start", F.inline("rules")
    )


def price_outliers(orders: DataFrame, factor: int = 10, min_rows: int = 5) -> DataFrame:
    """Return order rows priced more than ``factor`` times above or below the exact median.

    Medians are computed per design and currency. Groups smaller than ``min_rows`` are skipped.
    """
    group_keys = ["design_id", "currency_id"]
    price = F.col("unit_price")
    median = F.col("median")
    priced_orders = orders.select("sales_order_id", *group_keys, price).filter(
        all_not_null(*group_keys, "unit_price")
    )
    medians = bucketed_median(
        priced_orders,
        group_keys,
        "unit_price",
        F.floor(price.cast("long") / _PRICE_BUCKET_WIDTH),
    )
    return (
        lookup(
            priced_orders,
            medians.filter(F.col("group_rows") >= min_rows),
            group_keys,
            "inner",
        )
        .filter((price > median * factor) | (price * factor < median))
        .select(*priced_orders.columns, median.alias("median_price"), "group_rows")
    )
