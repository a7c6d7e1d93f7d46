"""Buyer reports: revenue concentration, cohort retention, reorder intervals and payments due."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import month_start, whole_seconds_between
from starforge.functions.measures import sum_money, order_value
from starforge.functions.predicates import all_not_null
from starforge.operators.frames import union_all
from starforge.operators.joins import lookup
from starforge.operators.ordered import (
    find_skewed_keys,
    with_previous,
    with_running_totals,
)
from starforge.operators.quantiles import histogram, percentile
from starforge.session import truncate_lineage

BUYER_KEY = "counterparty_id"


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank buyers by descending revenue per currency, with their share and cumulative share.

    Buyers without positive revenue are excluded. Most buyers use the same currency, so running
    totals are computed over range partitions instead of in a single task per currency.
    """
    buyer_revenue = (
        orders.filter(all_not_null("currency_id", BUYER_KEY))
        .groupBy("currency_id", BUYER_KEY)
        .agg(sum_money(order_value()).alias("revenue"))
        .filter(F.col("revenue") > 0)
        .withColumn("largest_first", -F.col("revenue"))
    )
    ranked = with_running_totals(
        buyer_revenue,
        group=["currency_id"],
        order=["largest_first", BUYER_KEY],
        amounts={"position": F.lit(1), "revenue_so_far": F.col("revenue")},
    )
    currency_totals = ranked.groupBy("currency_id").agg(
        F.sum("revenue").cast("double").alias("whole")
    )
    return lookup(ranked, currency_totals, "currency_id").select(
        "currency_id",
        BUYER_KEY,
        "revenue",
        "position",
        (F.col("revenue") / F.col("whole")).alias("share"),
        (F.col("revenue_so_far") / F.col("whole")).alias("cumulative_share"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts, defined by the month of the first order.

    Each buyer's orders are first aggregated to a set of months, which the date range keeps small.
    """

    def months_since_cohort(month_column: str) -> Column:
        return F.months_between(month_column, "cohort_month").cast("int")

    cohort_activity = truncate_lineage(
        orders.filter(all_not_null(BUYER_KEY, "created_at"))
        .groupBy(BUYER_KEY)
        .agg(F.collect_set(month_start("created_at")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_buyers"))
        .withColumn("months_since", months_since_cohort("month"))
    )
    return (
        cohort_activity.filter(F.col("months_since") == 0)
        .select("cohort_month", F.col("active_buyers").alias("cohort_size"))
        .withColumn("last_month", cohort_activity.agg(F.max("month")).scalar())
        .withColumn(
            "months_since",
            F.explode(F.sequence(F.lit(0), months_since_cohort("last_month"))),
        )
        .join(cohort_activity, ["cohort_month", "months_since"], "left")
        .select("cohort_month", "months_since", "cohort_size", "active_buyers")
        .fillna({"active_buyers": 0})
        .withColumn("retention", F.col("active_buyers") / F.col("cohort_size"))
    )


def _gap_statistics(steps: DataFrame) -> DataFrame:
    """Compute per-buyer statistics on the gaps between ``previous_at`` and ``created_at``.

    A buyer's gaps sum to at most the time span of the data, which limits the number of distinct
    whole-second gaps to about 11,000 over two years. This bounds the histogram size even for the
    largest buyer.
    """
    gaps = steps.withColumn(
        "gap", whole_seconds_between(F.col("previous_at"), F.col("created_at"))
    )
    return (
        histogram(gaps, [BUYER_KEY], "gap", F.max("created_at").alias("created_at"))
        .groupBy(BUYER_KEY)
        .agg(
            (F.sum("rows") + 1).alias("order_times"),
            F.max("created_at").alias("last_order_at"),
            percentile("gap", 50).alias("median_gap_seconds"),
            F.max("gap").alias("max_gap_seconds"),
        )
    )


def reorder_intervals(orders: DataFrame) -> DataFrame:
    """Compute each buyer's median and maximum order gap, flagging inactivity beyond that maximum.

    Non-skewed buyers need a single shuffle. Skewed buyers are too large for one task and are split
    into range partitions.
    """
    order_times = orders.filter(all_not_null(BUYER_KEY, "created_at")).select(
        BUYER_KEY, "created_at"
    )
    skewed_keys = find_skewed_keys(order_times, BUYER_KEY)
    is_skewed = F.col(BUYER_KEY).isin(skewed_keys)

    non_skewed_df = order_times.filter(~is_skewed).repartition(BUYER_KEY).distinct()
    previous_at = F.lag("created_at").over(
        Window.partitionBy(BUYER_KEY).orderBy("created_at")
    )
    lagged_dfs = [non_skewed_df.withColumn("previous_at", previous_at)]
    if skewed_keys:
        skewed_df = order_times.filter(is_skewed).distinct()
        lagged_dfs.append(
            with_previous(
                skewed_df, [BUYER_KEY], ["created_at"], "created_at", "previous_at"
            )
        )

    inactive_seconds = whole_seconds_between(
        F.col("last_order_at"), order_times.agg(F.max("created_at")).scalar()
    )
    buyer_stats = union_all(map(_gap_statistics, lagged_dfs))
    return buyer_stats.withColumn(
        "is_overdue", inactive_seconds > F.col("max_gap_seconds")
    )


def payments_due(orders: DataFrame, reporting_day: date) -> DataFrame:
    """Sum each buyer's orders placed by ``reporting_day`` and payable later, in 30-day buckets."""
    end_of_day = F.lit(reporting_day + timedelta(days=1)).cast("timestamp_ntz")
    days_until_due = F.datediff("agreed_payment_date", F.lit(reporting_day))
    buckets = {
        "due_1_30": days_until_due <= 30,
        "due_31_60": days_until_due.between(31, 60),
        "due_later": days_until_due > 60,
    }
    return (
        orders.filter(F.col("created_at") < end_of_day)
        .filter(F.col("agreed_payment_date") > reporting_day)
        .filter(all_not_null("units_sold", "unit_price"))
        .groupBy(BUYER_KEY, "currency_id")
        .agg(
            F.count("*").alias("order_rows"),
            *[
                sum_money(F.when(condition, order_value())).alias(name)
                for name, condition in buckets.items()
            ],
            F.min("agreed_payment_date").alias("next_due_date"),
        )
    )
