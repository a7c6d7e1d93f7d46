"""Sales reports by period, product, country and staff member."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import explode_date_range, month_start
from starforge.functions.measures import sum_money, order_value, total
from starforge.functions.predicates import all_not_null
from starforge.operators.joins import semi_join, lookup
from starforge.session import truncate_lineage
from starforge.star import labels
from starforge.star.calendar import date_bounds
from starforge.star.fact import FACT

# 52 weeks, so that a day is compared with the same weekday.
YEAR_OVER_YEAR_LAG_DAYS = 364


def quarterly_revenue(star: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate revenue by quarter, department and currency, with inner join semantics.

    Unmatched keys drop a fact row and duplicate dimension rows fan it out. Both sides are
    pre-aggregated, so duplicates become multipliers instead of extra rows.
    """
    quarters = star["dim_date"].select(
        F.col("date_id").alias("created_date"), "year", "quarter"
    )
    sales = (
        lookup(star[FACT], quarters, "created_date", "inner")
        .groupBy(
            "year", "quarter", F.col("sales_staff_id").alias("staff_id"), "currency_id"
        )
        .agg(F.count("*").alias("fact_rows"), F.sum(order_value()).alias("amount"))
    )
    fanout = F.lit(1)
    for dimension, join_key, label in (
        ("dim_staff", "staff_id", "department_name"),
        ("dim_currency", "currency_id", "currency_name"),
    ):
        dim_counts = (
            star[dimension].groupBy(join_key, label).agg(F.count("*").alias(dimension))
        )
        sales = lookup(sales, dim_counts, join_key, "inner")
        fanout = fanout * F.col(dimension)
    return sales.groupBy("year", "quarter", "department_name", "currency_name").agg(
        F.sum(F.col("fact_rows") * fanout).alias("row_count"),
        sum_money(F.col("amount") * fanout).alias("revenue"),
    )


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Roll up sales per currency by month, quarter, year and all time, with exact buyer counts.

    The four grouping sets are computed from monthly totals per buyer, not from the order rows.
    """
    periods = {
        "year": F.year("month_start"),
        "quarter": F.quarter("month_start"),
        "month": F.month("month_start"),
    }
    grouping_sets = [
        ["currency_id", *list(periods)[:depth]] for depth in range(len(periods) + 1)
    ]
    level_labels = [F.when(F.col(name).isNotNull(), name) for name in reversed(periods)]
    return (
        orders.filter(all_not_null("created_at"))
        .groupBy(
            "currency_id",
            month_start("created_at").alias("month_start"),
            "counterparty_id",
        )
        .agg(
            F.count("*").alias("order_rows"),
            F.sum("units_sold").alias("units"),
            F.sum(order_value()).alias("revenue"),
        )
        .withColumns(periods)
        .groupingSets(grouping_sets, "currency_id", *periods)
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.count_distinct("counterparty_id").alias("buyers"),
            total("units").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("level", F.coalesce(*level_labels, F.lit("all")))
        .select(
            "currency_id", "level", *periods, "order_rows", "buyers", "units", "revenue"
        )
    )


def staff_ranking(
    sales_order: DataFrame, staff: DataFrame, department: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` sellers by revenue per department, year and currency, including ties.

    A seller in several departments is assigned to the one with the smallest id. Spark applies the
    rank limit within each task before the shuffle, so a large department is not a bottleneck.
    """
    department_names = labels.department_names(department)
    staff_departments = labels.label_per_key(
        semi_join(staff, department_names.select("department_id")),
        "staff_id",
        "department_id",
    )
    group_keys = ["year", "currency_id", "department_id"]
    sellers = (
        sales_order.filter(all_not_null("created_at", "currency_id"))
        .groupBy(F.year("created_at").alias("year"), "currency_id", "staff_id")
        .agg(sum_money(order_value()).alias("revenue"))
        .transform(lookup, staff_departments, "staff_id", "inner")
    )
    totals = sellers.groupBy(*group_keys).agg(
        sum_money("revenue").alias("department_revenue")
    )
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(F.desc("revenue")))
    return (
        sellers.withColumn("sales_rank", rank)
        .filter(F.col("sales_rank") <= top)
        .join(totals, group_keys)
        .transform(lookup, department_names, "department_id")
        .select(
            *group_keys,
            "department_name",
            "staff_id",
            "revenue",
            "sales_rank",
            "department_revenue"
        )
    )


def top_designs_by_country(
    sales_order: DataFrame, address: DataFrame, design: DataFrame, top: int = 5
) -> DataFrame:
    """Return the ``top`` designs by units per delivery country, breaking ties by smallest id.

    Spark applies the rank limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy("country").orderBy(F.desc("units"), "design_id")
    return (
        labels.with_delivery_country(
            sales_order.filter(all_not_null("design_id", "units_sold")), address
        )
        .filter(all_not_null("country"))
        .groupBy("country", "design_id")
        .agg(F.sum("units_sold").alias("units"), F.count("*").alias("order_rows"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .transform(lookup, labels.design_names(design), "design_id")
        .select(
            "country", "position", "design_id", "design_name", "units", "order_rows"
        )
    )


def daily_sales_trend(orders: DataFrame) -> DataFrame:
    """Return units for every day, with rolling 7-day, year-to-date and prior-year values.

    Orders are scanned once and aggregated by day. All later steps work on the daily totals.
    """
    daily_totals = truncate_lineage(
        orders.filter(all_not_null("created_at"))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count("*").alias("order_rows"), F.sum("units_sold").alias("units"))
    )
    lag = F.col("age")
    lagged_totals = daily_totals.withColumn(
        "age", F.explode(F.lit([*range(7), YEAR_OVER_YEAR_LAG_DAYS]))
    ).withColumn("date_id", F.col("day") + lag)
    date_spine = date_bounds(daily_totals, ["day"]).withColumn(
        "date_id", explode_date_range("first_day", "last_day")
    )

    def sum_units_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("units")))

    has_prior_year = (
        F.datediff("date_id", F.min("first_day")) >= YEAR_OVER_YEAR_LAG_DAYS
    )
    ytd_window = Window.partitionBy(F.year("date_id")).orderBy("date_id")
    year_to_date = F.sum("units").over(ytd_window).alias("units_year_to_date")
    return (
        date_spine.join(lagged_totals, "date_id", "left")
        .groupBy("date_id")
        .agg(
            total(F.when(lag == 0, F.col("order_rows"))).alias("order_rows"),
            sum_units_if(lag == 0).alias("units"),
            sum_units_if(lag < 7).alias("units_7_days"),
            F.when(has_prior_year, sum_units_if(lag == YEAR_OVER_YEAR_LAG_DAYS)).alias(
                "units_last_year"
            ),
        )
        .select(
            "date_id",
            "order_rows",
            "units",
            "units_7_days",
            year_to_date,
            "units_last_year",
        )
    )


def order_hours(orders: DataFrame) -> DataFrame:
    """Count orders and sellers in each of the 168 hours of the week, for each year with orders."""
    group_keys = ["year", "day_of_week", "hour"]
    hourly_counts = (
        orders.filter(all_not_null("created_at"))
        .groupBy(F.year("created_at"), F.weekday("created_at"), F.hour("created_at"))
        .agg(F.count("*"), F.count_distinct("staff_id"))
        .toDF(*group_keys, "order_rows", "sellers")
    )
    hour_of_week = F.col("day_of_week") * 24 + F.col("hour")
    map_entry = F.struct(hour_of_week, F.struct("order_rows", "sellers"))
    return (
        hourly_counts.groupBy("year")
        .agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("week"),
            F.sum("order_rows").alias("year_rows"),
        )
        .withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("figures", F.try_element_at("week", hour_of_week))
        .select(*group_keys, "figures.*", "year_rows")
        .fillna(0, ["order_rows", "sellers"])
        .withColumn("share", F.col("order_rows") / F.col("year_rows"))
        .drop("year_rows")
    )


def cross_border_flows(
    sales_order: DataFrame, counterparty: DataFrame, address: DataFrame
) -> DataFrame:
    """Aggregate order rows and revenue by buyer's legal country, delivery country and currency."""
    is_cross_border = (F.col("legal_country") != F.col("delivery_country")).alias(
        "is_cross_border"
    )
    return (
        labels.with_delivery_country(sales_order, address, "delivery_country")
        .transform(
            lookup, labels.legal_countries(counterparty, address), "counterparty_id"
        )
        .groupBy("legal_country", "delivery_country", "currency_id", is_cross_border)
        .agg(
            F.count("*").alias("order_rows"), sum_money(order_value()).alias("revenue")
        )
    )
