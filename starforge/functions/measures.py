"""Shared report measures. Monetary amounts stay decimal throughout, so totals are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def order_value() -> Column:
    """Return units sold times unit price in the order's currency, or null if either is null."""
    return F.col("units_sold") * F.col("unit_price")


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_money(amounts: Column | str) -> Column:
    """Sum the non-null amounts as an exact decimal, returning 0 if there are none."""
    return total(amounts).cast(MONEY_TYPE)
