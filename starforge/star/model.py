"""The star schema definition: tables, load order and foreign keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starforge.star import dimensions
from starforge.star.calendar import CALENDAR_TABLE, dim_date
from starforge.star.fact import FACT, fact_sales_order

# In load order: the fact table comes last because its foreign keys reference the dimensions.
DIMENSIONS = (
    "dim_date",
    "dim_design",
    "dim_counterparty",
    "dim_currency",
    "dim_location",
    "dim_staff",
)
STAR_TABLES = (*DIMENSIONS, FACT)

# The source tables that each star table is built from.
SOURCE_DEPENDENCIES = {
    "dim_date": ("sales_order",),
    "dim_design": ("design",),
    "dim_counterparty": ("counterparty", "address"),
    "dim_currency": ("currency",),
    "dim_location": ("address",),
    "dim_staff": ("staff", "department"),
    FACT: ("sales_order",),
}

# The source order column that references each dimension's key (its first column).
ORDER_FOREIGN_KEYS = {
    "dim_design": "design_id",
    "dim_counterparty": "counterparty_id",
    "dim_currency": "currency_id",
    "dim_location": "agreed_delivery_location_id",
    "dim_staff": "staff_id",
}


def build_star_tables(
    source: Mapping[str, DataFrame], how: str = "inner"
) -> dict[str, DataFrame]:
    """Build the seven star tables from the seven source tables, in load order.

    All required columns are validated before any row is read or written. When ``how`` is 'left',
    staff without a department and counterparties without an address are kept.
    """
    return {
        CALENDAR_TABLE: dim_date(source["sales_order"]),
        "dim_design": dimensions.dim_design(source["design"]),
        "dim_counterparty": dimensions.dim_counterparty(
            source["counterparty"], source["address"], how
        ),
        "dim_currency": dimensions.dim_currency(source["currency"]),
        "dim_location": dimensions.dim_location(source["address"]),
        "dim_staff": dimensions.dim_staff(source["staff"], source["department"], how),
        FACT: fact_sales_order(source["sales_order"]),
    }
