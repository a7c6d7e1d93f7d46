"""Lookup tables with one label per id, for reports that must not drop or duplicate orders.

The source does not enforce unique keys, so an id may have several rows. Each lookup has one row
per id, uses the same key name as the orders, and takes the minimum non-null value by code point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup, materialize_with_stats


def label_per_key(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return the minimum non-null ``label`` for each ``key``, or null if it has none."""
    return df.groupBy(key).agg(F.min(label).alias(label))


def buyer_names(counterparty: DataFrame) -> DataFrame:
    """Return one ``counterparty_legal_name`` per ``counterparty_id``."""
    return label_per_key(counterparty, "counterparty_id", "counterparty_legal_name")


def design_names(design: DataFrame) -> DataFrame:
    """Return one ``design_name`` per ``design_id``."""
    return label_per_key(design, "design_id", "design_name")


def currency_codes(currency: DataFrame) -> DataFrame:
    """Return one ``currency_code`` per ``currency_id``."""
    return label_per_key(currency, "currency_id", "currency_code")


def department_names(department: DataFrame) -> DataFrame:
    """Return one ``department_name`` per ``department_id``."""
    return label_per_key(department, "department_id", "department_name")


def seller_departments(staff: DataFrame, department: DataFrame) -> DataFrame:
    """Return the minimum ``department_name`` per ``staff_id`` across a seller's departments."""
    joined_df = lookup(staff, department_names(department), "department_id")
    return materialize_with_stats(
        label_per_key(joined_df, "staff_id", "department_name")
    )


def legal_countries(counterparty: DataFrame, address: DataFrame) -> DataFrame:
    """Return the minimum ``legal_country`` per ``counterparty_id`` across its legal addresses."""
    countries_df = label_per_key(address, "address_id", "country")
    joined_df = lookup(
        counterparty,
        countries_df.toDF("legal_address_id", "legal_country"),
        "legal_address_id",
    )
    return materialize_with_stats(
        label_per_key(joined_df, "counterparty_id", "legal_country")
    )


def with_delivery_country(
    orders: DataFrame, address: DataFrame, output_col: str = "country"
) -> DataFrame:
    """Add each order's delivery country, or null if unknown, without changing the row count."""
    join_key = "agreed_delivery_location_id"
    return lookup(
        orders,
        label_per_key(address, "address_id", "country").toDF(join_key, output_col),
        join_key,
    )
