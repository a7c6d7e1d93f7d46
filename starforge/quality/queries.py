"""Data quality reports on a directory of ``<table>.parquet`` source tables."""

from pyspark.sql import DataFrame, SparkSession

from starforge.quality import duplicates, keys, orders
from starforge.quality.feed import audit_change_feed
from starforge.quality.profile import profile_columns
from starforge.sources.tables import read_table, read_tables


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order foreign keys that have no matching dimension row."""
    return keys.orphan_keys(read_tables(spark, data_dir))


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff and counterparties that the dimension joins drop or duplicate."""
    table_names = ["staff", "department", "counterparty", "address"]
    return keys.audit_join_cardinality(read_tables(spark, data_dir, table_names))


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly source revenue with what the fully joined star schema would report."""
    return keys.star_reconciliation(read_tables(spark, data_dir))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary keys in every source table."""
    return keys.find_duplicate_keys(read_tables(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column for nulls, distinct values, skew, blanks and length."""
    return profile_columns(read_tables(spark, data_dir)).drop("data_type")


def order_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly validation results for order amounts and dates."""
    return orders.count_rule_outcomes(read_table(spark, data_dir, "sales_order"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders priced far from their design's median, e.g. due to a misplaced decimal point."""
    return orders.price_outliers(read_table(spark, data_dir, "sales_order"))


def address_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of locations whose addresses are within a small edit distance."""
    return duplicates.find_near_duplicate_locations(
        read_table(spark, data_dir, "address")
    )


def counterparty_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group counterparties by shared legal name or address, with each group's order row count."""
    tables = read_tables(spark, data_dir, ["counterparty", "sales_order"])
    return duplicates.counterparty_groups(**tables)


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of duplicate, out-of-order and orphaned order changes."""
    return audit_change_feed(
        **read_tables(spark, data_dir, ["order_change", "sales_order"])
    )
