"""Run the refresh stages with a directory of ``<table>.parquet`` files as the source database.

Each query uses ``<root>/lake`` and ``<root>/warehouse``, or new directories in the shared scratch
space if ``root`` is omitted, and reports on their resulting state.
"""

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.frames import union_all
from starforge.plans import refresh
from starforge.plans.key_ranges import compute_key_ranges
from starforge.plans.lake import Lake, create_next_run
from starforge.plans.ledger import EXTRACT, TRANSFORM, Run, summarize_runs
from starforge.reports.sales import quarterly_revenue
from starforge.schemas import SOURCE_TABLES
from starforge.session import run_in_parallel, scratch_folder
from starforge.sources.tables import FolderSource, read_table, read_tables
from starforge.star.keyed import (
    NULL_ID_ORDERS_TABLE,
    build_keyed_star,
    orders_without_id,
)
from starforge.star.model import STAR_TABLES, build_star_tables


def _open_source(spark: SparkSession, data_dir: str) -> FolderSource:
    return FolderSource(spark, data_dir, only=SOURCE_TABLES)


def _open_lake(spark: SparkSession, root: str | None) -> Lake:
    return Lake(spark, f"{root}/lake" if root else scratch_folder(spark, "lake"))


def run_ledger(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import the run history, record a new extract run and summarize the runs of all stages."""
    ledger = _open_lake(spark, root).ledger
    ledger.adopt(read_table(spark, data_dir, "run_history"))
    counts = run_in_parallel(
        spark, lambda t: read_table(spark, data_dir, t).count(), SOURCE_TABLES
    )
    ledger.record(Run(EXTRACT, ledger.latest_runs()[EXTRACT].run_id + 1), counts)
    return summarize_runs(ledger.entries())


def extract_key_ranges(
    spark: SparkSession, data_dir: str, num_ranges: int = 32
) -> DataFrame:
    """Split sales order ids into ranges with roughly equal row counts."""
    return compute_key_ranges(
        read_table(spark, data_dir, "sales_order"), "sales_order_id", num_ranges
    )
