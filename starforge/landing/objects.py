"""Filter and route landed files by zone and file name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import file_name, is_full_match
from starforge.plans.lake import ZONES
from starforge.plans.ledger import EXTRACT

CSV_ZONES = ZONES[EXTRACT]

# Matches the CSV file names of dimension and fact tables.
STAR_FILE_PATTERN = r"(dim|fact)_[A-Za-z0-9_]+[.]csv"


def in_zone(zone: str, suffix: str = "") -> Column:
    """Check whether a file's path is in ``zone`` and ends with ``suffix`` (case-sensitive)."""
    return F.col("path").startswith(f"{zone}/") & F.col("path").endswith(suffix)


def table_name() -> Column:
    """Derive the table name from a CSV file name."""
    return F.regexp_replace(file_name(F.col("path")), r"[.]csv\z", "")


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered files by ``file_id``."""
    return files_df.dropDuplicates(["file_id"])


def filter_pending_csv_files(files_df: DataFrame, table: str) -> DataFrame:
    """Return the CSV files for ``table`` in the input zone, including duplicate deliveries."""
    return files_df.filter(in_zone(CSV_ZONES.input, f"/{table}.csv"))


def filter_star_csv_files(files_df: DataFrame) -> DataFrame:
    """Return deduplicated dimension and fact CSVs in the processed zone, with ``table_name``."""
    is_star_file = is_full_match(file_name(F.col("path")), STAR_FILE_PATTERN)
    star_files_df = files_df.filter(in_zone(CSV_ZONES.processed, ".csv") & is_star_file)
    return deduplicate_files(star_files_df).withColumn("table_name", table_name())


def route_files(files_df: DataFrame) -> DataFrame:
    """Rewrite ``path`` to the processed zone for each file in its format's input zone.

    ``consumed`` flags those files. ``zone`` is each file's lake zone after routing, or 'other'.
    """
    destinations = [
        F.when(
            in_zone(zones.input, zones.file_format.suffix),
            F.overlay("path", F.lit(zones.processed), 1, len(zones.input)),
        )
        for zones in ZONES.values()
    ]
    target_path = F.coalesce(*destinations)
    zone_names = [
        name for zones in ZONES.values() for name in (zones.input, zones.processed)
    ]
    zone = F.coalesce(
        *[F.when(in_zone(name), name) for name in zone_names], F.lit("other")
    )
    return (
        files_df.withColumn("consumed", target_path.isNotNull())
        .withColumn("path", F.coalesce(target_path, "path"))
        .withColumn("zone", zone)
    )
