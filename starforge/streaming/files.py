"""Exactly-once ingestion of a landed file feed. See ``landing.watcher`` to watch a directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.measures import total
from starforge.history.raw_orders import QUARANTINE_TABLE, split_fact_and_quarantine
from starforge.landing import csv_files
from starforge.landing.objects import route_files, filter_pending_csv_files
from starforge.landing.text_objects import decode_files
from starforge.operators.frames import union_all
from starforge.schemas import SALES_ORDER
from starforge.session import truncate_lineage, run_in_parallel
from starforge.sources.store import Draft, TableStore
from starforge.star.fact import FACT
from starforge.streaming.runtime import start_deduplicated_append

OBJECTS = "objects"
TEXTS = "texts"
FILE_OUTCOMES = "order_file_outcomes"
REJECTED_FILES = "quarantined_files"


def start_object_ingestion(
    landed_files: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Write each lake object to a stored table once, in directories named after its zone.

    CSV and Parquet files that land in their input zone are routed to the processed zone.
    All other files keep their zone and path.
    """

    def write_objects(files: DataFrame, draft: Draft) -> None:
        draft.replace_parts(
            OBJECTS, route_files(files), F.concat("zone", F.lit(f"-{draft.number}"))
        )

    return start_deduplicated_append(
        landed_files, "file_id", write_objects, store, [OBJECTS], interval
    )


def start_text_ingestion(
    landed_files: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append each file's status and decoded text, if any, to a stored table."""
    decoded = decode_files(landed_files.select("file_id", "path", "content"))
    return start_deduplicated_append(
        decoded,
        "file_id",
        lambda df, draft: draft.append(TEXTS, df),
        store,
        [TEXTS],
        interval,
    )


def _summarize_file_outcomes(
    files: DataFrame, fact: DataFrame, quarantine: DataFrame
) -> DataFrame:
    flagged_dfs = (
        files.select(
            "file_id", (F.col("status") == csv_files.STATUS_OK).alias("is_usable")
        ),
        fact.select("file_id", F.lit(True).alias("is_good"), "units_sold"),
        quarantine.select("file_id", F.lit(False).alias("is_good")),
    )
    return (
        union_all(flagged_dfs)
        .groupBy("file_id")
        .agg(
            F.when(F.bool_or("is_usable"), "loaded")
            .otherwise("rejected")
            .alias("status"),
            F.count_if("is_good").alias("good_rows"),
            F.count_if(~F.col("is_good")).alias("bad_rows"),
            total("units_sold").alias("units"),
        )
    )


def start_loading_order_files(
    landed_files: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append valid order records to the fact table and quarantine invalid records and files.

    Also record an outcome for each file, with counts computed from the rows actually written.
    """

    def load_files(new_files: DataFrame, draft: Draft) -> None:
        files = truncate_lineage(
            csv_files.validate_csv_files(new_files, F.lit(SALES_ORDER.names))
        )
        records = truncate_lineage(
            csv_files.parse_records_by_header(files, SALES_ORDER.names)
        )
        tables = split_fact_and_quarantine(records, keep=["file_id"])
        tables[REJECTED_FILES] = csv_files.skipped_files(files)
        partitions = run_in_parallel(
            store.spark, lambda name: draft.append(name, tables[name]), tables
        )
        stored_dfs = [
            draft.read(name, [partitions[name]]) for name in (FACT, QUARANTINE_TABLE)
        ]
        draft.append(FILE_OUTCOMES, _summarize_file_outcomes(files, *stored_dfs))

    order_files = filter_pending_csv_files(landed_files, "sales_order")
    return start_deduplicated_append(
        order_files, "file_id", load_files, store, [FILE_OUTCOMES], interval
    )
