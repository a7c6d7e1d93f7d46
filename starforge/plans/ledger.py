"""The run ledger, with one row per table for each successful stage run."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import total
from starforge.operators.joins import lookup
from starforge.sources.journal import Journal, utc_now

EXTRACT, TRANSFORM, LOAD = STAGES = ("extract", "transform", "load")

ENTRY_COLUMNS = (
    "stage string, run_id bigint, table_name string, row_count bigint, finished_at timestamp_ntz, "
    "delivered string, consumed string"
)


@dataclass(frozen=True)
class Run:
    """A stage run and the lake batches it wrote and read. Run 0 means there is no run yet."""

    stage: str
    run_id: int = 0
    delivered: str | None = None
    consumed: str | None = None


class Ledger:
    """A record of completed runs that different stages can write to concurrently.

    Each stage numbers its successful runs independently and has one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path, ENTRY_COLUMNS)

    def entries(self) -> DataFrame:
        """Read all existing entries."""
        return self._journal.rows()

    def stream(self) -> DataFrame:
        """Read existing and new entries as a stream."""
        return self._journal.stream()

    def latest_runs(self) -> dict[str, Run]:
        """Return the run with the highest id for each of the three stages."""
        runs = {stage: Run(stage) for stage in STAGES}
        if not self._journal.is_blank():
            latest_run = F.max(F.struct("run_id", "delivered", "consumed"))
            latest_df = (
                self.entries()
                .filter(F.col("stage").isin(*STAGES))
                .groupBy("stage")
                .agg(latest_run)
            )
            runs.update({stage: Run(stage, *run) for stage, run in latest_df.collect()})
        return runs

    def row_counts(self, run: Run) -> dict[str, int]:
        """Return the per-table row counts recorded for ``run``."""
        run_df = self.entries().filter(
            (F.col("stage") == run.stage) & (F.col("run_id") == run.run_id)
        )
        return dict(run_df.select("table_name", "row_count").collect())

    def recorded(self, batches: Collection[str], up_to: Run) -> list[str]:
        """Return the ``batches`` committed by ``up_to`` or an earlier run of the same stage."""
        committed_df = self.entries().filter(
            (F.col("stage") == up_to.stage)
            & (F.col("run_id") <= up_to.run_id)
            & F.col("delivered").isin(*batches)
        )
        return [
            row.delivered
            for row in committed_df.select("delivered").distinct().collect()
        ]

    def record(self, run: Run, row_counts: Mapping[str, int]) -> None:
        """Atomically append the entries for a completed run."""
        now = utc_now()
        self._journal.add(
            (run.stage, run.run_id, table, count, now, run.delivered, run.consumed)
            for table, count in row_counts.items()
        )

    def adopt(self, history_df: DataFrame) -> None:
        """Import another ledger's entries so that run ids continue from its history."""
        self._journal.add_table(history_df)


def summarize_runs(entries_df: DataFrame) -> DataFrame:
    """Return table and row counts per run, flagging the latest run of each stage."""
    tables_df = entries_df.groupBy("stage", "run_id", "table_name").agg(
        F.max("row_count").alias("rows")
    )
    runs_df = tables_df.groupBy("stage", "run_id").agg(
        F.count("table_name").alias("table_count"),
        total(F.when(F.col("table_name").isNotNull(), F.col("rows"))).alias(
            "total_rows"
        ),
    )
    latest_df = entries_df.groupBy("stage").agg(F.max("run_id").alias("latest"))
    is_latest = F.col("run_id") == F.col("latest")
    return lookup(runs_df, latest_df, "stage").select(
        *runs_df.columns, is_latest.alias("is_latest")
    )


def get_finished_extract_runs(entries_df: DataFrame) -> DataFrame:
    """Return the distinct ``run_id`` values of finished extracts, which have complete snapshots."""
    return entries_df.filter(F.col("stage") == EXTRACT).select("run_id").distinct()
