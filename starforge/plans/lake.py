"""The data lake used to pass tables between pipeline stages.

    <root>/input_csv_key/<batch>/<table>.csv/          written by extract
    <root>/input_parquet_key/<batch>/<table>.parquet/  written by transform
    <root>/processed_*_key/<batch>/                    batches archived once consumed
    <root>/ledger/                                     record of completed batches
    <root>/job_log.parquet/                            logs of each stage invocation

Each attempt writes to its own batch directory, and a batch is committed only once it is recorded in
the ledger. Downstream stages therefore never read the partial output of an interrupted stage.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.plans.job_log import JobLog
from starforge.plans.ledger import EXTRACT, TRANSFORM, Ledger, Run
from starforge.session import run_in_parallel
from starforge.sources.files import Folder
from starforge.sources.formats import CSV, PARQUET, FileFormat


@dataclass(frozen=True)
class Zones:
    """The input (pending) and processed (archive) zones for one file format."""

    input: str
    processed: str
    file_format: FileFormat


# The zones that each stage writes to.
ZONES = {
    EXTRACT: Zones("input_csv_key", "processed_csv_key", CSV),
    TRANSFORM: Zones("input_parquet_key", "processed_parquet_key", PARQUET),
}

_DELIVERY_NAME = re.compile(r"run-\d{8}-[0-9a-f]{12}")


def _delivery_prefix(run_id: int) -> str:
    return f"run-{run_id:08d}-"


def create_next_run(previous: Run, consumed: str | None = None) -> Run:
    """Create the run after ``previous``, with a batch name unique to this attempt."""
    run_id = previous.run_id + 1
    return Run(
        previous.stage,
        run_id,
        _delivery_prefix(run_id) + uuid.uuid4().hex[:12],
        consumed,
    )


class Lake:
    """The zones, ledger and job log under one root directory. ``log`` overrides the log path."""

    def __init__(self, spark: SparkSession, root: str, log: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self.ledger = Ledger(spark, f"{self.root.path}/ledger")
        self.log = JobLog(spark, log or f"{self.root.path}/job_log.parquet")

    def table_path(self, run: Run, table: str) -> str:
        """Return the output path of ``table`` for ``run``, escaping special path characters."""
        zones = ZONES[run.stage]
        name = "".join(
            char if char.isalnum() or (char == "_" and position) else f"-{ord(char):x}-"
            for position, char in enumerate(table)
        )
        return f"{self.root.path}/{zones.input}/{run.delivered}/{name}{zones.file_format.suffix}"

    def write(self, run: Run, table: str, df: DataFrame) -> int:
        """Write a table to the batch for ``run`` and return the observed row count."""
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        ZONES[run.stage].file_format.writer(observed_df).save(
            self.table_path(run, table)
        )
        return observation.get["rows"]

    def read(self, run: Run, table: str, schema: StructType | None = None) -> DataFrame:
        """Read one table from the pending batch for ``run``."""
        return ZONES[run.stage].file_format.read(
            self.spark, [self.table_path(run, table)], schema
        )

    def read_all(self, run: Run, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read ``tables`` from the pending batch for ``run``, raising if any is missing."""
        return run_in_parallel(self.spark, lambda table: self.read(run, table), tables)

    def is_waiting(self, run: Run) -> bool:
        """Return whether the batch for ``run`` is still in its input zone."""
        return run.delivered in (self.root / ZONES[run.stage].input).names()

    def superseded_deliveries(self, keep_latest: int = 1) -> list[str]:
        """List the paths of processed batches, excluding each zone's newest ``keep_latest``."""
        paths = []
        for zones in ZONES.values():
            processed_dir = self.root / zones.processed
            names = [
                name for name in processed_dir.names() if _DELIVERY_NAME.fullmatch(name)
            ]
            paths += [
                f"{processed_dir.path}/{name}"
                for name in names[: max(len(names) - keep_latest, 0)]
            ]
        return paths

    def has_attempt_after(self, run: Run) -> bool:
        """Return whether the run after ``run`` has started writing a batch."""
        pending_batches = (self.root / ZONES[run.stage].input).names()
        return any(
            name.startswith(_delivery_prefix(run.run_id + 1))
            for name in pending_batches
        )

    def archive(self, run: Run) -> None:
        """Move the batch for ``run`` and any earlier completed batches to the processed zone.

        This operation is idempotent.
        """
        zones = ZONES[run.stage]
        input_dir = self.root / zones.input
        batches = input_dir.names()
        if set(batches) - {run.delivered}:
            batches = self.ledger.recorded(batches, up_to=run)
        for batch in batches:
            (input_dir / batch).move_to(self.root / zones.processed / batch)

    def redeliver(self, archived_run: Run) -> Run:
        """Replay an archived batch as a new run, to reload or roll back a warehouse."""
        zones = ZONES[archived_run.stage]
        latest_run = self.ledger.latest_runs()[archived_run.stage]
        run = create_next_run(latest_run, consumed=latest_run.consumed)
        archived_dir = self.root / zones.processed / archived_run.delivered
        archived_dir.move_to(self.root / zones.input / run.delivered)
        self.ledger.record(run, self.ledger.row_counts(archived_run))
        return run
