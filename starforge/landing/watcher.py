"""Poll a landing folder, archiving data files and reading text files exactly once.

Spark's file source ignores paths it has already seen, but deliveries reuse file names. Tasks
therefore list, move and read files directly, identifying versions by modification time and size.

Each poll commits a plan of files to ingest, processes them idempotently, and then commits the
outcomes. After an interruption, the next poll completes the pending plan first.
Writers should publish files atomically by renaming them into place.
"""

import hashlib
from collections.abc import Iterator
from posixpath import dirname

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import utf8_or_null
from starforge.landing.folders import list_files, stamp_of
from starforge.landing.objects import route_files
from starforge.landing.text_objects import TEXT_SUFFIX
from starforge.operators.frames import repartition_for_explode
from starforge.session import truncate_lineage, ship_library
from starforge.sources.files import Folder
from starforge.sources.store import TableStore

OUTCOMES_TABLE = "deliveries"
# Backup folder for processed files that are superseded by a newer file with the same name.
REPLACED = "replaced"

_PLAN_TABLE = "planned_deliveries"
_INGEST_RESULT_SCHEMA = pa.schema(
    {"sha256": pa.string(), "content": pa.binary(), "problem": pa.string()}
)
_FILES_PER_BATCH = 64


def _move_file(fs: FileSystem, source: str, target: str) -> None:
    fs.create_dir(dirname(target))
    fs.move(source, target)


def _ingest_file(
    fs: FileSystem, base_path: str, path: str, final_path: str, stamp: str
) -> dict:
    """Move a file to ``final_path`` if it has not been moved yet, then read it from there."""
    source = f"{base_path}/{path}"
    target = f"{base_path}/{final_path}"
    try:
        if source != target and stamp_of(fs.get_file_info(source)) == stamp:
            target_info = fs.get_file_info(target)
            if target_info.is_file:
                _move_file(
                    fs,
                    target,
                    f"{base_path}/{REPLACED}/{final_path}.{stamp_of(target_info)}",
                )
            _move_file(fs, source, target)
        with fs.open_input_stream(target, compression=None) as file:
            if source != target:
                return {"sha256": hashlib.file_digest(file, "sha256").hexdigest()}
            content = file.read()
            return {"sha256": hashlib.sha256(content).hexdigest(), "content": content}
    except OSError as error:
        return {"problem": str(error)}


def _execute_plan(root: str, plan_df: DataFrame) -> DataFrame:
    def ingest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root)
        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                files = batch[offset : offset + _FILES_PER_BATCH].to_pylist()
                for file in files:
                    file |= _ingest_file(
                        fs, base_path, file["path"], file["final_path"], file["stamp"]
                    )
                yield pa.RecordBatch.from_pylist(
                    files, pa.unify_schemas([batch.schema, _INGEST_RESULT_SCHEMA])
                )

    ship_library(plan_df.sparkSession)
    output_schema = (
        f"{plan_df.schema.toDDL()}, sha256 string, content binary, problem string"
    )
    ingested_df = repartition_for_explode(plan_df, "path").mapInArrow(
        ingest_files, output_schema
    )
    status = (
        F.when(F.col("problem").isNotNull(), "failed")
        .when(F.col("path") != F.col("final_path"), "archived")
        .when(F.col("text").isNull(), "invalid_text")
        .otherwise("read")
    )
    outcomes_df = ingested_df.withColumn(
        "text", utf8_or_null(F.col("content"))
    ).withColumn("status", status)
    return outcomes_df.select(
        "path", "version", "status", "final_path", "sha256", "text", "problem", "stamp"
    )


class LandingWatcher:
    """Ingest new files from ``folder`` and append their outcomes to a table in ``store``.

    CSV and Parquet files are moved from their input zone to the processed zone and marked
    'archived'. Text files stay in place and are marked 'read' or 'invalid_text'. Files that cannot
    be moved or read are marked 'failed', with the error in ``problem``, and are retried when next
    modified. All other files are ignored.
    """

    def __init__(self, folder: Folder, store: TableStore):
        self.folder = folder
        self.store = store

    def poll(self) -> None:
        """Complete any pending plan, then process all newly landed files."""
        self._finish_plan()
        plan_df = truncate_lineage(self._new_files())
        if not (self.store.holds(OUTCOMES_TABLE) and plan_df.isEmpty()):
            self.store.replace(_PLAN_TABLE, plan_df)
            self._finish_plan()

    def outcomes(self) -> DataFrame:
        """Return one row per processed version of each path. Versions start at 1."""
        return self.store.read(OUTCOMES_TABLE).drop("stamp")

    def _new_files(self) -> DataFrame:
        routed_df = route_files(
            list_files(self.folder).withColumn("landed_path", F.col("path"))
        )
        files_df = routed_df.filter(
            F.col("consumed") | F.col("path").endswith(TEXT_SUFFIX)
        ).select(
            F.col("landed_path").alias("path"),
            F.col("path").alias("final_path"),
            "stamp",
        )
        if not self.store.holds(OUTCOMES_TABLE):
            return files_df.withColumn("version", F.lit(1))
        # Archived files were moved, so any file now at their original path is new.
        unarchived_stamp = F.when(F.col("status") != "archived", F.col("stamp"))
        latest_df = (
            self.store.read(OUTCOMES_TABLE)
            .groupBy("path")
            .agg(
                F.max("version").alias("last"),
                F.max_by(unarchived_stamp, "version").alias("seen"),
            )
        )
        return (
            files_df.join(latest_df, "path", "left")
            .filter(~F.col("stamp").eqNullSafe(F.col("seen")))
            .select(
                *files_df.columns, (F.coalesce("last", F.lit(0)) + 1).alias("version")
            )
        )

    def _finish_plan(self) -> None:
        snapshot = self.store.current()
        if _PLAN_TABLE in snapshot.list_tables() and snapshot.parts(_PLAN_TABLE):
            plan_df = snapshot.read(_PLAN_TABLE)
            with self.store.update() as draft:
                draft.append(OUTCOMES_TABLE, _execute_plan(self.folder.uri(), plan_df))
                draft.create(_PLAN_TABLE, plan_df.schema)
