"""List and read all files in a file system folder.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, but these must be
ingested too. Tasks therefore access files directly through Arrow's file system API.
"""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.frames import (
    repartition_for_explode,
    create_small_dataframe,
    union_all,
)
from starforge.session import truncate_lineage, ship_library, get_shuffle_partitions
from starforge.sources.files import Folder

_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "stamp": pa.string()}
)
_ENTRY_SCHEMA = "path string, is_folder boolean, stamp string"


def stamp_of(file: FileInfo) -> str:
    """Return a version stamp built from the file's modification time (nanoseconds) and size."""
    return f"{file.mtime_ns}-{file.size}"


def _list_entries(root: str, folders_df: DataFrame, recursive: bool) -> DataFrame:
    """List the entries of each folder in ``folders_df``, with paths relative to ``root``."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root)
        for folder in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            path = f"{base_path}/{folder}".rstrip("/")
            selector = FileSelector(path, allow_not_found=True, recursive=recursive)
            entries = fs.get_file_info(selector)
            paths = [entry.path.removeprefix(f"{base_path}/") for entry in entries]
            is_folder = [entry.type == FileType.Directory for entry in entries]
            yield pa.record_batch(
                [paths, is_folder, list(map(stamp_of, entries))], _ENTRY_ARROW_SCHEMA
            )

    return repartition_for_explode(folders_df).mapInArrow(list_folders, _ENTRY_SCHEMA)


def list_files(folder: Folder) -> DataFrame:
    """Return the relative ``path`` and version ``stamp`` of every file under ``folder``.

    Traverses breadth-first until there are enough folders for all tasks, then lists those
    recursively in parallel.
    """
    spark, root = folder.spark, folder.uri()
    ship_library(spark)
    level_dfs = []
    folders_df = create_small_dataframe(spark, [[""]], "path string")
    folder_count = 1
    while 0 < folder_count < get_shuffle_partitions(spark):
        level_dfs.append(
            truncate_lineage(_list_entries(root, folders_df, recursive=False))
        )
        folders_df = level_dfs[-1].filter("is_folder").select("path")
        folder_count = folders_df.count()
    if folder_count:
        level_dfs.append(_list_entries(root, folders_df, recursive=True))
    return union_all(level_dfs).filter("NOT is_folder").drop("is_folder")


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root`` into a landed-file table, with paths relative to ``root``."""
    folder = Folder(spark, root)
    uri = folder.uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for i, path in enumerate(batch["path"].to_pylist()):
                with fs.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    yield batch[i : i + 1].append_column(
                        "content", pa.array([file.read()])
                    )

    files_df = repartition_for_explode(list_files(folder), "path")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    mtime_micros = F.expr("bigint(substring_index(stamp, '-', 1)) div 1000")
    return files_df.mapInArrow(
        read_files, "path string, stamp string, content binary"
    ).select(
        F.xxhash64("path", "stamp").alias("file_id"),
        "path",
        F.timestamp_add("MICROSECOND", mtime_micros, epoch).alias("landed_at"),
        "content",
    )
