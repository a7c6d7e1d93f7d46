"""Versioned, file-based tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job loses the
table and a job cannot overwrite its own input. Here every write goes to a new folder, and a small
version manifest, written last, lists the current folders. Readers never see a partial update, and
no files are deleted. A store supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructType

from starforge.operators.frames import create_small_dataframe
from starforge.operators.joins import anti_join
from starforge.schemas import InputError, require_columns
from starforge.sources.files import Folder
from starforge.sources.formats import PARQUET, FileFormat

IS_DELETED = "is_deleted"

_PARTITION_COLUMN = "table_part"


def _version_file(version_number: int) -> str:
    return f"{version_number:08d}.json"


def _folder_prefix(version_number: int) -> str:
    return f"v{version_number:08d}-"


class Version:
    """A point-in-time snapshot of a store's tables. Each table consists of named partitions."""

    def __init__(self, store: "TableStore", number: int, content: dict):
        self.store = store
        self.number = number
        self.notes: dict = content["notes"]
        self._tables: dict = content["tables"]

    def list_tables(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def parts(self, table: str) -> dict[str, str]:
        """Return a mapping of partition name to folder path for ``table``."""
        if table not in self._tables:
            raise InputError(table, f"table does not exist in {self.store.root.path}")
        partitions = self._tables[table]["parts"]
        return {
            name: f"{self.store.root.path}/{folder}"
            for name, folder in partitions.items()
        }

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all of ``table`` with its overlay applied, or only ``partitions`` without it."""
        partition_paths = self.parts(table)
        if partitions is None:
            return self._overlaid(table, self.read(table, partition_paths))
        folders = [
            partition_paths[name] for name in partitions if name in partition_paths
        ]
        schema = self._schema(table)
        if not folders:
            return create_small_dataframe(self.store.spark, [], schema)
        return self.store.file_format.read(self.store.spark, folders, schema)

    def _overlaid(self, table: str, df: DataFrame) -> DataFrame:
        overlay = self._tables[table].get("overlay")
        if not overlay or not self.parts(overlay["table"]):
            return df
        overlay_df = self.read(overlay["table"])
        upserts_df = overlay_df.filter(~overlay_df[IS_DELETED]).drop(IS_DELETED)
        return anti_join(df, overlay_df.select(overlay["key"])).unionByName(upserts_df)

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])


class Draft(Version):
    """An uncommitted version. It reads its own writes, which are invisible to other readers."""

    def create(self, table: str, schema: StructType) -> None:
        """Create or replace ``table`` as an empty table with the given schema."""
        self._tables[table] = {"schema": schema.toNullable().jsonValue(), "parts": {}}

    def create_overlay(self, table: str, overlay: str, key: str) -> None:
        """Create an empty table ``overlay`` whose rows override those of ``table`` by ``key``.

        The overlay has the same columns plus ``is_deleted``. It is merged on read, so a small
        change to a large table is visible immediately and can be compacted into it later.
        """
        self.create(overlay, self._schema(table).add(IS_DELETED, BooleanType()))
        self._tables[table]["overlay"] = {"table": overlay, "key": key}

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``."""
        self._tables.pop(table, None)
        self.append(table, df)

    def append(self, table: str, df: DataFrame, part: str | None = None) -> str:
        """Append ``df`` as a new partition and return its name, creating the table if needed.

        Columns are matched by name. Reusing a ``part`` name overwrites that partition, which makes
        retries idempotent.
        """
        folder = self._write(self._fitted(table, df))
        self._tables[table]["parts"][part or folder] = folder
        return part or folder

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        emptied: Iterable[str] = (),
        gather: bool = False,
    ) -> None:
        """Overwrite one partition per non-null value of ``partition_expr``, keeping the others.

        Partitions in ``emptied`` are dropped unless ``df`` has rows for them. Each task writes one
        file per partition it has rows for, so set ``gather`` to rebalance shuffled input and avoid
        small files.
        """
        output_df = self._fitted(table, df).withColumn(
            _PARTITION_COLUMN, partition_expr.cast("string")
        )
        if gather:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        folder = self._write(output_df, _PARTITION_COLUMN)
        self.remove_parts(table, emptied)
        for entry in (self.store.root / folder).names():
            self._tables[table]["parts"][
                unquote(entry.partition("=")[2])
            ] = f"{folder}/{entry}"

    def remove_parts(self, table: str, partitions: Iterable[str]) -> None:
        """Drop ``partitions`` from this version. Their files are retained for earlier versions."""
        for name in partitions:
            self._tables[table]["parts"].pop(name, None)

    def _fitted(self, table: str, df: DataFrame) -> DataFrame:
        if table not in self._tables:
            self.create(table, df.schema)
            return df
        schema = self._schema(table)
        for name in df.columns:
            if name not in schema.names:
                raise InputError(table, f"'{name}' is not one of its columns")
        return require_columns(df, table, schema.names).to(schema)

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = f"data/{_folder_prefix(self.number)}{uuid.uuid4().hex}"
        writer = self.store.file_format.writer(df).partitionBy(*partition_by)
        writer.save(f"{self.store.root.path}/{folder}")
        return folder

    def to_json(self) -> str:
        """Serialize this version's manifest to JSON."""
        return json.dumps({"tables": self._tables, "notes": self.notes})


class TableStore:
    """Versioned tables under one root folder, with metadata such as a high-water mark."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.file_format = file_format
        self._versions = self.root / "versions"

    def current(self) -> Version:
        """Return the latest committed version as a snapshot isolated from later updates."""
        return Version(self, *self._latest())

    def holds(self, table: str) -> bool:
        """Return whether ``table`` exists in the latest committed version."""
        return table in self.current().list_tables()

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of ``table``."""
        return self.current().read(table)

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Commit all writes in the ``with`` block atomically, or none if it raises."""
        version_number, content = self._latest()
        draft = Draft(self, version_number + 1, content)
        yield draft
        self._versions.add_text(_version_file(draft.number), draft.to_json())

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df``, commit, and return the stored table."""
        with self.update() as draft:
            draft.replace(table, df)
        return draft.read(table)

    def superseded_folders(self) -> list[str]:
        """List folders from earlier or failed updates that the current version doesn't reference.

        A retention policy may expire them once no running job reads an older version.
        """
        version = self.current()
        data_folder = self.root / "data"
        referenced = {
            path
            for table in version.list_tables()
            for path in version.parts(table).values()
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        candidates = []
        for name in data_folder.names():
            folder = data_folder / name
            if folder.path in referenced_parents:
                candidates += [
                    f"{folder.path}/{partition}" for partition in folder.names()
                ]
            elif name < _folder_prefix(version.number + 1):
                candidates.append(folder.path)
        return [path for path in candidates if path not in referenced]

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version number and its manifest.

        Versions are numbered consecutively from 1, so an exponential search finds the latest.
        """

        def is_missing(version_number: int) -> bool:
            return not (self._versions / _version_file(version_number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if latest == 0:
            return 0, {"tables": {}, "notes": {}}
        return latest, json.loads(self._versions.read_text(_version_file(latest)))
