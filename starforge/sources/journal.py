"""An append-only table that supports concurrent writers."""

import io
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.operators.frames import to_arrow_table
from starforge.sources.files import Folder


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


class Journal:
    """A folder of Parquet files, which can also be read as a stream.

    Concurrent Spark appends share one staging folder, which the first job to finish deletes. To
    avoid that, each file is written to a unique hidden path and then renamed.
    """

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str):
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema_ddl)
        self._folder.create()

    def is_blank(self) -> bool:
        """Return whether nothing has been written yet."""
        return not self._folder.size()

    def rows(self) -> DataFrame:
        """Read all existing rows as a batch DataFrame."""
        return self._folder.spark.read.schema(self._schema).parquet(self._folder.path)

    def stream(self) -> DataFrame:
        """Read existing and newly appended rows as a streaming DataFrame."""
        return self._folder.spark.readStream.schema(self._schema).parquet(
            self._folder.path
        )

    def add(self, rows: Iterable[Sequence]) -> None:
        """Append a small batch of rows atomically, as a single file."""
        buffer = io.BytesIO()
        pq.write_table(to_arrow_table(rows, self._schema), buffer)
        self._folder.add_bytes(f"{uuid.uuid4().hex}.parquet", buffer.getvalue())

    def add_table(self, df: DataFrame) -> None:
        """Append a DataFrame of any size by column name, filling missing columns with null."""
        staging_dir = self._folder / f"_staged-{uuid.uuid4().hex}"
        df.to(self._schema).write.parquet(staging_dir.path)
        for name in staging_dir.names():
            (staging_dir / name).move_to(self._folder / name)
