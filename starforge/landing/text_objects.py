"""Read whole text objects as strict UTF-8. Invalid files are reported without failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import utf8_or_null

# Case-sensitive path suffix that identifies text objects. A preceding dot is not required.
TEXT_SUFFIX = "txt"


def _is_text_object() -> Column:
    return F.col("path").endswith(TEXT_SUFFIX)


def decode_files(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``status`` and decoded ``text`` (null unless the status is 'ok')."""
    status = (
        F.when(~_is_text_object(), "wrong_type")
        .when(F.col("text").isNull(), "invalid_text")
        .otherwise("ok")
    )
    other_columns = [name for name in files_df.columns if name != "content"]
    decoded_df = files_df.withColumn(
        "text", F.when(_is_text_object(), utf8_or_null(F.col("content")))
    )
    return decoded_df.select(*other_columns, status.alias("status"), "text")


def get_latest_texts(files_df: DataFrame) -> DataFrame:
    """Return the latest version of each text object, with its version count.

    Versions are counted in a separate aggregation so that file contents are shuffled only once.
    """
    grouped_by_path = files_df.filter(_is_text_object()).groupBy("path")
    latest_version = F.max_by(
        F.struct("file_id", "content"), F.struct("landed_at", "file_id")
    )
    version_counts_df = grouped_by_path.agg(
        F.count_distinct("file_id").alias("versions")
    )
    latest_df = grouped_by_path.agg(latest_version.alias("last")).join(
        version_counts_df, "path"
    )
    return decode_files(
        latest_df.select("path", "last.file_id", "versions", "last.content")
    )
