"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import scratch_folder

MAX_BROADCAST_ROWS = 2_000_000

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs_df.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def with_text_hash(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``text_hash`` to disambiguate null or duplicate ids."""
    return select_id_and_text(docs_df).withColumn("text_hash", F.xxhash64("text"))


def document_key(text_hash: Column | str = "text_hash") -> Column:
    """Build a non-null join key from ``doc_id`` and the text hash."""
    return F.concat_ws(":", F.col("doc_id").cast("long"), text_hash).alias("document")


def deduplicate_documents(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by ``document_key``, returning the key as ``document`` and the record as ``row``.

    Among rows with the same id and text, keeps the one whose other values sort first as JSON.
    Nesting the input columns in ``row`` avoids name collisions with columns that operators add.
    """
    keyed_df = docs_df.select(
        document_key(F.xxhash64(text_or_empty())), F.struct("*").alias("row")
    )
    tiebreaker = F.to_json(F.col("row").withField("text", F.col("row.text").isNull()))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    return (
        keyed_df.withColumn("copy", row_number).filter(F.col("copy") == 1).drop("copy")
    )


def ascii_words(text: Column) -> Column:
    """Tokenize ``text`` on ASCII whitespace, lowercasing only A to Z."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch space and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    # The write fails if the folder exists, so cleanup only ever deletes folders created here.
    df.write.parquet(path, compression="zstd")
    if cleanup_stack := _CLEANUP_STACK.get():
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``build``, then delete any intermediate tables it materialized."""
    with ExitStack() as cleanup_stack:
        token = _CLEANUP_STACK.set(cleanup_stack)
        try:
            df = build()
        finally:
            _CLEANUP_STACK.reset(token)
        return materialize(df, label)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count and expects a materialized table with narrow rows. Broadcasting avoids
    shuffling the corpus text in a join. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
