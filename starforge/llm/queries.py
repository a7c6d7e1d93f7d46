"""Queries that run each corpus operator on a directory's full ``documents`` or ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import multiset_hash, recipe
from starforge.llm.documents import in_fold
from starforge.llm.line_dedup import drop_repeated_lines
from starforge.llm.near_dedup import group_near_duplicates
from starforge.llm.ppm import PpmModel
from starforge.llm.scoring import score_documents
from starforge.llm.secret_scan import BASE_RULES, find_secrets
from starforge.llm.token_store import write_token_store
from starforge.llm.tokenization import Vocabulary
from starforge.llm.top_k import top_k
from starforge.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from starforge.llm.unigram import UnigramModel
from starforge.operators.frames import repartition_if_needed
from starforge.session import scratch_folder
from starforge.sources.tables import read_table

_QUANTISATION_SCALE = 1024
_QUERY_STRIDE = 100


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences with roughly equal training cost."""
    docs = read_table(spark, data_dir, "documents")
    return recipe.build_training_sequences(docs, tokenizer_dir).drop("ids")


def token_store_contents(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to an indexed store and read them back by document id."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.from_file(
        recipe.STORE_TOKENIZER, recipe.END_ID, tokenizer_dir
    )
    store = write_token_store(docs, root or scratch_folder(spark, "tokens"), vocabulary)
    return store.fetch(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from all documents."""
    docs = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 4
) -> DataFrame:
    """Score every document with a PPM model and a unigram baseline, both fit on an 80% split."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(1, 5)
    train_docs = docs.filter(~is_held_out)
    baseline = UnigramModel(train_docs)
    return score_documents(docs, [baseline, PpmModel(train_docs, order)]).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each source's paragraphs so that copies can be checked for identical text."""
    docs = _read_documents(spark, data_dir)
    doc_hashes = docs.select(
        "source", multiset_hash.fingerprint(F.col("text")).alias("fingerprint")
    )
    source_hashes = multiset_hash.sum_fingerprints(
        doc_hashes, F.col("source"), F.col("fingerprint")
    )
    return source_hashes.select(
        F.col("key").alias("source"),
        multiset_hash.as_hex(F.col("fingerprint")).alias("fingerprint"),
    )


def mixed_documents(
    spark: SparkSession,
    data_dir: str,
    fraction: float = recipe.SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to rebalance the mixture of sources, languages and topics."""
    docs = _read_documents(spark, data_dir)
    sampled = recipe.build_tempered_mixture(docs, fraction).draw(docs, seed)
    columns = [
        "row.doc_id",
        "row.source",
        "row.lang",
        "row.text",
        "probability",
        "is_kept",
    ]
    derived_columns = {"topic": recipe.topic(), "n_tokens": recipe.word_count()}
    return sampled.select(*columns).withColumns(derived_columns).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` neighbours of every 100th embedding by quantised inner product."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    quantised = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * _QUANTISATION_SCALE)
    )
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", F.when(is_finite, quantised).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % _QUERY_STRIDE == 0), vectors, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and return the spans of its toxic words."""
    docs = _read_documents(spark, data_dir)
    model = recipe.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        recipe.is_held_out_for_toxicity().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest id."""
    return group_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
