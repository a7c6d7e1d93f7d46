"""End-to-end tests of the corpus queries and pipeline on full data directories."""

import hashlib
import re
import zlib
from itertools import accumulate

import duckdb
import pytest
from pyspark.sql import functions as F
from starforge.llm import queries, statements
from starforge.llm.__main__ import main
from starforge.operators.frames import create_small_dataframe
from starforge.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, reference_token_ids
from tests.support import assert_same_table, to_row_multiset, read_records


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    rows = read_records(folder, "documents")
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


def checksum(ids):
    return zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))


def test_token_store_contains_documents_in_order(spark, folder, texts):
    ids = [reference_token_ids("byte_bpe_50k.json", text) for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert sorted(queries.token_store_contents(spark, folder).collect()) == list(
        expected
    )


def test_secret_counts_and_digests(spark, folder, texts):
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        base_spans = re.findall(r"\b(?:assign|access|hex):\d+:\d+", row.spans)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)
        hex_runs = re.findall("[0-9a-f]+", texts[row.doc_id])
        assert row.n_hex == sum(len(run) >= 24 for run in hex_runs)


def test_nearest_vectors_match_reference_sql(spark, folder, tmp_path):
    invalid_vectors = [
        None,
        [None] * 64,
        *([float(x)] * 64 for x in ("nan", "inf", "-inf")),
    ]
    schema = "vec_id long, embedding array<float>"
    invalid_df = create_small_dataframe(
        spark, zip(range(-500, 0, 100), invalid_vectors), schema
    )
    embeddings = (
        read_table(spark, folder, "embeddings")
        .select(invalid_df.columns)
        .union(invalid_df)
    )
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/*/*.parquet").create_view("embeddings")
        expected = connection.sql(statements.NEAREST_VECTORS).to_arrow_table()
    assert_same_table(queries.nearest_vectors(spark, str(tmp_path)).toArrow(), expected)


def test_toxicity_on_held_out_labels(spark, data_root):
    large_data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, large_data_dir).filter("held_out")
    labelled = scores.join(read_table(spark, large_data_dir, "labels"), "doc_id")
    confusion = to_row_multiset(labelled.select("toxic", "predicted"))
    assert confusion[1, 1] >= 0.95 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )
    # Some low-quality texts are labelled toxic even though they no longer contain any toxic words.
    filtered_confusion = to_row_multiset(
        labelled.filter("quality = 1 OR toxic = 0").select("toxic", "predicted")
    )
    assert filtered_confusion[1, 1] >= 0.95 * (
        filtered_confusion[1, 1] + filtered_confusion[1, 0] + filtered_confusion[0, 1]
    )


def test_held_out_labels_do_not_affect_toxicity_scores(spark, folder, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_table(spark, folder, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    expected, actual = (
        queries.toxicity_scores(spark, str(path)).drop("spans")
        for path in (folder, tmp_path)
    )
    assert to_row_multiset(expected) == to_row_multiset(actual)


def test_cli_runs_query_with_options(spark, folder, tmp_path):
    main(
        [
            "nearest_vectors",
            "--data",
            folder,
            "--k",
            "2",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert set(
        to_row_multiset(spark.read.parquet(str(tmp_path / "result")).select("rank"))
    ) == {(1,), (2,)}
