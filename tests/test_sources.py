import csv
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starforge.operators.frames import create_small_dataframe
from starforge.schemas import SOURCE_TABLES, InputError
from starforge.sources.compaction import compact, part_sizes
from starforge.sources.formats import CSV, HEADERLESS_CSV, PARQUET, Csv
from starforge.sources.merge import replace_by_key
from starforge.sources.store import TableStore
from starforge.sources.tables import FolderSource
from tests.support import to_row_multiset, create_table_df, order


def create_numbers_df(spark, *values):
    return create_small_dataframe(spark, [[value] for value in values], "n int")


def read_csv_text(folder):
    return "".join(path.read_text() for path in sorted(Path(folder).glob("*.csv")))


@pytest.mark.parametrize(
    "file_format", [CSV, HEADERLESS_CSV, Csv(records_per_file=100)]
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, file_format):
    alphabet = 'a,"\\\r\n #\0\ufeff'
    texts = [
        "".join(chars)
        for length in (3, 2, 1, 0)
        for chars in product(alphabet, repeat=length)
    ]
    df = create_small_dataframe(
        spark, [(t, t) for t in [*texts, "NA", "011", None]], "a string, b string"
    )
    stored_df = TableStore(spark, tmp_path, file_format).replace("t", df)
    assert to_row_multiset(stored_df) == Counter(
        (a or None, b or None) for a, b in to_row_multiset(df).elements()
    )


@pytest.mark.parametrize("line_ends", [["\r\n"], ["\n", "\r\n"]])
def test_csv_reader_preserves_quoted_line_endings_in_external_files(
    spark, tmp_path, line_ends
):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('a,"\r\n ', repeat=length)
    ]
    rows = [(text, other, text) for text in texts for other in ("", text)]
    for index, line_end in enumerate(line_ends):
        with open(tmp_path / f"t {index}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("a", "b", "c"), *rows]
            )
    expected = Counter(
        tuple(value or None for value in row) for row in rows * len(line_ends)
    )
    assert to_row_multiset(CSV.read(spark, [str(tmp_path)])) == expected


def test_csv_without_text_columns_is_splittable(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = ["sales_order_id,units_sold", *(f"{n},1" for n in range(1000))]
    (tmp_path / "sales_order.csv").write_bytes("\r\n".join(lines).encode())
    with FolderSource(spark, tmp_path).frozen() as snapshot:
        orders_df = snapshot.read("sales_order")
    assert orders_df.rdd.getNumPartitions() > 4
    assert to_row_multiset(orders_df) == {(str(n), "1"): 1 for n in range(1000)}


def test_compaction_merges_small_files_per_group_and_is_idempotent(spark, store):
    with store.update() as txn:
        for partition in ("may", "may/2", "june"):
            txn.append("t", create_numbers_df(spark, 1, 1, None).coalesce(1), partition)
        for start in (0, 40_000):
            ids_df = spark.range(start, start + 40_000, numPartitions=20)
            txn.append("t", ids_df.select(F.hash("id").alias("n")))
    before = store.current()
    assert compact(store, "t", target_bytes=100_000) == ["data", "may"]
    after = store.current()
    sizes = {row.part: row for row in part_sizes(after, "t").collect()}
    assert {partition: row.files for partition, row in sizes.items()} == {
        "may": 1,
        "june": 1,
        "data": 4,
    }
    assert after.parts("t")["june"] == before.parts("t")["june"]
    assert (
        to_row_multiset(after.read("t")) == to_row_multiset(before.read("t"))
        and after.read("t", ["may"]).count() == 6
    )
    assert compact(store, "t", target_bytes=100_000) == []
    assert store.current().number == after.number


def test_csv_round_trip_preserves_null_rows_in_single_column_table(spark, tmp_path):
    stored_df = TableStore(spark, tmp_path, CSV).replace(
        "t", create_numbers_df(spark, None, 1, None)
    )
    assert to_row_multiset(stored_df) == {(None,): 2, (1,): 1}


def test_csv_layout(spark, tmp_path):
    HEADERLESS_CSV.writer(create_table_df(spark, "sales_order", [order(), {}])).save(
        str(tmp_path / "o")
    )
    assert read_csv_text(tmp_path / "o") == (
        "1,2024-03-05 09:15:02.250000,2024-03-06 10:00:00.000000,1,1,1,1,2.50,1,"
        "2024-03-12,2024-03-08,1\n,,,,,,,,,,,\n"
    )
    CSV.writer(create_table_df(spark, "currency", [])).save(str(tmp_path / "c"))
    assert read_csv_text(tmp_path / "c") == "currency_id,currency_code\n"


def test_nested_and_binary_values_are_written_as_text(spark, tmp_path):
    df = create_small_dataframe(
        spark, [([1, 2], b"\x00\xff")], "tags array<int>, blob binary"
    )
    CSV.writer(df).save(str(tmp_path / "t"))
    assert read_csv_text(tmp_path / "t") == 'tags,blob\n"[1,2]",00FF\n'


def test_csv_columns_resolve_by_name_and_may_be_unnamed(spark, tmp_path):
    (tmp_path / "c.csv").write_bytes(b",currency_code,currency_id\r\n0,011,7\r\n")
    df = CSV.read(spark, [str(tmp_path / "c.csv")], SOURCE_TABLES["currency"])
    assert df.select("currency_id", "currency_code").collect() == [(7, "011")]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        CSV.read(spark, [str(tmp_path)]).collect()


@pytest.mark.parametrize("file_format", [CSV, PARQUET])
def test_missing_and_zero_byte_input_is_rejected(spark, tmp_path, file_format):
    path = tmp_path / "table"
    with pytest.raises(InputError, match="input is missing"):
        file_format.read(spark, [str(path)])
    path.touch()
    with pytest.raises(InputError, match="input has no bytes"):
        file_format.read(spark, [str(path)])


@pytest.mark.parametrize("file_format", [CSV, HEADERLESS_CSV, PARQUET])
def test_replace_supersedes_previous_table_version(spark, tmp_path, file_format):
    store = TableStore(spark, tmp_path, file_format)
    store.replace("t", create_numbers_df(spark, 1, 2))
    previous_version = store.current()
    store.replace("t", create_numbers_df(spark, 3))
    assert to_row_multiset(TableStore(spark, tmp_path, file_format).read("t")) == {
        (3,): 1
    }
    assert previous_version.read("t").count() == 2
    assert store.superseded_folders() == list(previous_version.parts("t").values())


def test_current_returns_latest_version_after_each_commit(store):
    for version_number in range(20):
        assert (
            store.current().number
            == store.current().notes.get("updates", 0)
            == version_number
        )
        with store.update() as txn:
            txn.notes["updates"] = version_number + 1


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.update() as stale_txn:
        stale_txn.replace("t", create_numbers_df(spark, 1))
        store.replace("t", create_numbers_df(spark, 2))
    assert to_row_multiset(store.read("t")) == {(2,): 1}


def test_append_is_idempotent_per_partition_name(spark, store):
    for partition in ("a", "b", "b"):
        with store.update() as txn:
            txn.append("t", create_numbers_df(spark, 1), partition)
    assert store.read("t").count() == 2


def test_replace_by_key_rewrites_only_affected_partitions(spark, store):
    partition_expr = F.concat(F.lit("tens: "), F.floor(F.col("n") / 10))
    with store.update() as txn:
        txn.replace_parts("t", create_numbers_df(spark, 1, 2, 11, 21), partition_expr)
    before = store.current().parts("t")
    with store.update() as txn:
        affected_partitions = replace_by_key(
            txn,
            "t",
            create_numbers_df(spark, 1, 11, 99),
            create_numbers_df(spark, 31),
            partition_expr,
        )
    after = store.current().parts("t")
    assert affected_partitions == ["tens: 0", "tens: 1", "tens: 3"]
    assert "tens: 1" not in after and after["tens: 2"] == before["tens: 2"]
    assert sorted(to_row_multiset(store.read("t"))) == [(2,), (21,), (31,)]
    assert store.superseded_folders() == [before["tens: 0"], before["tens: 1"]]


def test_folder_snapshot_excludes_files_added_later(spark, tmp_path):
    create_numbers_df(spark, 1).write.parquet(str(tmp_path / "t.parquet"))
    (tmp_path / "notes.txt").touch()
    with FolderSource(spark, tmp_path).frozen() as snapshot:
        create_numbers_df(spark, 2).write.mode("append").parquet(
            str(tmp_path / "t.parquet")
        )
        assert snapshot.list_tables() == ["t"]
        assert to_row_multiset(snapshot.read("t")) == {(1,): 1}
