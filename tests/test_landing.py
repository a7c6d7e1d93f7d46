"""Tests for the landing-zone CSV jobs, using Python's CSV reader as the reference.

All file contents defined here, including the corrupt ones, are synthetic.
"""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from starforge.landing import queries
from starforge.landing.conversion import convert_star_files
from starforge.landing.folders import read_objects
from starforge.landing.text_objects import decode_files
from starforge.schemas import ADDRESS, SALES_ORDER, SOURCE_TABLES, InputError
from starforge.sources.store import TableStore
from starforge.streaming.queries import stream_order_files
from tests.support import (
    to_row_multiset,
    create_table_df,
    make_landed_file,
    read_records,
)


def find_matching_files(data_dir, pattern):
    files_by_id = {row["file_id"]: row for row in read_records(data_dir, "landed_file")}
    for file_id, file in files_by_id.items():
        if match := re.fullmatch(pattern, file["path"]):
            yield file_id, match["table"], file["content"]


def find_pending_files(data_dir, *tables):
    return find_matching_files(
        data_dir, rf"input_csv_key/(.*/)?(?P<table>{'|'.join(tables)})[.]csv"
    )


def parse_csv_file(content, required_columns=()):
    """Parse CSV bytes and return ``(status, header, records)``."""
    try:
        # Temporarily mask bare CRs: they are data here, but Python treats them as line terminators.
        lines = io.StringIO(re.sub(r"\r(?!\n)", "\ue000", content.decode()), newline="")
    except UnicodeDecodeError:
        return "not_utf8", [], []
    rows = [
        [text.replace("\ue000", "\r") for text in row]
        for row in csv.reader(lines)
        if row
    ]
    header = rows[0] if rows else []
    if not content or set(required_columns) - set(header):
        return "missing_column" if content else "empty", header, []
    return (
        "ok",
        header,
        [
            {column: text for column, text in zip(header, row) if text}
            for row in rows[1:]
        ],
    )


def is_parseable(column, text):
    if column == "unit_price":
        return bool(re.fullmatch(r"-?[0-9]{1,8}([.][0-9]{1,2})?", text))
    if column.endswith(("_id", "_sold")):
        return bool(re.fullmatch(r"-?[0-9]{1,18}", text))
    try:
        datetime.fromisoformat(text)
    except ValueError:
        return False
    return bool(
        re.fullmatch(r"\d{4}-\d\d-\d\d( (?!24)\d\d:\d\d:\d\d([.]\d{1,6})?)?", text)
    )


def test_source_file_checks(spark, data_dir):
    expected = Counter()
    for file_id, table, content in find_pending_files(data_dir, *SOURCE_TABLES):
        required_columns = SOURCE_TABLES[table].names
        status, header, records = parse_csv_file(content, required_columns)
        missing_columns = (
            ",".join(sorted(set(required_columns) - set(header)))
            if status == "missing_column"
            else None
        )
        expected[
            file_id,
            table,
            status,
            missing_columns,
            len(records) if status == "ok" else None,
        ] += 1
    assert to_row_multiset(queries.input_file_checks(spark, data_dir)) == expected


def test_address_files_are_parsed_using_per_file_headers(spark, data_dir, tmp_path):
    expected, skipped = Counter(), {}
    for file_id, _, content in find_pending_files(data_dir, "address"):
        status, _, records = parse_csv_file(content, ADDRESS.names)
        if status != "ok":
            skipped[file_id] = status
        for record in records:
            key, *values = (record.get(column) for column in ADDRESS.names)
            expected[
                file_id, int(key) if key and is_parseable("_id", key) else None, *values
            ] += 1
    assert (
        expected
        and to_row_multiset(queries.csv_scan_by_header(spark, data_dir, tmp_path))
        == expected
    )
    skipped_df = TableStore(spark, tmp_path).read("skipped_files")
    assert to_row_multiset(skipped_df.select("file_id", "status")) == Counter(
        skipped.items()
    )


def test_order_files_are_split_into_valid_and_invalid_records(spark, data_dir):
    expected = Counter()
    for file_id, _, content in find_pending_files(data_dir, "sales_order"):
        status, _, records = parse_csv_file(content, SALES_ORDER.names)
        valid_records = [
            r
            for r in records
            if all(
                is_parseable(column, r[column])
                for column in r
                if column in SALES_ORDER.names
            )
        ]
        total_units = sum(int(record.get("units_sold", 0)) for record in valid_records)
        outcome = "loaded" if status == "ok" else "rejected"
        expected[
            file_id,
            outcome,
            len(valid_records),
            len(records) - len(valid_records),
            total_units,
        ] += 1
    assert to_row_multiset(stream_order_files(spark, data_dir)) == expected


def test_star_files_are_converted_with_inferred_types(spark, data_dir):
    columns_by_table = defaultdict(set)
    rows_by_table = defaultdict(list)
    pattern = r"(?a)processed_csv_key/(.*/)?(?P<table>(dim|fact)_\w+)[.]csv"
    for _, table, content in find_matching_files(data_dir, pattern):
        _, header, records = parse_csv_file(content)
        columns_by_table[table].update(header)
        rows_by_table[table] += records

    integer_pattern = r"-?(0|[1-9][0-9]{0,17})"
    type_rules = [
        ("bigint", integer_pattern, int),
        ("double", integer_pattern + r"([.][0-9]+)?", float),
    ]
    expected = Counter()
    for table, column in (
        (table, column)
        for table in columns_by_table
        for column in columns_by_table[table]
    ):
        values = [row[column] for row in rows_by_table[table] if column in row]
        matching_rules = (
            rule
            for rule in type_rules
            if values and all(re.fullmatch(rule[1], value) for value in values)
        )
        data_type, _, convert = next(matching_rules, ("string", "", str))
        row_count = len(rows_by_table[table])
        expected[
            table,
            column,
            data_type,
            row_count,
            row_count - len(values),
            len(set(map(convert, values))),
        ] += 1
    assert to_row_multiset(queries.csv_to_parquet(spark, data_dir)) == expected


def test_conversion_overwrites_tables_and_skips_unmatched_filenames(spark, store):
    for value in (1, 2):
        files = [
            make_landed_file(
                1,
                "processed_csv_key/dim_a.csv",
                f"a,t\n{value},14:20:52.186000\n".encode(),
            ),
            make_landed_file(2, "processed_csv_key/fact_a.csv", b"c,d\n2,4\n"),
            make_landed_file(3, "processed_csv_key/address.csv", b""),
            make_landed_file(4, "processed_csv_key/dim_a.csv.bak", b""),
            make_landed_file(5, "processed_csv_key/x/dim_a.csv", b"\xff"),
        ]
        assert convert_star_files(
            create_table_df(spark, "landed_file", files), store
        ) == ["dim_a", "fact_a"]
    assert store.read("dim_a").collect() == [(2, "14:20:52.186000")]


@pytest.mark.parametrize(
    "path, message",
    [
        ("dim_a.csv", "dim_a.csv - input has no bytes"),
        ("date.csv", "no dimension or fact file"),
    ],
)
def test_conversion_raises_on_empty_or_missing_files(spark, store, path, message):
    files_df = create_table_df(
        spark, "landed_file", [make_landed_file(1, f"processed_csv_key/{path}", b"")]
    )
    with pytest.raises(InputError, match=message):
        convert_star_files(files_df, store)


def test_local_directory_is_read_as_landed_files(spark, tmp_path):
    (tmp_path / "in box").mkdir()
    contents = {
        "in box/é 1%.txt": b"hi\r\n",
        "b.txt": b"\xff\xfe",
        "ctxt": b"c",
        "d.csv": b"d",
    }
    for path, content in contents.items():
        (tmp_path / path).write_bytes(content)
    assert set(
        to_row_multiset(
            decode_files(read_objects(spark, str(tmp_path))).select(
                "path", "status", "text"
            )
        )
    ) == {
        ("in box/é 1%.txt", "ok", "hi\r\n"),
        ("b.txt", "invalid_text", None),
        ("ctxt", "ok", "c"),
        ("d.csv", "wrong_type", None),
    }
