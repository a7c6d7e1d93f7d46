"""A small data set of edge cases and dirty data, with few distinct values to force ties and collisions.

All content is synthetic, including the log lines and the deliberately corrupted bytes.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starforge.schemas import ADDRESS, SALES_ORDER, SOURCE_TABLES
from tests.support import BASE_TIMESTAMP, SCHEMAS, make_landed_file

IDS = [1, 1, 1, 2, 3, 4, 5, 0, -7, 2**53 + 1, 2**63 - 1, -(2**63), None]
TEXTS = [
    *(
        None,
        "",
        " ",
        "NA",
        "NULL",
        "007",
        " pad ",
        "Pad",
        "pad",
        "pod",
        "two  words",
        "Two words",
    ),
    *(
        'say "hi"',
        '"',
        "a,b",
        "back\\",
        '\\"',
        "line\nbreak",
        "line\r\nbreak",
        "#hash",
        "\t",
    ),
    *("GBP", "gbp", "GBP/USD", "É", "é", "é", "～", "\U0001f600", "x" * 5000),
]
# In the test time zone, DST skips 01:30 on 31 March 2024 and repeats it on 27 October.
TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 29),
    datetime(2024, 3, 31, 1, 30),
    datetime(2024, 7, 1),
    datetime(2024, 10, 27, 1, 30),
    datetime(2024, 12, 1),
    datetime(2024, 12, 31, 23, 59, 59),
]
TIME_DELTAS = [
    timedelta(seconds=s)
    for s in (0, 0, 0.000001, 0.25, 1, 59.5, 60, 900, 900.000001, 4000)
]
RAW_VALUES = {
    LongType: (
        ["1", "2", "-3", "007", "9" * 12],
        ["9" * 19, " 1", "1\n", "+1", "1.0", "NA", "١"],
    ),
    DecimalType: (
        ["2.5", "2.50", "-0", "99999999.99"],
        ["3,75", "1.005", "1e2", ".5", "1" * 9],
    ),
    TimestampNTZType: (
        ["2024-02-29", "2024-03-31 01:30:00", "2024-03-05 09:15:02.25", "0001-01-01"],
        ["2023-02-29", "2024-1-5", "2024-03-05T09:15:02", "2024-03-05 24:00:00", "2024"]
        + [
            "2024-03-05 09:15:60",
            "2024-03-05 09:15:02.1234567",
            "0000-01-01",
            "2024-03-05 ",
        ],
    ),
    DateType: (
        ["2024-02-29", "2024-03-05 23:59:59.999999"],
        ["2024-02-30", "2024-03-05 25:00:00", "2024-03-05 10:61:00", "2024-03-05 junk"],
    ),
}
MESSAGES = [
    *(
        None,
        "",
        "START",
        "START ERROR",
        "END",
        "ENDED",
        "start",
        "[INFO] an error",
        "NO_ERRORS",
    ),
    *(
        "ERROR sqlstate=28P01",
        "ERROR sqlstate=42p01 sqlstate=42703",
        "ERROR\nsqlstate=3D0000 ERROR",
    ),
]


def _value(rng, field):
    if field.name == "units_sold":
        return rng.choice([None, 0, -3, 1, 1, 2, 40, 10**15 + 1])
    if isinstance(field.dataType, LongType):
        return rng.choice(IDS)
    if isinstance(field.dataType, StringType):
        return rng.choice(TEXTS)
    if rng.random() < 0.1:
        return None
    if isinstance(field.dataType, DecimalType):
        return Decimal(
            rng.choice(
                ["0", "-4.5", "0.25", "2.5", "2.5", "25", "25.01", "99999999.99"]
            )
        )
    if isinstance(field.dataType, DateType):
        return date(2024, 12, 31) + timedelta(
            rng.choice([-400, -306, 0, 1, 30, 31, 60, 61])
        )
    return rng.choice(TIMESTAMPS) + rng.choice(TIME_DELTAS)


def _records(rng, table, count):
    return [
        {field.name: _value(rng, field) for field in SCHEMAS[table]}
        for _ in range(count)
    ]


def _raw_order(rng):
    row = {}
    for field in SALES_ORDER:
        valid, invalid = RAW_VALUES[type(field.dataType)]
        row[field.name] = rng.choice(
            rng.choices([valid, [None, ""], invalid], [20, 2, 1])[0]
        )
    return row


def _snapshots(rng):
    orders = [
        {**_raw_order(rng), "sales_order_id": str(rng.randrange(25))} for _ in range(40)
    ]
    rows = []
    for run_id in (2, 3, 5, 8, 9, 40):
        for row in rng.sample(orders, 8):
            column = rng.choice(SALES_ORDER.names)
            row[column] = _raw_order(rng)[column]
        rows += [{"run_id": run_id, **row} for row in rng.sample(orders, 36)]
    return rows


def _csv_file(rng, records, columns):
    header = rng.sample(
        [*columns, "", "remark"], len(columns) + rng.choice([2, 2, 2, 1])
    )
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(header)
    for record in records:
        fields = [record.get(column) for column in header]
        writer.writerow(
            rng.choice([fields, fields, fields, fields[:-2], [*fields, "more"], []])
        )
    content = buffer.getvalue().encode()
    return rng.choice([content] * 6 + [content.rstrip(b"\r\n"), content + b"\xff", b""])


def _landed_files(rng):
    files = []
    for _ in range(12):
        orders = [_raw_order(rng) for _ in range(rng.randrange(8))]
        addresses = _records(rng, "address", rng.randrange(8))
        files += [
            (
                "input_csv_key/a/sales_order.csv",
                _csv_file(rng, orders, SALES_ORDER.names),
            ),
            ("input_csv_key/a/address.csv", _csv_file(rng, addresses, ADDRESS.names)),
        ]
    files += [
        ("input_csv_key/currency.csv", b'"currency_code",currency_id'),
        ("input_csv_key/currency.csv", b"\r\n\ncurrency_id,currency_code\n\n1,\n \n"),
        (
            "input_csv_key/a/currency.csv",
            b"\xef\xbb\xbfcurrency_id,currency_code\r\r\n",
        ),
        ("input_csv_key/a/design.csv", b"\n"),
        ("input_csv_key/a/design.csv", b"\xc3\n"),
        (
            "processed_csv_key/a/dim_a.csv",
            b'id,"code, old",a.b,,ID\n1,007,1.5,,x\n-0,8,1.50,,\n',
        ),
        (
            "processed_csv_key/b/dim_a.csv",
            b'a.b,id,`x`\r\n2,0,"two\r\nlines"\r\n-0.0\r\n0\r\n',
        ),
        ("processed_csv_key/a/fact_B2.csv", b"only,header"),
    ]
    paths = ["inbox/a.txt", "inbox/_b.txt", "memotxt", "inbox/A.TXT", "inbox/a.txt\n"]
    paths += [
        "input_parquet_key/a.parquet",
        "input_csv_key/a.parquet",
        "processed_csv_key/dim_.csv",
    ]
    contents = [
        b"",
        b"\xef\xbb\xbf caf\xc3\xa9\r\n",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xe2\x82",
        b"\0",
    ]
    files += [(rng.choice(paths), rng.choice(contents)) for _ in range(40)]
    return [
        make_landed_file(
            file_id, path, content, BASE_TIMESTAMP + rng.choice(TIME_DELTAS[:4])
        )
        for file_id, (path, content) in enumerate(files)
    ]


def _log_line(rng, log_id):
    event_time = (
        TIMESTAMPS[2]
        + rng.choice(TIME_DELTAS)
        + timedelta(minutes=rng.choice([0, 0, 1, 2, 5, 1400]))
    )
    return {
        "log_id": log_id,
        "ts": event_time,
        "arrived_at": event_time + rng.choice(TIME_DELTAS),
        "stage": rng.choice(["extract", "extract", "Extract", "load"]),
        "request_id": rng.choice([None, "", "hot", "hot", "hot", *"abcdefghijklmnop"]),
        "message": rng.choice(MESSAGES + ["[INFO] fine"] * 6),
    }


def _ledger_entry(rng):
    run_id = rng.randrange(12)
    finished_at = (
        TIMESTAMPS[2] + timedelta(hours=20 * (run_id // 2)) + rng.choice(TIME_DELTAS)
    )
    return {
        "stage": rng.choice(["extract", "extract", "transform", "load", "Load"]),
        "run_id": run_id,
        "table_name": rng.choice([None, "", "a", "A"]),
        "row_count": rng.choice([None, -1, 5, 7]),
        "finished_at": rng.choice([None, finished_at, finished_at]),
    }


def tables(seed=0):
    """Generate shuffled records for all twelve tables, with some exact duplicates in each."""
    rng = random.Random(seed)
    records = {table: _records(rng, table, 14) for table in SOURCE_TABLES}
    records["sales_order"] = _records(rng, "sales_order", 300)
    records["order_change"] = _records(rng, "order_change", 60)
    for row in records["sales_order"] + records["order_change"]:
        row["sales_order_id"] = rng.choice([row["sales_order_id"], rng.randrange(60)])
    for change_id, row in enumerate(records["order_change"]):
        row.update(change_id=change_id - 5, op=rng.choice("IUUDd"))
        row.update(arrived_at=BASE_TIMESTAMP + rng.choice(TIME_DELTAS))
    for row in records["address"][:8]:
        row.update(city=rng.choice(["Pad", " pad"]), postal_code="007", country="NA")
    records["order_snapshot"] = _snapshots(rng)
    records["landed_file"] = _landed_files(rng)
    records["job_log"] = [_log_line(rng, log_id) for log_id in range(300)]
    records["run_history"] = [_ledger_entry(rng) for _ in range(120)]
    for rows in records.values():
        rows += rng.sample(rows, len(rows) // 6)
        rng.shuffle(rows)
    return records


def write(records, output_dir):
    for table, rows in records.items():
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
        pq.write_table(arrow_table, f"{output_dir}/{table}.parquet")
    return str(output_dir)
