import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, TimestampNTZType

from starforge.functions import csv_text
from starforge.functions.dates import (
    calendar_attributes,
    time_of_day,
    whole_seconds_between,
)
from starforge.functions.parsing import parse_or_fail, parse_or_null
from starforge.functions.text import ascii_fold, utf8_or_null
from starforge.operators.frames import create_small_dataframe

TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)


def apply(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "data_type, expected",
    [
        (
            TIMESTAMP,
            {
                "2022-11-03 14:20:52.186": datetime(2022, 11, 3, 14, 20, 52, 186000),
                "2022-11-03 14:20:52": datetime(2022, 11, 3, 14, 20, 52),
                "2024-02-29": datetime(2024, 2, 29),
                **dict.fromkeys(
                    [None, "", "junk", "2022", "2023-02-29", "2022-11-03\n"]
                ),
                **dict.fromkeys(
                    ["2022-11-03 24:00:00", "2022-11-03 23:59:60", "2022-11-03 14:20"]
                ),
            },
        ),
        (
            DateType(),
            {"2022-11-03 23:00:00": date(2022, 11, 3), "2022-11-03 99:00:00": None},
        ),
        (
            LongType(),
            {"-007": -7, "9" * 18: 10**18 - 1, "1" * 19: None, " 1": None, "1.0": None},
        ),
        (
            PRICE,
            {"3.7": Decimal("3.70"), "3,75": None, "3.755": None, "123456789": None},
        ),
    ],
)
def test_parse_or_null_accepts_only_expected_formats(spark, data_type, expected):
    assert apply(spark, lambda x: parse_or_null(x, data_type), expected) == list(
        expected.values()
    )


def test_strict_parsing_accepts_max_long_and_treats_empty_string_as_null(spark):
    raw_values = [str(2**63 - 1), "", None]
    parsed = apply(spark, lambda x: parse_or_fail(x, LongType(), "id"), raw_values)
    assert parsed == [2**63 - 1, None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_parsing_error_includes_column_and_value(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(
        PySparkException, match="ERROR: due holds unreadable text: 2024-02-30"
    ):
        apply(spark, lambda x: parse_or_fail(x, DateType(), "due"), ["2024-02-30"])


@pytest.mark.parametrize(
    "text, kind", [("3.999", PRICE), ("1e2", PRICE), (" 12 ", LongType())]
)
def test_strict_parsing_does_not_round_or_coerce_numbers(spark, text, kind):
    with pytest.raises(PySparkException, match="ERROR: amount holds unreadable text"):
        apply(spark, lambda x: parse_or_fail(x, kind, "amount"), [text])


def test_time_of_day_has_microsecond_precision_and_ignores_dst(spark):
    expected = {
        datetime(2022, 11, 3, 14, 20, 52, 186000): "14:20:52.186000",
        datetime(2022, 11, 10): "00:00:00.000000",
        datetime(2024, 3, 31, 1, 30): "01:30:00.000000",
        datetime(1969, 12, 31, 23, 59, 59, 1): "23:59:59.000001",
        None: None,
    }
    assert apply(spark, time_of_day, expected, "timestamp_ntz") == list(
        expected.values()
    )


def test_durations_truncate_fractional_seconds_and_ignore_dst(spark):
    start = F.lit("2024-03-31 00:30:00.5").cast(TIMESTAMP)
    end_times = [datetime(2024, 3, 31, 2, 30)]
    assert apply(
        spark, lambda x: whole_seconds_between(start, x), end_times, "timestamp_ntz"
    ) == [7199]


def test_calendar_attributes(spark):
    dates = [date(2022, 11, 3), None]
    attributes, null_attributes = apply(
        spark, lambda x: F.struct(*calendar_attributes(x).values()), dates, "date"
    )
    assert attributes == (2022, 11, 3, 3, "Thursday", "November", 4)
    assert set(null_attributes) == {None}


def test_ascii_fold_only_lowercases_ascii_and_trims_spaces(spark):
    assert apply(spark, ascii_fold, [" ÉCOLE  İI\t "]) == ["École  İi\t"]


def test_utf8_or_null_decodes_only_valid_utf8(spark):
    # Synthetic invalid UTF-8: an overlong encoding, a surrogate and a truncated sequence.
    contents = [b"\xef\xbb\xbfa", b"", b"\xc0\xaf", b"\xed\xa0\x80", b"\xe2\x82"]
    assert apply(spark, utf8_or_null, contents, "binary") == [
        "\ufeffa",
        "",
        None,
        None,
        None,
    ]


_CSV_FILES = st.tuples(
    st.lists(
        st.lists(st.text('a ,"\r\n\\é😀', max_size=5), min_size=1, max_size=4),
        min_size=1,
    ),
    st.sampled_from(["\n", "\r\n", "\r\n\n"]),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(_CSV_FILES, min_size=10, max_size=20))
def test_csv_round_trip(spark, files):
    def serialize_csv(records, line_terminator):
        lines = []
        for record in records:
            buffer = io.StringIO()
            csv.writer(buffer).writerow(record)
            lines.append(buffer.getvalue().removesuffix("\r\n"))
        return line_terminator.join(lines)

    def parse_fields(record):
        return F.transform(csv_text.split_raw_fields(record), csv_text.unquoted)

    def parse_csv(text):
        records = F.transform(csv_text.extract_data_records(text), parse_fields)
        return F.array_prepend(records, csv_text.parse_header_names(text))

    assert apply(spark, parse_csv, [serialize_csv(*file) for file in files]) == [
        file[0] for file in files
    ]


def test_long_csv_field_does_not_overflow_stack(spark):
    text = 'name\n"' + 'a""\n' * 200_000 + '"\nlast'
    assert apply(spark, lambda x: F.size(csv_text.extract_data_records(x)), [text]) == [
        2
    ]
