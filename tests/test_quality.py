import random
import re
import string
from collections import Counter
from datetime import timedelta
from itertools import combinations

from pyspark.sql import functions as F

from starforge.operators import edit_distance as close_texts
from starforge.operators.frames import create_small_dataframe
from starforge.quality import queries
from starforge.quality.duplicates import find_near_duplicate_locations
from starforge.quality.feed import audit_change_feed
from starforge.schemas import SOURCE_TABLES
from starforge.star.fact import FACT
from starforge.star.keyed import build_keyed_star, orders_without_id
from tests.support import (
    BASE_TIMESTAMP,
    to_row_multiset,
    change,
    edit_distance,
    create_table_df,
    order,
    read_records,
)


def brute_force_near_duplicates(addresses):
    locations = set()
    for row in addresses:
        fields = [
            row[name] or ""
            for name in ("address_line_1", "city", "postal_code", "country")
        ]
        line, *area = [
            re.sub("[A-Z]", lambda m: m[0].lower(), field).strip(" ")
            for field in fields
        ]
        if row["address_id"] is not None and line and all(area):
            locations.add((row["address_id"], line, tuple(area)))
    min_distances = {}
    for (key, line, area), (other_key, other_line, other_area) in combinations(
        sorted(locations), 2
    ):
        if (
            key != other_key
            and area == other_area
            and abs(len(line) - len(other_line)) <= 2
        ):
            distance = 0 if line == other_line else edit_distance(line, other_line)
            min_distances[key, other_key] = min(
                distance, min_distances.get((key, other_key), distance)
            )
    return Counter(
        (*pair, distance) for pair, distance in min_distances.items() if distance <= 2
    )


def test_near_duplicate_locations(spark, data_dir):
    expected = brute_force_near_duplicates(read_records(data_dir, "address"))
    assert (
        expected
        and to_row_multiset(queries.address_near_duplicates(spark, data_dir))
        == expected
    )


def test_near_duplicates_with_skewed_postal_code(spark):
    area = {"city": "Town", "postal_code": "1", "country": "Land"}
    lines = [
        f"{number * 37} {name} Road"
        for number in range(70)
        for name in ("Mill", "HILL", "Oak")
    ]
    addresses = [
        {**area, "address_id": index % 200, "address_line_1": line}
        for index, line in enumerate(lines + lines[:9])
    ]
    result_df = find_near_duplicate_locations(
        create_table_df(spark, "address", addresses)
    )
    assert to_row_multiset(result_df) == brute_force_near_duplicates(addresses)


def test_candidate_pairs_are_bounded_for_lines_with_long_common_suffix(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_verify = close_texts._verified_pairs
    candidate_counts = []
    codes = sorted(
        {"".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(20_000)}
    )
    codes.append(codes[0][1:])
    lines = [
        (1, f"{code} The Very Long Industrial Estate Access Road, North")
        for code in codes
    ]

    def count_and_verify(signatures_df, block_cols, join):
        pair_count = (F.count_if("is_own") * (F.count_distinct("text") - 1)).alias("n")
        pair_counts_df = signatures_df.groupBy("signature").agg(pair_count)
        candidate_counts.append(pair_counts_df.agg(F.sum("n")).first()[0] or 0)
        return original_verify(signatures_df, block_cols, join)

    monkeypatch.setattr(close_texts, "_verified_pairs", count_and_verify)
    pairs_df = close_texts.find_similar_pairs(
        create_small_dataframe(spark, lines, "area int, text string"), ["area"]
    )
    assert (1, lines[-1][1], lines[0][1], 1) in to_row_multiset(pairs_df)
    assert sum(candidate_counts) < 10 * len(lines)


def test_change_is_out_of_order_when_higher_id_arrived_earlier(spark):
    changes = [
        {
            **change(change_id, "U", 7),
            "arrived_at": BASE_TIMESTAMP + timedelta(seconds=second),
        }
        for second, change_id in enumerate([2, 1, 3])
    ]
    audit_df = audit_change_feed(
        create_table_df(spark, "order_change", changes),
        create_table_df(spark, "sales_order", []),
    )
    assert audit_df.collect() == [(BASE_TIMESTAMP.date(), "U", 3, 0, 1, 0, 3, 0)]


def test_keyed_star_preserves_incomplete_dimension_rows_and_unmatched_orders(spark):
    rows_by_table = {
        "staff": [
            {"staff_id": 1, "first_name": "Ada", "department_id": 9},
            {"staff_id": 2},
        ],
        "counterparty": [{"counterparty_id": 1, "counterparty_legal_name": "Acme"}],
        "sales_order": [
            order(),
            order(sales_order_id=2, staff_id=3),
            order(sales_order_id=None),
        ],
    }
    source = {
        table: create_table_df(spark, table, rows_by_table.get(table, []))
        for table in SOURCE_TABLES
    }
    star = build_keyed_star(source)
    staff_df = star["dim_staff"].select("staff_id", "first_name", "is_placeholder")
    assert sorted(staff_df.collect()) == [
        (1, "Ada", False),
        (2, None, False),
        (3, None, True),
    ]
    assert star["dim_counterparty"].collect() == [(1, "Acme", *[None] * 7, False)]
    assert (
        star[FACT].count() == 2
        and orders_without_id(source["sales_order"]).count() == 1
    )
