import math
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starforge.operators.frames import create_small_dataframe
from starforge.schemas import ORDER_DATE_COLUMNS, SOURCE_TABLES, InputError
from starforge.sources.store import TableStore
from starforge.sources.tables import read_tables
from starforge.star import derived, dimensions, queries
from starforge.star.calendar import CALENDAR_TABLE, dim_date, extend_calendar
from starforge.star.fact import fact_sales_order
from starforge.star.model import build_star_tables
from tests.support import (
    to_row_multiset,
    create_table_df,
    order,
    make_raw_order,
    read_records,
)


def create_empty_source_tables(spark):
    return {table: create_table_df(spark, table, []) for table in SOURCE_TABLES}


def test_dim_counterparty_joins_legal_address_and_sorts_by_id(spark):
    id_pairs = [(2, 28), (None, 1), (1, 15), (3, 99), (4, None)]
    counterparties = [
        {"counterparty_id": counterparty_id, "legal_address_id": address_id}
        for counterparty_id, address_id in id_pairs
    ]
    addresses = [
        {"address_id": key, "city": f"town {key}"} for key in (1, 2, 15, 28, 28, None)
    ]
    result_df = dimensions.dim_counterparty(
        create_table_df(spark, "counterparty", counterparties),
        create_table_df(spark, "address", addresses),
    )
    actual = [
        (row.counterparty_id, row.counterparty_legal_city)
        for row in result_df.collect()
    ]
    assert actual == [(1, "town 15"), (2, "town 28"), (2, "town 28"), (None, "town 1")]


def test_dim_staff_is_sorted_by_id(spark, data_dir):
    ids = [row.staff_id for row in queries.dim_staff(spark, data_dir).collect()]
    assert ids == sorted(ids, key=lambda staff_id: (staff_id is None, staff_id))


def test_required_column_resolves_from_either_join_side_unless_ambiguous(spark):
    source = create_empty_source_tables(spark)
    staff_df = source["staff"].withColumns(
        {"department_name": F.lit("a"), "location": F.lit("b")}
    )
    result_df = dimensions.dim_staff(
        staff_df, source["department"].select("department_id")
    )
    assert tuple(result_df.columns) == dimensions.STAFF_COLUMNS
    with pytest.raises(InputError, match="'department_name' is ambiguous"):
        dimensions.dim_staff(staff_df, source["department"])


def test_currency_names_replace_substrings(spark):
    expected = {
        "GBP": "Pounds",
        "USD": "Dollars",
        " EUR": " Euros",
        "GBP/USD": "Pounds/Dollars",
    }
    expected |= {"JPY": "JPY", "gbp": "gbp", None: None}
    currency_df = create_table_df(
        spark, "currency", [{"currency_code": code} for code in expected]
    )
    assert (
        dict(dimensions.dim_currency(currency_df).drop("currency_id").collect())
        == expected
    )


@pytest.mark.parametrize(
    "table, column, star_table",
    [
        ("counterparty", "counterparty_legal_name", "dim_counterparty"),
        ("counterparty", "legal_address_id", "dim_counterparty"),
        ("currency", "currency_code", "dim_currency"),
        ("sales_order", "agreed_payment_date", "dim_date"),
        ("sales_order", "unit_price", "fact_sales_order"),
        ("staff", "email_address", "dim_staff"),
        ("department", "department_id", "dim_staff"),
        ("design", "file_name", "dim_design"),
    ],
)
def test_missing_column_error_names_column_and_star_table(
    spark, table, column, star_table
):
    source = create_empty_source_tables(spark)
    with pytest.raises(ValueError) as exc_info:
        build_star_tables({**source, table: source[table].drop(column)})
    assert exc_info.value.args == (f"ERROR: {star_table} - '{column}' does not exist",)


def test_dim_location_requires_address_columns_and_ignores_extra_columns(spark):
    address_df = create_table_df(spark, "address", []).withColumn("remark", F.lit(1))
    assert "remark" not in dimensions.dim_location(address_df).columns
    with pytest.raises(
        InputError, match="dim_location - 'address_line_2' does not exist"
    ):
        dimensions.dim_location(address_df.drop("address_line_2", "phone"))


def test_dim_date_builds_from_string_date_columns_and_includes_end_date(spark):
    created_at = "2022-11-03 14:20:52.186000"
    rows = [
        (created_at, created_at, "2022-11-10", "2022-11-03"),
        (created_at, None, "2022-11-07", ""),
    ]
    orders_df = create_small_dataframe(
        spark, rows, ", ".join(f"{n} string" for n in ORDER_DATE_COLUMNS)
    )
    days = dim_date(orders_df).collect()
    assert days[0] == (date(2022, 11, 3), 2022, 11, 3, 3, "Thursday", "November", 4)
    assert [row.day for row in days] == list(range(3, 11))


def test_string_and_typed_orders_produce_same_fact_rows(spark):
    fact_from_raw_df = fact_sales_order(
        create_table_df(spark, "order_snapshot", [make_raw_order(1)] * 2)
    )
    assert to_row_multiset(fact_from_raw_df) == to_row_multiset(
        fact_sales_order(create_table_df(spark, "sales_order", [order()] * 2))
    )


@pytest.mark.parametrize("build", [dim_date, fact_sales_order])
def test_malformed_dates_fail_the_job(spark, build):
    orders_df = create_table_df(
        spark, "order_snapshot", [make_raw_order(1, last_updated="2022")]
    )
    with pytest.raises(
        PySparkException, match="'last_updated' holds unreadable text: 2022"
    ):
        build(orders_df).collect()


def test_extend_calendar_fills_gaps_without_rewriting_existing_partitions(spark, store):
    store.replace(
        CALENDAR_TABLE, dim_date(create_table_df(spark, "sales_order", [order()]))
    )
    existing_partitions = store.current().parts(CALENDAR_TABLE).items()
    new_orders = [
        {"created_at": datetime(2024, 2, 28)},
        {"agreed_payment_date": date(2024, 3, 20)},
    ]
    for _ in range(2):
        extend_calendar(store, create_table_df(spark, "sales_order", new_orders))
        days = sorted(row.date_id for row in store.read(CALENDAR_TABLE).collect())
        assert (days[0], days[-1], len(days)) == (
            date(2024, 2, 28),
            date(2024, 3, 20),
            22,
        )
    assert existing_partitions <= store.current().parts(CALENDAR_TABLE).items()


def test_sample_contains_all_orders_of_sampled_counterparties_and_only_referenced_rows(
    spark, data_dir, store
):
    derived.write_sample(read_tables(spark, data_dir), store, share=0.4)

    def assert_sampled_rows(table, keys, key_col=None):
        rows = [
            r
            for r in read_records(data_dir, table)
            if r[key_col or f"{table}_id"] in keys - {None}
        ]
        assert to_row_multiset(store.read(table)) == Counter(
            tuple(row.values()) for row in rows
        )
        return {
            name: {row[name] for row in rows} for name in SOURCE_TABLES[table].names
        }

    counterparty_ids = {
        row.counterparty_id for row in store.read("sales_order").collect()
    }
    assert counterparty_ids
    order_values = assert_sampled_rows(
        "sales_order", counterparty_ids, "counterparty_id"
    )
    legal_address_ids = assert_sampled_rows("counterparty", counterparty_ids)[
        "legal_address_id"
    ]
    assert_sampled_rows(
        "address", order_values["agreed_delivery_location_id"] | legal_address_ids
    )
    assert_sampled_rows(
        "department",
        assert_sampled_rows("staff", order_values["staff_id"])["department_id"],
    )
    assert_sampled_rows("design", order_values["design_id"])
    assert_sampled_rows("currency", order_values["currency_id"])


def test_sample_approximates_fraction_and_is_independent_of_row_order(spark, tmp_path):
    orders_df = create_table_df(
        spark, "sales_order", [{"counterparty_id": 10 * n} for n in range(5000)]
    )
    samples = []
    for name, df in {
        "a": orders_df,
        "b": orders_df.orderBy(F.desc("counterparty_id")),
    }.items():
        store = TableStore(spark, tmp_path / name)
        derived.write_sample(
            {**create_empty_source_tables(spark), "sales_order": df}, store
        )
        samples.append(to_row_multiset(store.read("sales_order")))
    assert samples[0] == samples[1]
    assert abs(len(samples[0]) - 500) <= 1.5 * math.sqrt(5000)


def test_sampled_counterparty_metrics_match_full_dataset(spark, data_dir):
    orders = read_records(data_dir, "sales_order")
    design_ids = {row["design_id"] for row in read_records(data_dir, "design")} - {None}
    address_ids = {row["address_id"] for row in read_records(data_dir, "address")} - {
        None
    }
    actual = queries.star_sample(spark, data_dir, share=0.4).collect()
    assert actual
    for counterparty_id, *metrics in actual:
        counterparty_orders = [
            row for row in orders if row["counterparty_id"] == counterparty_id
        ]
        assert metrics == [
            len(counterparty_orders),
            len(design_ids & {row["design_id"] for row in counterparty_orders}),
            len(
                address_ids
                & {row["agreed_delivery_location_id"] for row in counterparty_orders}
            ),
        ]
