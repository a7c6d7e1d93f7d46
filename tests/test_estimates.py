"""Tests that sketch-based reports match the exact values within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from starforge.reports import estimates
from starforge.star.model import ORDER_FOREIGN_KEYS
from tests.support import BASE_TIMESTAMP, to_row_multiset, create_table_df, read_records


def generate_high_cardinality_orders():
    """Generate orders on a few dates with more distinct values than any sketch can retain."""
    rng = random.Random(6)
    return [
        {
            **{
                key: int(rng.paretovariate(0.15)) % 10**9
                for key in ORDER_FOREIGN_KEYS.values()
            },
            "created_at": BASE_TIMESTAMP
            + timedelta(days=rng.choice([0, 1, 29, 30, 70])),
            "units_sold": rng.randrange(-10, 1000),
            "unit_price": Decimal(rng.randrange(10**6)) / 100,
            "currency_id": rng.choice([1, None]),
        }
        for _ in range(80_000)
    ]


@pytest.fixture(scope="module", params=["given", "awkward", "many"])
def orders(request, data_sets):
    if request.param == "many":
        return generate_high_cardinality_orders()
    return read_records(data_sets[request.param], "sales_order")


@pytest.fixture(scope="module")
def table(spark, orders):
    return create_table_df(spark, "sales_order", orders).repartition(5).checkpoint()


def test_active_buyers(orders, table):
    buyers_by_day = defaultdict(list)
    for row in orders:
        if row["created_at"] and row["counterparty_id"] is not None:
            buyers_by_day[row["created_at"].date()].append(row["counterparty_id"])
    days = [
        min(buyers_by_day) + timedelta(n)
        for n in range((max(buyers_by_day) - min(buyers_by_day)).days + 1)
    ]
    result = sorted(estimates.active_buyers(table).collect())
    assert [row[:2] for row in result] == [
        (day, len(buyers_by_day[day])) for day in days
    ]
    for row in result:
        for estimate, window_days in ((row.buyers, 1), (row.buyers_30_days, 30)):
            exact_count = len(
                {
                    b
                    for lag in range(window_days)
                    for b in buyers_by_day[row.date_id - timedelta(lag)]
                }
            )
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_duplicate_rows_do_not_affect_buyer_estimates(table):
    baseline_df, duplicated_df = (
        estimates.active_buyers(df) for df in (table.coalesce(1), table.union(table))
    )
    assert to_row_multiset(baseline_df.drop("order_rows")) == to_row_multiset(
        duplicated_df.drop("order_rows")
    )


def test_order_value_quantiles(orders, table):
    groups = defaultdict(list)
    for row in orders:
        if None not in (row["created_at"], row["units_sold"], row["unit_price"]):
            month = row["created_at"].date().replace(day=1)
            groups[row["currency_id"], month].append(
                row["units_sold"] * row["unit_price"]
            )
    result = estimates.order_value_quantiles(table).collect()
    assert Counter(row[:3] for row in result) == {
        (*key, len(v)): 1 for key, v in groups.items()
    }
    for currency, month, count, *quantiles in result:
        values = sorted(groups[currency, month])
        tolerance = 0.002 * count + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_hot_keys(orders, table):
    keys = list(ORDER_FOREIGN_KEYS.values())
    exact_counts = Counter(
        (key, row[key]) for row in orders for key in keys if row[key] is not None
    )
    estimated_counts = {
        row[:2]: row.estimated_rows
        for row in estimates.find_hot_keys(table, keys).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(orders)
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.008 * len(orders)
        assert abs(estimate - exact_counts[key]) <= 0.002 * len(orders)
