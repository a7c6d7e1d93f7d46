"""Tests that the models beat simple baselines on held-out orders and handle edge cases."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from starforge.models import queries
from starforge.models.forecast import backtest
from starforge.models.lead_time import fit_lead_time
from starforge.models.recommendations import recommend_designs
from starforge.models.segments import segment_buyers
from starforge.sources.tables import read_table
from tests.support import to_row_multiset, create_table_df, order, read_records

OCTOBER = datetime(2024, 10, 1)
NOVEMBER = datetime(2024, 11, 1)


@pytest.fixture(scope="module")
def larger_data(data_root):
    return str(data_root / "sf0.01")


def read_orders_with_non_null_columns(data_dir, *columns):
    rows = read_records(data_dir, "sales_order")
    return [
        row
        for row in rows
        if all(row[name] is not None for name in ("created_at", *columns))
    ]


def test_forecast_beats_four_week_average_baseline(spark, larger_data):
    orders = read_orders_with_non_null_columns(larger_data, "currency_id")
    daily_counts = Counter(
        (row["currency_id"], row["created_at"].date()) for row in orders
    )
    currencies = {currency for currency, day in daily_counts if day < NOVEMBER.date()}
    forecasts = queries.order_volume_forecast(spark, larger_data).collect()
    days = [date(2024, 11, day) for day in range(1, 29)]
    assert Counter(row[:3] for row in forecasts) == {
        (currency, day, daily_counts[currency, day]): 1
        for currency in currencies
        for day in days
    }
    baseline = {
        c: sum(daily_counts[c, day - timedelta(28)] for day in days) / 28
        for c in currencies
    }
    model_error = sum(abs(row.actual_rows - row.forecast_rows) for row in forecasts)
    assert model_error <= 0.8 * sum(
        abs(row.actual_rows - baseline[row.currency_id]) for row in forecasts
    )


def test_forecast_learns_weekly_seasonality_and_ignores_orders_after_cutoff(spark):
    friday_orders = [
        order(created_at=NOVEMBER - timedelta(weeks=n)) for n in (1, 2, 3)
    ] * 4
    holdout_orders = [
        order(created_at=NOVEMBER + timedelta(1), currency_id=key)
        for key in (1, 2, None)
    ]
    forecast_df = backtest(
        create_table_df(spark, "sales_order", [*friday_orders, *holdout_orders, {}]),
        NOVEMBER.date(),
        2,
    )
    assert set(to_row_multiset(forecast_df)) == {
        (1, date(2024, 11, 1), 0, 4.0),
        (1, date(2024, 11, 2), 1, 0.0),
    }


def lead_of(row):
    delivery_date = row["agreed_delivery_date"]
    return (delivery_date - row["created_at"].date()).days if delivery_date else None


def test_lead_time_predictions_beat_median_baseline(spark, larger_data):
    training_orders = [
        r
        for r in read_orders_with_non_null_columns(larger_data, "agreed_delivery_date")
        if r["created_at"] < OCTOBER
    ]
    median = statistics.median(
        lead_days for lead_days in map(lead_of, training_orders) if lead_days >= 0
    )
    predictions = (
        queries.delivery_lead_model(spark, larger_data)
        .filter("actual_days >= 0")
        .collect()
    )
    model_error = sum(abs(row.actual_days - row.predicted_days) for row in predictions)
    assert model_error <= 0.6 * sum(
        abs(row.actual_days - median) for row in predictions
    )


def test_each_holdout_order_gets_one_valid_lead_time_prediction(spark, data_dir):
    predictions = queries.delivery_lead_model(spark, data_dir).collect()
    holdout_orders = [
        row
        for row in read_orders_with_non_null_columns(data_dir)
        if row["created_at"] >= OCTOBER
    ]
    assert Counter(r[:2] for r in predictions) == Counter(
        (r["sales_order_id"], lead_of(r)) for r in holdout_orders
    )
    assert all(0 <= row.predicted_days < math.inf for row in predictions)


@pytest.mark.parametrize(
    "history, days", [([], 0), ([order()], 7), ([order(units_sold=None)], 7)]
)
def test_order_with_null_features_gets_average_lead_time(spark, history, days):
    address_df = create_table_df(spark, "address", [])
    model = fit_lead_time(create_table_df(spark, "sales_order", history), address_df)
    assert (
        model.predict(create_table_df(spark, "sales_order", [{}]), address_df)
        .first()
        .predicted_days
        == days
    )


def test_buyer_recency_frequency_and_volume_are_exact(spark, data_dir):
    purchases_by_buyer = defaultdict(list)
    for row in read_orders_with_non_null_columns(
        data_dir, "counterparty_id", "units_sold"
    ):
        if row["units_sold"] > 0:
            purchases_by_buyer[row["counterparty_id"]].append(
                (row["created_at"].date(), row["units_sold"])
            )
    as_of_date = max(max(purchases)[0] for purchases in purchases_by_buyer.values())
    assert to_row_multiset(
        queries.counterparty_segments(spark, data_dir).drop("segment")
    ) == Counter(
        (
            buyer,
            (as_of_date - max(purchases)[0]).days,
            len(purchases),
            sum(units for _, units in purchases),
        )
        for buyer, purchases in purchases_by_buyer.items()
    )


def test_segments_have_low_within_cluster_variance(spark, larger_data):
    result = np.array(queries.counterparty_segments(spark, larger_data).collect())
    log_features = np.log1p(result[:, 1:4])
    labels = result[:, 4]
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.4 * (
        scaled_features**2
    ).sum()


def test_identical_buyers_share_segment_in_small_dataset(spark):
    units_by_buyer = {1: 1, 2: 1, 3: 500}
    orders = [
        order(counterparty_id=buyer, units_sold=units)
        for buyer, units in units_by_buyer.items()
    ]
    segments_df = segment_buyers(create_table_df(spark, "sales_order", orders)).select(
        "counterparty_id", "segment"
    )
    assert dict(segments_df.collect()) == {1: 0, 2: 0, 3: 1}


def assert_complete_lists(recommendations, orders):
    purchased_by_buyer = defaultdict(set)
    recommended_by_buyer = defaultdict(list)
    for row in orders:
        purchased_by_buyer[row["counterparty_id"]].add(row["design_id"])
    for buyer, rank, design in sorted(recommendations):
        recommended_by_buyer[buyer].append(design)
        assert rank == len(recommended_by_buyer[buyer])
    assert set(recommended_by_buyer) <= set(purchased_by_buyer)
    all_designs = set().union(*purchased_by_buyer.values())
    for buyer, purchased in purchased_by_buyer.items():
        assert (
            len(recommended_by_buyer[buyer])
            == len(set(recommended_by_buyer[buyer]) & all_designs - purchased)
            == min(5, len(all_designs - purchased))
        )
    return purchased_by_buyer


def test_recommendations_beat_popularity_baseline(spark, larger_data):
    orders = read_orders_with_non_null_columns(
        larger_data, "counterparty_id", "design_id"
    )
    holdout_pairs = {
        (r["counterparty_id"], r["design_id"])
        for r in orders
        if r["created_at"] >= OCTOBER
    }
    recommendations = queries.design_recommendations(spark, larger_data).collect()
    purchased_by_buyer = assert_complete_lists(
        recommendations, [row for row in orders if row["created_at"] < OCTOBER]
    )

    buyer_counts = Counter(
        design for purchased in purchased_by_buyer.values() for design in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda design: (-buyer_counts[design], design)
    )
    baseline = {
        (buyer, design)
        for buyer, purchased in purchased_by_buyer.items()
        for design in [design for design in best_sellers if design not in purchased][:5]
    }
    hits = {
        (row.counterparty_id, row.design_id) for row in recommendations
    } & holdout_pairs
    assert len(hits) >= 1.25 * len(baseline & holdout_pairs)


@pytest.mark.parametrize("model", [recommend_designs, segment_buyers])
def test_model_output_is_independent_of_row_order(spark, data_sets, model):
    orders_df = read_table(spark, data_sets["given"], "sales_order")
    assert to_row_multiset(model(orders_df)) == to_row_multiset(
        model(orders_df.repartition(7, "unit_price"))
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [(1, 1)],
        [(2**63 - 1, design) for design in range(9)]
        + [(-1, 0), (-1, 0), (2, 2**40), (3, 1)],
    ],
    ids=["one pair", "a buyer of nearly everything"],
)
def test_recommendation_lists_have_maximum_possible_length(spark, pairs):
    orders = [order(counterparty_id=buyer, design_id=design) for buyer, design in pairs]
    orders_with_nulls_df = create_table_df(
        spark, "sales_order", [*orders, order(design_id=None, counterparty_id=9)]
    )
    assert_complete_lists(recommend_designs(orders_with_nulls_df).collect(), orders)
