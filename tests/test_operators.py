import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from starforge.operators.asof import with_next_event
from starforge.operators.components import find_connected_components
from starforge.operators.edit_distance import find_similar_pairs
from starforge.operators.frames import create_small_dataframe, sort_with_tiebreaker
from starforge.operators.joins import semi_join, anti_join, lookup, tiled_join
from starforge.operators.ordered import with_previous, with_running_totals
from starforge.operators.quantiles import bucketed_median, histogram, percentile
from tests.support import (
    BASE_TIMESTAMP,
    to_row_multiset,
    edit_distance,
    get_executed_plan,
)


@pytest.fixture
def many_slices(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def generate_skewed_groups(values):
    """Return a list of random ``values`` per key for a hot key, a null key and many rare keys."""
    rng, groups = random.Random(1), defaultdict(list)
    for _ in range(400):
        groups[rng.choice([20, 20, None, rng.randrange(40)])].append(rng.choice(values))
    return groups


def create_groups_df(spark, groups):
    rows = [
        (g, position, v)
        for g, values in groups.items()
        for position, v in enumerate(values)
    ]
    random.Random(2).shuffle(rows)
    return create_small_dataframe(spark, rows, "g int, place int, v bigint")


def test_previous_values_cross_partition_boundaries(spark, many_slices):
    groups = generate_skewed_groups([None, 1, 2, 3])
    expected = Counter(
        (group, position, value, previous)
        for group, values in groups.items()
        for position, (value, previous) in enumerate(zip(values, [None, *values]))
    )
    assert (
        to_row_multiset(
            with_previous(
                create_groups_df(spark, groups), ["g"], ["place"], "v", "before"
            )
        )
        == expected
    )


def test_running_totals_cross_partition_boundaries(spark, many_slices):
    groups = generate_skewed_groups(range(-5, 50))
    expected = Counter(
        (group, position, value, position + 1, running_total)
        for group, values in groups.items()
        for position, (value, running_total) in enumerate(
            zip(values, accumulate(values))
        )
    )
    amounts = {"n": F.lit(1), "so_far": F.col("v")}
    assert (
        to_row_multiset(
            with_running_totals(
                create_groups_df(spark, groups), ["g"], ["place"], amounts
            )
        )
        == expected
    )


def test_histogram_percentiles_are_exact(spark):
    groups = generate_skewed_groups(range(30))
    result_df = (
        histogram(create_groups_df(spark, groups), ["g"], "v")
        .groupBy("g")
        .agg(percentile("v", 90))
    )
    assert dict(result_df.collect()) == {
        group: sorted(values)[(9 * len(values) - 1) // 10]
        for group, values in groups.items()
    }


def test_bucketed_median_is_exact(spark):
    groups = generate_skewed_groups(range(-60, 60))
    del groups[None]
    result_df = bucketed_median(
        create_groups_df(spark, groups), ["g"], "v", F.floor(F.col("v") / 10)
    )
    assert to_row_multiset(result_df) == Counter(
        (group, len(values), sorted(values)[(len(values) - 1) // 2])
        for group, values in groups.items()
    )


def test_next_event_is_found_across_empty_days(spark):
    def at_hour(hours):
        return BASE_TIMESTAMP + timedelta(hours=hours)

    events = [(at_hour(5), 9), (at_hour(5), 2), (at_hour(7), 1), (at_hour(100), 3)]
    result_df = with_next_event(
        create_small_dataframe(
            spark,
            [[at_hour(h)] for h in (-30, 5, 6, 8, 101)] + [[None]],
            "t timestamp_ntz",
        ),
        "t",
        create_small_dataframe(spark, events, "t timestamp_ntz, id int"),
        "next",
    )
    assert dict(result_df.select("t", "next.id").collect()) == {
        **{at_hour(-30): 2, at_hour(5): 2, at_hour(6): 1, at_hour(8): 3},
        **{at_hour(101): None, None: None},
    }


@pytest.mark.parametrize("broadcast_links", [0, 10_000])
def test_connected_components_of_chain_star_and_cycle_graphs(
    spark, monkeypatch, broadcast_links
):
    monkeypatch.setattr(
        "starforge.operators.components._BROADCAST_LINKS", broadcast_links
    )
    chain = random.Random(3).sample(range(200), 200)
    edges = list(zip(chain, chain[1:]))
    edges += [(2**62, leaf) for leaf in range(1000, 1300)]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-3, -1), (5000, 5000), (6000, None)]
    roots_df = find_connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [2**62, *range(1001, 1300)], 1000
    )
    assert to_row_multiset(roots_df) == Counter((expected | {-1: -3, -2: -3}).items())


@pytest.mark.parametrize("crowd", [1, 6, 10_000])
def test_similar_pairs_match_brute_force_for_any_skew_threshold(spark, crowd):
    rng = random.Random(4)
    texts = {"".join(rng.choices("ab😀", k=rng.randrange(7))) for _ in range(120)}
    for base in ("12 long winding road", "x" * 40 + "yz" * 30):
        for _ in range(40):
            text = list(base)
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(text) + 1)
                text[position : position + rng.randrange(2)] = rng.choice(["", "q"])
            texts.add("".join(text))
    df = create_small_dataframe(
        spark, [(1, text) for text in texts] + [(2, "a")], "area int, text string"
    )
    expected = Counter(
        (1, left, right, edit_distance(left, right))
        for left, right in combinations(
            sorted(texts, key=lambda text: (len(text), text)), 2
        )
        if len(right) - len(left) <= 2 and edit_distance(left, right) <= 2
    )
    assert to_row_multiset(find_similar_pairs(df, ["area"], crowd)) == expected


def test_tiled_join_distributes_hot_key_across_all_partitions(spark):
    ids_df = spark.range(5000).selectExpr("id div 5000 AS key", "id")
    pairs_df = tiled_join(ids_df, ids_df.toDF("key", "other"), ["key"])
    partition_counts_df = (
        pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 5000**2 and len(sizes) == 4 and max(sizes) < 0.4 * 5000**2


def test_semi_and_anti_joins_split_rows_without_fan_out(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 1), ("b", 2), ("c", None)], "v string, k int"
    )
    keys_df = create_small_dataframe(spark, [[1], [1], [None]], "k int")
    assert to_row_multiset(semi_join(df, keys_df)) == {("a", 1): 2}
    assert to_row_multiset(anti_join(df, keys_df)) == {("b", 2): 1, ("c", None): 1}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, settings, how):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    df = spark.range(60_000).select(
        skewed_key.alias("k"), F.sha1(F.col("id").cast("string")).alias("v")
    )
    lookup_df = spark.range(1000).groupBy(F.col("id").alias("k")).count()
    joined_df = lookup(df, lookup_df, "k", how)
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("k").agg(*map(F.max, joined_df.columns))
    )


def test_sorting_puts_nulls_last(spark):
    df = create_small_dataframe(spark, [[2], [None], [1]], "k int")
    assert [row.k for row in sort_with_tiebreaker(df, "k").collect()] == [1, 2, None]
