"""Tests for physical plan properties that determine whether queries scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from starforge.catalog import get_all_queries, load_sql_statements
from starforge.session import truncate_lineage, scratch_folder, get_scratch_root
from tests.support import assert_same_table, get_executed_plan, run_sql


@pytest.fixture
def plan_of(spark, data_sets, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_executed_plan(
        get_all_queries()[name](spark, data_sets["given"])
    )


@pytest.mark.parametrize(
    "name", ["fact_sales_order", "dim_design", "dim_location", "dim_currency"]
)
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_preview_uses_top_k_instead_of_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("fact_preview")


def test_dim_date_prunes_scan_to_date_columns(plan_of):
    columns = re.search(r"ReadSchema: struct<(.*)>", plan_of("dim_date"))[1]
    assert len(columns.split(",")) == 4


def test_payment_date_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan_of("payments_due"))[1]
    assert (
        "LessThan(created_at" in pushed_filters
        and "GreaterThan(agreed_payment_date" in pushed_filters
    )


@pytest.mark.parametrize("name", ["staff_ranking", "top_designs_by_country"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["star_reconciliation", "cross_border_flows", "price_outliers"]
)
def test_unbounded_tables_are_not_broadcast_above_threshold(plan_of, settings, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search("Broadcast|Cartesian|Python", plan_of(name))


@pytest.mark.parametrize(
    "name", ["reorder_intervals", "error_lines", "counterparty_concentration"]
)
def test_results_match_sql_when_skewed_groups_span_partitions(
    spark, data_dir, settings, name
):
    settings(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    actual = get_all_queries()[name](spark, data_dir).toArrow()
    assert_same_table(actual, run_sql(data_dir, load_sql_statements()[name]))


def test_median_reuses_price_count_exchange(plan_of):
    assert "ReusedExchange" in plan_of("price_outliers")


def test_scratch_data_uses_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    plan = truncate_lineage(spark.range(3))._jdf.queryExecution()
    assert "ReliableCheckpointRDD" in plan.toRdd().toDebugString()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_is_rejected(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
