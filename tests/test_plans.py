"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.plans.queries import EPIDEMIC_REPORTS, SALES_REPORTS, WEB_REPORTS
from tests.comparison import get_physical_plan

REPORTS = [report.name for report in (*SALES_REPORTS, *WEB_REPORTS, *EPIDEMIC_REPORTS)]
RANGE_BASED_JOBS = [
    "abandoned_carts",
    "case_death_lag",
    "cohort_retention_rates",
    "offer_uptake",
    "pending_backlog_by_month",
    "rolling_active_visitors",
    "sales_trailing_twelve_months",
    "stock_fifo_age",
]


@pytest.fixture
def plan(spark, sample_folder, like_a_cluster):
    return lambda name: get_physical_plan(JOBS[name](spark, sample_folder))


@pytest.mark.parametrize("name", REPORTS + RANGE_BASED_JOBS)
def test_no_python_udf_cartesian_product_or_forced_broadcast(plan, name):
    assert not re.search("EvalPython|InPandas|CartesianProduct|Broadcast", plan(name))


def test_attribution_broadcasts_only_block_level_state(plan):
    plan_text = plan("revenue_attribution")
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoop", plan_text)
    assert all(
        "_block" in join_keys
        for join_keys in re.findall(r"BroadcastHashJoin\nLeft keys (.*)", plan_text)
    )


@pytest.mark.parametrize("name", ["top_yoy_growth", "discount_cost"])
def test_order_lines_are_aggregated_by_product_before_shuffle_join(plan, name):
    plan_text = plan(name)
    assert re.search(
        r"Keys \[2\]: \[productid#\d+L, year#.*\nFunctions \[1\]: \[partial_sum",
        plan_text,
    )
    assert "_lane" not in plan_text


@pytest.mark.usefixtures("like_a_cluster")
def test_both_sides_of_also_purchased_share_one_scan(spark, sample_folder):
    result = JOBS["also_purchased"](spark, sample_folder)
    result.collect()
    assert (
        get_physical_plan(result)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["revenue_by_source_period", "pageviews_by_purchaser_type", "product_funnel"],
)
def test_sessions_are_scanned_once_with_column_pruning_and_date_pushdown(plan, name):
    plan_text = plan(name)
    (schema,) = re.findall("ReadSchema: (.*)", plan_text)
    assert not re.search("pagepath|v2productname|productprice|medium", schema)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date,2017", plan_text)


def test_salting_preserves_column_pruning(plan, configure):
    configure({"spark.sql.shuffle.partitions": "64"})
    plan_text = plan("sales_by_subcategory_month")
    columns = "salesorderid:bigint,productid:bigint,orderqty:bigint,linetotal:decimal(18,4),modifieddate:timestamp_ntz"
    assert "_salt" in plan_text and f"ReadSchema: struct<{columns}>" in plan_text


@pytest.mark.parametrize(
    "name", ["cohort_retention", "stock_mom_change", "pending_purchase_orders"]
)
def test_year_filters_are_pushed_down(plan, name):
    assert re.search(r"PushedFilters: .*LessThan\(modifieddate,", plan(name))


@pytest.mark.parametrize(
    "name", ["top_yoy_growth", "top_territories_by_year", "weekly_hotspots"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"dense_rank\(.*\), 3, Partial", plan(name))
