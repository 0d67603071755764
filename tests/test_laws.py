"""Test invariants that must hold within and across job results for any input data."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import JOBS
from tallyhouse.plans.queries import EPIDEMIC_REPORTS
from tallyhouse.sources.tables import publish_table
from tests.builders import make_hit, make_item, session, write_input_folder
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)

# Sort keys for each sorted report. A "-" prefix means descending, and nulls always sort as the lowest value.
SORT_ORDERS = {
    "sales_by_subcategory_month": "-period name",
    "top_yoy_growth": "-qty_diff",
    "top_territories_by_year": "-year",
    "cohort_retention": "month_join month_diff",
    "stock_mom_change": "name -month",
    "stock_to_sales_ratio": "-month -ratio",
    "monthly_traffic": "month",
    "bounce_rate_by_source": "-total_visits",
    "pageviews_by_purchaser_type": "month",
    "also_purchased": "-quantity",
    "product_funnel": "month",
    "case_timeline": "location date",
    "case_fatality_rate": "location date",
    "infection_rate": "location date",
    "peak_infection_rate": "-population_infected_perc",
    "peak_deaths_by_location": "-highest_count",
    "peak_deaths_by_continent": "-highest_count",
}


@pytest.fixture
def run(spark, rough_folder):
    return lambda name: JOBS[name](spark, rough_folder)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("name", "order"), SORT_ORDERS.items())
def test_report_sort_order_is_preserved_across_output_files(run, tmp_path, name, order):
    publish_table(run(name), str(tmp_path / name))
    stored_rows = [
        row
        for file in sorted(tmp_path.glob("*/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    expected = list(stored_rows)
    for sort_key in reversed(order.split()):
        column = sort_key.lstrip("-")
        expected.sort(
            key=lambda row: (row[column] is not None, row[column]),
            reverse=sort_key.startswith("-"),
        )
    assert len(stored_rows) > 1 and stored_rows == expected


@pytest.mark.usefixtures("like_a_cluster")
def test_lines_are_sorted_by_modified_date_desc_then_id(run, rough):
    lines = sorted(
        rough["order_detail"],
        key=lambda line: (line["modifieddate"], -line["salesorderdetailid"]),
    )
    expected = [line["salesorderdetailid"] for line in reversed(lines)]
    assert [row[0] for row in collect_rows(run("lines_newest_first"))] == expected


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("hot_table", ["cases", "vaccinations"])
@pytest.mark.parametrize("name", ["vaccination_progress", "paired_reports"])
def test_skewed_join_key_in_either_table_is_spread_across_partitions(
    spark, configure, tmp_path, name, hot_table
):
    configure({"spark.sql.shuffle.partitions": "16"})
    common_fields = {"continent": "North", "population": 100, "new_vaccinations": 3}
    daily_rows = [
        {"location": f"P{i // 20}", "date": date(2021, 1, 1 + i % 20), **common_fields}
        for i in range(2000)
    ]
    input_dir = write_input_folder(
        tmp_path,
        **{
            "cases": daily_rows,
            "vaccinations": daily_rows,
            hot_table: daily_rows + daily_rows[5:6] * 1000,
        },
    )
    joined_df = JOBS[name](spark, input_dir)
    assert assert_matches_sql(joined_df, JOBS[name], input_dir) == 3000
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1.5 * 3000 / 16
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_window_input_is_aggregated_by_day_for_location_with_many_distinct_values(
    spark, tmp_path
):
    daily_keys = [
        {"location": f"P{i // 20}", "date": date(2021, 1, 1 + i % 20)}
        for i in range(200)
    ]
    cases = [{**key, "continent": "North", "population": 100} for key in daily_keys]
    vaccinations = [
        {**key, "new_vaccinations": i or None}
        for i, key in enumerate(daily_keys + daily_keys[1:11] * 100)
    ]
    input_dir = write_input_folder(tmp_path, cases=cases, vaccinations=vaccinations)
    progress_df = JOBS["vaccination_progress"](spark, input_dir)
    assert (
        assert_matches_sql(progress_df, JOBS["vaccination_progress"], input_dir) == 1200
    )
    window_inputs = re.findall(r"\) Window\nInput .*", get_physical_plan(progress_df))
    assert window_inputs and not any(
        re.search("population|new_vaccinations", columns) for columns in window_inputs
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_attribution_spreads_skewed_visitor_across_partitions(spark, tmp_path):
    def make_session_row(i):
        hits = [make_hit("6", make_item("A", 1_000_000 + i))] * (i % 7 == 0)
        source = ["(direct)", "search", None, "mail", "(direct)"][i % 5]
        return session(
            str(i % 3 and i), "20170101", *hits, start=2_000 * i, source=source
        )

    job = JOBS["revenue_attribution"]
    input_dir = write_input_folder(
        tmp_path, sessions=list(map(make_session_row, range(2400)))
    )
    attribution_df = job(spark, input_dir)
    assert_matches_sql(attribution_df, job, input_dir)
    assert (
        max(pq.read_metadata(path).num_rows for path in attribution_df.inputFiles())
        < 1.5 * 2400 / 8
    )


def test_weekly_revenue_sums_to_monthly_revenue_per_source(run):
    totals_df = (
        run("revenue_by_source_period").groupBy("type_time", "source").sum("revenue")
    )
    weekly_df, monthly_df = (
        totals_df.filter(F.col("type_time") == grain).drop("type_time")
        for grain in ("Week", "Month")
    )
    assert_rows_equal(weekly_df, collect_rows(monthly_df))


def test_cohort_never_exceeds_initial_size(run):
    by_cohort = run("cohort_retention").dropna().groupBy("month_join")
    assert_rows_equal(
        by_cohort.max("customer_cnt"),
        collect_rows(by_cohort.agg(F.min_by("customer_cnt", "month_diff"))),
    )


def test_sales_aggregates_reconcile_with_total_units(run, rough):
    total_units = sum(line["orderqty"] for line in rough["order_detail"])
    assert_rows_equal(
        run("sales_by_subcategory_month").agg(F.sum("qty_item")), [(total_units,)]
    )
    assert_rows_equal(
        run("sales_hierarchy_rollup").groupBy("level").sum("units").drop("level"),
        [(total_units,)] * 4,
    )


def test_each_attribution_model_allocates_all_revenue(run):
    (total_revenue,) = run("visitor_profiles").agg(F.sum("revenue")).first()
    assert_rows_equal(
        run("revenue_attribution").groupBy().sum(), [(total_revenue,) * 3]
    )


def test_final_running_total_equals_sum_per_location(run):
    by_location = run("vaccination_progress").groupBy("location")
    assert_rows_equal(
        by_location.agg(F.max_by("people_vac", "date")),
        collect_rows(by_location.sum("new_vaccinations")),
    )
