"""Tests for the additional analysis and audit jobs, using small inputs with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from tallyhouse.catalog import JOBS
from tests.builders import (
    make_hit,
    make_item,
    make_records,
    session,
    write_input_folder,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that takes each input table as ``[columns, *rows]``, or as a list of records for sessions."""

    def run_job(job_name, **tables):
        tables = {
            table: rows if table == "sessions" else make_records(table, *rows)
            for table, rows in tables.items()
        }
        return JOBS[job_name](spark, write_input_folder(tmp_path, **tables))

    return run_job


def january_date(day):
    return date(2021, 1, 1) + timedelta(day - 1)


def test_rfm_scores_count_strictly_lower_ranked_customers(run):
    orders = [
        "customerid status orderdate subtotal",
        *[
            (1, 5, "2014-01-10 01:00:00", 10),
            (1, 5, "2014-01-01", 20),
            (2, 5, "2014-01-09 23:00:00", 30),
        ],
        *[
            (3, 5, "2014-01-09", None),
            (4, 5, "2014-01-02", -1),
            (4, 6, "2014-03-01", 99),
            (None, 5, "2014-04-01", 9),
        ],
    ]
    expected = [
        (1, 0, 2, 30.0, 4, 4, 3),
        (2, 1, 1, 30.0, 2, 1, 3),
        (3, 1, 1, 0.0, 2, 1, 2),
        (4, 8, 1, -1.0, 1, 1, 1),
    ]
    assert_rows_equal(run("customer_rfm_scores", order_header=orders), expected)


def test_abc_classes_change_exactly_at_80_and_95_percent(run):
    sales = [
        (1, 40),
        (1, 40),
        (1, None),
        (2, 10),
        (4, 5),
        (3, 5),
        (5, 0),
        (6, -7),
        (7, None),
    ]
    lines = [
        "productid linetotal modifieddate",
        *((*line, "2013-06-01") for line in sales),
        (2, 1, "2014-01-01"),
    ]
    expected = [
        (1, 80.0, 1, 0.8, "A"),
        (2, 10.0, 2, 0.9, "B"),
        (3, 5.0, 3, 0.95, "B"),
        (4, 5.0, 4, 1.0, "C"),
    ]
    expected = [*((2013, *row) for row in expected), (2014, 2, 1.0, 1, 1.0, "A")]
    assert_rows_equal(run("product_abc_classes", order_detail=lines), expected)


STOCK_MOVEMENTS = {
    "work_order": [
        "workorderid productid stockedqty modifieddate",
        *[
            (1, 1, 3, "2014-01-01"),
            (1, 1, 3, "2014-01-01"),
            (2, 1, 4, "2014-03-02"),
            (3, 3, None, "2014-05-05"),
        ],
    ],
    "order_detail": [
        "salesorderdetailid productid orderqty modifieddate",
        *[
            (1, 1, 2, "2014-01-11"),
            (2, 1, 3, "2014-01-31"),
            (2, 1, 3, "2014-01-31"),
            (3, 1, -1, "2014-03-09"),
        ],
        (4, 2, 6, "2014-02-01"),
    ],
}


def test_fifo_age_splits_sale_across_work_orders(run):
    # Two units are in stock for 10 days and one for 30; two more are sold 30 days before they are produced.
    assert_rows_equal(
        run("stock_fifo_age", **STOCK_MOVEMENTS),
        [(1, 5, 2, 2, 0, -2.0, 30), (2, 0, 0, 0, 6, None, None)],
    )


def test_stock_balance_includes_inactive_months_and_returns(run):
    expected = [
        (1, 1, 3, 5, -2),
        (1, 2, 0, 0, -2),
        (1, 3, 4, -1, 3),
        (2, 2, 0, 6, -6),
        (3, 5, 0, 0, 0),
    ]
    expected = [
        (product, date(2014, month, 1), *rest) for product, month, *rest in expected
    ]
    assert_rows_equal(run("stock_balance_by_month", **STOCK_MOVEMENTS), expected)


def test_backlog_uses_highest_revision_as_of_each_month_end(run):
    revisions = [
        "purchaseorderid revisionnumber status totaldue modifieddate",
        *[
            (1, 1, 2, 5, "2014-01-21"),
            (1, 2, 1, 7, "2014-01-31 23:59:59"),
            (1, 4, 4, 7, "2014-03-01"),
        ],
        *[
            (1, 3, 1, 9, "2014-04-02"),
            (2, 1, 1, None, "2014-02-27"),
            (2, 1, 1, None, "2014-02-27"),
        ],
        (2, 2, 3, 1, "2014-04-30"),
    ]
    expected = [
        (1, 31, 1, 7.0, 10),
        (2, 28, 2, 7.0, 38),
        (3, 31, 1, 0.0, 32),
        (4, 30, 0, 0.0, None),
    ]
    expected = [(date(2014, month, day), *rest) for month, day, *rest in expected]
    assert_rows_equal(
        run("pending_backlog_by_month", purchase_order=revisions), expected
    )


def test_offer_uptake_handles_open_ended_offers_and_out_of_period_lines(run):
    offers = [
        (1, 0.1, "2014-01-10", "2014-01-20"),
        (2, None, None, "2014-01-10"),
        (3, 0.5, "2015-01-01", None),
    ]
    lines = [(1, 2, 10, "2014-01-20 18:00:00"), (1, 1, 30, "2014-01-21")]
    lines += [(2, 1, 5, "2014-01-10"), (None, 1, 5, "2014-01-01")]
    uptake_df = run(
        "offer_uptake",
        special_offer=["specialofferid discountpct startdate enddate", *offers],
        order_detail=["specialofferid orderqty unitprice modifieddate", *lines],
    )
    assert_rows_equal(
        uptake_df,
        [(1, 2, 1, 1, 0.5, 5.0), (2, 2, 1, 0, 0.5, None), (3, 0, 0, 0, None, None)],
    )


def test_ordered_funnel_requires_stages_in_hit_order(run):
    view = make_hit("2", make_item("A"))
    add_to_cart = make_hit("3", make_item("A"))
    purchase = make_hit("6", make_item("A", 1))
    unpaid_purchase = make_hit("6", make_item("A"))
    journeys = [
        [view, make_hit("0"), add_to_cart, purchase],
        [add_to_cart, view, purchase],
        [view, purchase, add_to_cart, unpaid_purchase],
        [make_hit("3", make_item("B"))],
    ]
    sessions = [
        session(str(visitor_id), "20170101", *hits)
        for visitor_id, hits in enumerate(journeys)
    ]
    assert_rows_equal(
        run("ordered_funnel_by_product", sessions=[*sessions, sessions[0]]),
        [("A", 3, 2, 1)],
    )


def test_landing_pages_ignore_events_and_query_strings(run):
    event = make_hit("0", time=2_000, page="/event") | {"type": "EVENT"}
    hits = [
        make_hit("0", page="/?x=1"),
        event,
        make_hit("0", time=3_000, page="/A"),
        make_hit("0", time=10_000),
    ]
    browsing_session = session("a", "20170101", *hits)
    sessions = [
        browsing_session,
        browsing_session,
        session("b", "20170101", event, make_hit("0"), bounces=1),
    ]
    assert_rows_equal(
        run("landing_page_stats", sessions=sessions),
        [("/", 3, 2, 2, 50.0, 3.0), ("/A", 1, 0, 0, None, 7.0)],
    )


def test_month_with_only_purchasers_or_non_purchasers_is_retained(run):
    purchaser = session(
        "a", "20170101", make_hit("6", make_item("A", 1)), transactions=1
    )
    non_purchaser = session("b", "20170201", make_hit("2", make_item("A")))
    assert_rows_equal(
        run("monthly_purchaser_sides", sessions=[purchaser, non_purchaser]),
        [("201701", 1, None), ("201702", None, 1)],
    )


def test_outbreak_episode_spans_missing_day_but_ends_below_threshold(run):
    new_cases = {1: 100, 5: 100, 13: 100}
    reports = [
        ("Isle", january_date(day), 100_000, new_cases.get(day, 0), january_date(30))
        for day in range(1, 19)
        if day != 3
    ]
    superseded_report = ("Isle", january_date(12), 100_000, 500, january_date(13))
    episodes_df = run(
        "outbreak_episodes",
        cases=[
            "location date population new_cases reportedat",
            *reports,
            superseded_report,
        ],
    )
    # Day 12 is below the threshold, and the six high-incidence days after it are too few to form an episode.
    assert_rows_equal(
        episodes_df,
        [("Isle", january_date(1), january_date(11), 10, 200, 200, january_date(5))],
    )


def test_negative_correction_does_not_revert_vaccination_milestone(run):
    populations = [
        ("Isle", "North", 1, 50),
        ("Isle", "North", 2, 200),
        ("Isle", "North", 3, 0),
        ("World", None, 1, 9),
    ]
    doses = [(1, 0), (2, 1), (4, 1), (6, 48), (7, -45), (8, 94)]
    populations = [
        (*location_fields, january_date(day), population, january_date(9))
        for *location_fields, day, population in populations
    ]
    doses = [
        ("Isle", january_date(day), count, january_date(9)) for day, count in doses
    ]
    milestones_df = run(
        "vaccination_milestones",
        cases=["location continent date population reportedat", *populations],
        vaccinations=["location date new_vaccinations reportedat", *doses],
    )
    expected = [
        (1, january_date(4), 2),
        (10, january_date(6), 4),
        (25, january_date(6), 4),
        (50, None, None),
    ]
    assert_rows_equal(
        milestones_df,
        [
            ("Isle", milestone, 200, day, days_elapsed)
            for milestone, day, days_elapsed in expected
        ],
    )


def test_fatality_rate_joins_cases_to_deaths_with_two_week_lag(run):
    daily_counts = [
        (1, 10, 9),
        (2, 30, 9),
        (3, 0, 9),
        (4, 50, 9),
        (5, 70, 9),
        (15, 1, 1),
        (16, 1, 1),
        (17, 1, 3),
        (18, 1, 5),
    ]
    cases = [
        ("Isle", "North", 100, january_date(day), *counts, january_date(30))
        for day, *counts in daily_counts
    ]
    doses = [
        ("Isle", january_date(day), count, january_date(30))
        for day, count in [(2, 9), (3, 1), (4, 500)]
    ]
    fatality_df = run(
        "fatality_by_vaccination_level",
        cases=[
            "location continent population date new_cases new_deaths reportedat",
            *cases,
        ],
        vaccinations=["location date new_vaccinations reportedat", *doses],
    )
    assert_rows_equal(
        fatality_df,
        [
            ("North", 0, 2, 40, 2, 5.0),
            ("North", 10, 1, 0, 3, None),
            ("North", 100, 1, 50, 5, 10.0),
        ],
    )


def test_sales_audit_allows_one_cent_tolerance_and_deduplicates_lines(run):
    lines = [
        *[(1, 1, 1, 1, 2, 10, 18.01)] * 2,
        (2, 2, 1, 1, 2, 10, 18.0101),
        (3, 9, 9, None, 0, 1, 5),
    ]
    violations_df = run(
        "sales_integrity_audit",
        order_detail=[
            "salesorderdetailid salesorderid productid specialofferid orderqty unitprice linetotal",
            *lines,
        ],
        order_header=["salesorderid subtotal", (1, 18.02), (2, 18), (3, 1)],
        product=[
            "productid productsubcategoryid",
            (1, " 02.0 "),
            (2, "2.5"),
            (3, None),
        ],
        subcategory=["productsubcategoryid", (2,)],
        special_offer=["specialofferid discountpct", (1, 0.1)],
    )
    line_violations = [("repeated_line", 1), ("bad_linetotal", 2)]
    line_violations += [
        (rule, 3) for rule in ("no_header", "no_product", "no_offer", "bad_quantity")
    ]
    product_violations = [("no_subcategory", 2), ("no_subcategory", 3)]
    assert_rows_equal(
        violations_df,
        [*line_violations, ("bad_subtotal", 2), ("no_lines", 3), *product_violations],
    )


def test_session_audit_treats_null_counters_as_zero(run):
    valid_session = session(
        "clean",
        "20170101",
        make_hit("6", make_item("A", 0)),
        pageviews=1,
        bounces=1,
        transactions=1,
    )
    invalid_sessions = [
        *[valid_session | {"fullvisitorid": "repeated"}] * 2,
        session("no_hits", "20170101") | {"hits": None},
        session("pageviews", "20170101", make_hit("0")),
        session(
            "bounce", "20170101", make_hit("0"), make_hit("0"), pageviews=2, bounces=1
        ),
        session(
            "revenue_without_transaction",
            "20170101",
            make_hit("6", make_item("A", 0)),
            pageviews=1,
        ),
        session(
            "transaction_without_revenue",
            "20170101",
            make_hit("6", make_item("A")),
            pageviews=1,
            transactions=1,
        ),
    ]
    expected = {
        (row["fullvisitorid"], 0, row["fullvisitorid"], "20170101")
        for row in invalid_sessions
    }
    assert_rows_equal(
        run("session_totals_audit", sessions=[valid_session, *invalid_sessions]),
        expected,
    )


def test_case_audit_compares_only_latest_reports_of_consecutive_days(run):
    reports = [
        (1, 10, 10, 2),
        (1, 10, 10, 2),
        (2, 99, 1, 3),
        (2, 8, -2, 4),
        (3, 9, 5, 4),
        (6, 1, 1, 7),
    ]
    audit_df = run(
        "case_series_audit",
        cases=[
            "location date total_cases new_cases reportedat",
            *(
                (
                    "Isle",
                    january_date(day),
                    total_cases,
                    new_cases,
                    january_date(published_day),
                )
                for day, total_cases, new_cases, published_day in reports
            ),
        ],
        vaccinations=[
            "location date",
            ("Isle", january_date(1)),
            ("ISLE", january_date(2)),
            ("Isle", january_date(4)),
        ],
    )
    assert_rows_equal(audit_df, [("Isle", 4, 2, 1, 1, 1, 3)])


def test_revision_affects_as_of_totals_only_from_publication_date(run):
    reports = [
        ("Isle", 1, "North", 5, 1, 1),
        ("Isle", 1, "South", 7, None, 4),
        ("Cape", 2, "North", 10, 2, 3),
    ]
    reports = [
        (location, january_date(day), *rest, january_date(published_day))
        for location, day, *rest, published_day in reports * 2
    ]
    columns = "location date continent new_cases new_deaths reportedat"
    history_df = run("published_totals_history", cases=[columns, *reports])
    north = [(1, 0, 0, 0, 0), (3, 15, 3, 10, 2), (4, 10, 2, 10, 2)]
    south = [(1, 0, 0, 0, 0), (3, 0, 0, 7, 0), (4, 7, 0, 7, 0)]
    expected = {"North": north, "South": south}
    assert_rows_equal(
        history_df,
        [
            (continent, january_date(day), *totals)
            for continent, rows in expected.items()
            for day, *totals in rows
        ],
    )


def test_growth_bridge_applies_one_driver_at_a_time(run):
    lines = [
        (1, 2, 10, 18, "2012-01-01"),
        (1, 4, 15, 30, "2013-01-01"),
        (2, 1, 7, 7, "2012-01-01"),
    ]
    lines += [
        (3, 1, 5, 5, "2013-01-01"),
        (9, 1, 2, 2, "2012-01-01"),
        (1, 0, 15, 0, "2014-01-01"),
    ]
    bridge_df = run(
        "sales_growth_bridge",
        order_detail=["productid orderqty unitprice linetotal modifieddate", *lines],
        product=["productid productsubcategoryid", (1, "1"), (2, "01"), (3, "1.0")],
        subcategory=["productsubcategoryid", (1,)],
    )
    assert_rows_equal(
        bridge_df,
        [(1, 2013, 25.0, 18.0, 36.0, 54.0, 30.0, 35.0), (None, 2013, 2.0, *[0.0] * 5)],
    )


def test_lead_time_is_measured_from_first_pending_to_next_completion(run):
    status_histories = {
        1: [(1, 1), (4, 3), (4, 9)],
        2: [(4, 1), (1, 2), (4, 12)],
        3: [(4, 5)],
        4: [(1, 1), (4, 2), (3, 3)],
    }
    revisions = [
        (
            order_id,
            revision_number,
            7 if revision_number == len(history) else 8,
            status,
            january_date(day),
        )
        for order_id, history in status_histories.items()
        for revision_number, (status, day) in enumerate(history, 1)
    ]
    revisions = [
        "purchaseorderid revisionnumber vendorid status modifieddate",
        *revisions,
        (5, 1, None, 1, january_date(1)),
    ]
    expected = [(7, 4, 3, 1, 2, 2, 10), (None, 1, 0, 0, 0, None, None)]
    assert_rows_equal(run("vendor_lead_times", purchase_order=revisions), expected)


def test_holdout_uplift_controls_for_demand_spikes(run):
    # At baseline, treatment outlets sell twice as much as the holdout. Both offers run on high-demand days,
    # and only the first generates incremental units.
    units_by_day = {1: (200, 100), 2: (900, 300), 3: (600, 300)}
    sales = [
        (day, is_holdout)
        for day, counts in units_by_day.items()
        for is_holdout in (0, 1)
        for _ in range(counts[is_holdout])
    ]
    lines = [
        (line_id, is_holdout, 1, None if is_holdout else day, 1, 10, january_date(day))
        for line_id, (day, is_holdout) in enumerate(sales)
    ]
    offers = [
        (day, "Seasonal Discount", 0.1, january_date(day), january_date(day))
        for day in (2, 3)
    ]
    columns = (
        "outletlineid holdout productid specialofferid orderqty unitprice modifieddate"
    )
    uplift_df = run(
        "outlet_holdout_uplift",
        outlet_order_detail=[columns, *lines, *lines[:50]],
        product=["productid productsubcategoryid", (1, "1")],
        subcategory=["productsubcategoryid name", (1, "Frames")],
        special_offer=["specialofferid type discountpct startdate enddate", *offers],
    )
    standard_errors = [
        (treatment_units + 2**2 * 300 + 300**2 * (200 + 2**2 * 100) / 100**2) ** 0.5
        for treatment_units in (900, 600)
    ]
    expected = [
        (2, 1, 900, 300.0, standard_errors[0], 900.0, 3.0),
        (3, 1, 600, 0.0, standard_errors[1], 600.0, None),
    ]
    assert_rows_equal(
        uplift_df.drop(
            "productsubcategoryid", "name", "extra_units_low", "extra_units_high"
        ),
        expected,
    )
