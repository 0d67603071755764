"""Tests for web analytics reports, using a few sessions with hand-computed expected results."""

import pytest

from tallyhouse.web import attribution, conversion, reports
from tests.builders import make_hit, make_item, session, make_table_df
from tests.comparison import assert_rows_equal

MICROS_PER_UNIT = 1_000_000
SECONDS_PER_DAY = 86_400


@pytest.fixture
def sessions(spark):
    purchase_hit = make_hit(
        "6",
        make_item("A", 10 * MICROS_PER_UNIT, 1),
        make_item("B", 30 * MICROS_PER_UNIT, 2),
    )
    funnel_hits = [
        make_hit("2", make_item("A"), make_item("B"), make_item("C")),
        make_hit("3", make_item("A")),
        make_hit("6", make_item("A", MICROS_PER_UNIT), make_item("B")),
    ]
    rows = [
        session("a", "20170101", *funnel_hits, pageviews=3, transactions=1),
        session(
            "b",
            "20170201",
            make_hit("2", make_item("A"), make_item(None)),
            make_hit("3", make_item(None)),
            pageviews=1,
            bounces=1,
        ),
        session("b", "20170331", make_hit("3", make_item("A")), pageviews=2),
        session("a", "20170604", purchase_hit, pageviews=4, transactions=1),
        session(
            "b",
            "20170605",
            make_hit("6", make_item("B", 15 * MICROS_PER_UNIT, 1)),
            pageviews=2,
            transactions=1,
        ),
        session("a", "20170701", purchase_hit, pageviews=5, transactions=1),
        session(
            "a",
            "20170702",
            make_hit("6", make_item("C", 5 * MICROS_PER_UNIT, 3)),
            source="mail",
            pageviews=2,
            transactions=1,
        ),
        session(
            "b",
            "20170703",
            make_hit("2", make_item("A"), make_item("B")),
            pageviews=1,
            bounces=1,
        ),
        session("c", "20170704", make_hit("0"), pageviews=1, bounces=1),
    ]
    return make_table_df(spark, "sessions", rows)


def test_traffic_range_is_inclusive_and_unset_counters_stay_null(sessions):
    expected = [("201701", 1, 3, 1), ("201702", 1, 1, None), ("201703", 1, 2, None)]
    assert_rows_equal(reports.monthly_traffic(sessions), expected, ordered=True)


def test_bounce_rate_is_null_without_bounces(sessions):
    expected = [("search", 3, 2, 200 / 3), ("mail", 1, None, None)]
    assert_rows_equal(reports.bounce_rate_by_source(sessions), expected, ordered=True)


def test_revenue_weeks_start_on_monday(sessions):
    expected = [
        ("Month", "201706", 55.0),
        ("Week", "201722", 40.0),
        ("Week", "201723", 15.0),
    ]
    assert_rows_equal(
        reports.revenue_by_source_period(sessions).drop("source"), expected
    )


def test_revenue_micros_sum_avoids_bigint_overflow(spark):
    rows = [session("a", "20170601", make_hit("6", make_item("A", 8 * 10**18)))] * 2
    assert (
        reports.revenue_by_source_period(make_table_df(spark, "sessions", rows))
        .first()
        .revenue
        == 1.6e13
    )


def test_session_counters_count_once_per_product_row(sessions):
    pageviews_df = reports.pageviews_by_purchaser_type(sessions)
    assert_rows_equal(
        pageviews_df, [("201706", 5.0, None), ("201707", 12.0, 2.0)], ordered=True
    )
    assert_rows_equal(reports.transactions_per_purchaser(sessions), [("201707", 3.0)])
    assert_rows_equal(reports.revenue_per_visit(sessions), [("201707", 15.0)])


def test_month_is_null_without_purchasers(sessions):
    pageviews_df = reports.pageviews_by_purchaser_type(sessions, "20170201", "20170331")
    assert_rows_equal(pageviews_df, [(None, None, 3.0), (None, None, 2.0)])


def test_also_purchased_joins_on_visitor_not_basket(sessions):
    assert_rows_equal(
        reports.also_purchased(sessions, "A"), [("C", 3), ("B", 2)], ordered=True
    )


def test_funnel_distinguishes_missing_stage_from_stage_with_null_skus(sessions):
    expected = [("201701", 3, 1, 1, 33.33, 33.33), ("201702", 1, 0, None, 0.0, None)]
    assert_rows_equal(reports.product_funnel(sessions), expected, ordered=True)


def test_cart_is_abandoned_unless_purchased_within_next_seven_days(spark):
    delays = {
        "before": -1,
        "soon": 1,
        "just in time": 7 * SECONDS_PER_DAY,
        "too late": 7 * SECONDS_PER_DAY + 1,
    }
    carts = [
        session(
            visitor_id,
            "20170101",
            make_hit("3", make_item("A", price=2 * MICROS_PER_UNIT)),
            start=1000,
        )
        for visitor_id in delays
    ]
    purchases = [
        session(
            visitor_id, "20170101", make_hit("6", make_item("A", 0)), start=1000 + delay
        )
        for visitor_id, delay in delays.items()
    ]
    abandoned_df = conversion.abandoned_carts(
        make_table_df(spark, "sessions", carts * 2 + purchases)
    )
    assert_rows_equal(
        abandoned_df, [("before", 1000, "A", 1, 2.0), ("too late", 1000, "A", 1, 2.0)]
    )


def test_attribution_lookback_window_is_exactly_thirty_days(spark):
    rows = [
        session("a", "20170101", start=99, source="too early"),
        session("a", "20170101", start=100, source="advert"),
        session("a", "20170102", start=SECONDS_PER_DAY, source=None),
        session(
            "a",
            "20170131",
            make_hit("6", make_item("A", 9 * MICROS_PER_UNIT)),
            start=100 + 30 * SECONDS_PER_DAY,
            source="(direct)",
        ),
        session(
            "b",
            "20170131",
            make_hit("6", make_item("A", 2 * MICROS_PER_UNIT)),
            source="(direct)",
        ),
    ]
    expected = [
        ("advert", 9.0, 0.0, 3.0),
        (None, 0.0, 9.0, 3.0),
        ("(direct)", 2.0, 2.0, 5.0),
    ]
    assert_rows_equal(
        attribution.revenue_attribution(make_table_df(spark, "sessions", rows)),
        expected,
    )
