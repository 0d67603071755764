"""Test the standard sales reports on small fixtures with hand-computed expected results."""

import pytest

from tallyhouse.sales import reports
from tests.builders import make_records, make_table_df
from tests.comparison import assert_rows_equal


@pytest.fixture
def flat(spark):
    return lambda name, columns, *rows: make_table_df(
        spark, name, make_records(name, columns, *rows)
    )


@pytest.fixture
def product(flat):
    rows = [
        (1, "Alpha", "1"),
        (2, "Beta", "2.0"),
        (3, "Gamma", None),
        (4, "Delta", "1.5"),
        (5, "Alpha", "n/a"),
    ]
    return flat("product", "productid name productsubcategoryid", *rows)


@pytest.fixture
def subcategory(flat):
    return flat(
        "subcategory", "productsubcategoryid name", (1, "Frames"), (2, "Wheels")
    )


@pytest.fixture
def orders(flat):
    return flat(
        "order_header",
        "salesorderid customerid territoryid status modifieddate",
        (10, 100, 1, 5, "2011-05-10"),
        (11, 101, 2, 5, "2011-07-10"),
        (12, 100, 1, 5, "2014-01-05"),
        (13, 100, 2, 5, "2014-03-05"),
        (14, 100, 1, 5, "2014-11-05"),
        (15, 101, 3, 5, "2014-03-20"),
        (16, 102, 3, 6, "2014-01-09"),
        (17, None, 3, 5, "2014-02-01"),
        (18, None, 3, 5, "2014-04-01"),
    )


@pytest.fixture
def lines(flat):
    return flat(
        "order_detail",
        "salesorderid productid specialofferid orderqty unitprice linetotal modifieddate",
        (10, 1, 1, 4, 10, 40, "2011-05-10"),
        (10, 1, 2, 6, 10, 54, "2011-05-10"),
        (11, 2, 1, 10, 20, 200, "2011-07-10"),
        (12, 1, 2, 20, 10, 180, "2014-01-05"),
        (13, 2, 3, 5, 20, 50, "2014-03-05"),
        (15, 3, 1, 2, 5, 10, "2014-03-20"),
        (99, 4, 1, 1, 5, 5, "2014-03-21"),
    )


@pytest.fixture
def runs(flat):
    rows = [
        (1, 30, "2011-05-01"),
        (1, 40, "2011-08-01"),
        (5, 5, "2011-08-09"),
        (2, 9, "2012-07-01"),
    ]
    return flat(
        "work_order",
        "productid stockedqty modifieddate",
        *rows,
        (3, 0, "2011-06-01"),
        (3, 8, "2011-07-01")
    )


def test_monthly_sales_keep_unmatched_lines_and_sort_labels_lexicographically(
    lines, product, subcategory
):
    expected = [
        ("May 2011", "Frames", 10, 94.0, 1),
        ("Mar 2014", None, 3, 15.0, 2),
        ("Mar 2014", "Wheels", 5, 50.0, 1),
        ("Jul 2011", "Wheels", 10, 200.0, 1),
        ("Jan 2014", "Frames", 20, 180.0, 1),
    ]
    assert_rows_equal(
        reports.sales_by_subcategory_month(lines, product, subcategory),
        expected,
        ordered=True,
    )


def test_growth_skips_years_without_sales(lines, product, subcategory):
    expected = [("Frames", 20, 10, 1.0), ("Wheels", 5, 10, -0.5)]
    assert_rows_equal(
        reports.top_yoy_growth(lines, product, subcategory, k=2), expected, ordered=True
    )


def test_null_growth_ties_for_last_rank(lines, product, subcategory):
    growth = reports.top_yoy_growth(lines, product, subcategory).select("qty_diff")
    assert_rows_equal(
        growth, [(1.0,), (-0.5,), (None,), (None,), (None,)], ordered=True
    )


def test_top_territories_keep_ties_and_exclude_fourth_rank(lines, orders):
    expected = [
        ("2014", 1, 20, 1),
        ("2014", 2, 5, 2),
        ("2014", 3, 2, 3),
        ("2011", 1, 10, 1),
        ("2011", 2, 10, 1),
    ]
    assert_rows_equal(
        reports.top_territories_by_year(lines, orders), expected, ordered=True
    )


def test_offer_type_match_is_case_sensitive(flat, lines, product, subcategory):
    rows = [
        (1, "No Discount", 0),
        (2, "Late Seasonal Discount", 0.1),
        (3, "seasonal discount", 0.5),
    ]
    offers = flat("special_offer", "specialofferid type discountpct", *rows)
    costs = reports.discount_cost(lines, product, subcategory, offers)
    assert_rows_equal(costs, [("2011", "Frames", 6.0), ("2014", "Frames", 20.0)])


def test_discount_keeps_all_eight_decimal_places(flat, product, subcategory):
    columns = "productid specialofferid orderqty unitprice modifieddate"
    line = flat("order_detail", columns, (1, 1, 3, "0.0001", "2011-01-01"))
    offer = flat(
        "special_offer",
        "specialofferid type discountpct",
        (1, "Seasonal Discount", "0.0001"),
    )
    assert (
        reports.discount_cost(line, product, subcategory, offer).first().total_cost
        == 3e-8
    )


def test_cohorts_start_within_the_year_and_null_customers_give_one_row(orders):
    expected = [
        (None, None, 0),
        (1, "M - 0", 1),
        (1, "M - 10", 1),
        (1, "M - 2", 1),
        (3, "M - 0", 1),
    ]
    assert_rows_equal(reports.cohort_retention(orders), expected, ordered=True)


def test_stock_change_groups_by_product_name_and_defaults_to_zero_only_without_previous_month(
    product, runs
):
    expected = [
        ("Alpha", 8, 2011, 45, 30, 50.0),
        ("Alpha", 5, 2011, 30, None, 0.0),
        ("Gamma", 7, 2011, 8, 0, None),
        ("Gamma", 6, 2011, 0, None, 0.0),
    ]
    assert_rows_equal(reports.stock_mom_change(product, runs), expected, ordered=True)


def test_stock_ratio_has_null_keys_without_matching_work_order(lines, product, runs):
    expected = [
        (5, 2011, 1, "Alpha", 10, 30, 3.0),
        (None, None, None, "Beta", 10, None, None),
    ]
    assert_rows_equal(
        reports.stock_to_sales_ratio(lines, product, runs), expected, ordered=True
    )


def test_pending_orders_include_last_microsecond_of_year(flat):
    revisions = flat(
        "purchase_order",
        "purchaseorderid status totaldue modifieddate",
        (1, 1, 100, "2014-01-01"),
        (1, 1, 20, "2014-02-01"),
        (2, 1, 50.5, "2014-12-31 23:59:59.999999"),
        (3, 4, 70, "2014-03-01"),
        (4, 1, 9, "2015-01-01"),
    )
    assert_rows_equal(reports.pending_purchase_orders(revisions), [(2014, 1, 2, 170.5)])
    assert_rows_equal(reports.pending_purchase_orders(revisions, year=2013), [])
