"""Test the standard epidemic reports against hand-computed results on a small dataset."""

from datetime import date

import pytest

from tallyhouse.epidemic import reports
from tests.builders import make_records, make_table_df
from tests.comparison import assert_rows_equal

FIRST, SECOND, THIRD = (date(2021, 1, day) for day in (1, 2, 3))


@pytest.fixture
def cases(spark):
    rows = make_records(
        "cases",
        "continent location date population total_cases new_cases total_deaths new_deaths",
        ("North", "Upper States", THIRD, 1000, 40, 10, 4, 3),
        ("North", "Upper States", FIRST, 1000, 10, 10, None, None),
        ("North", "Upper States", SECOND, 1000, 30, 20, 1, 1),
        ("North", "Estates", FIRST, 500, 50, 50, 5, 5),
        ("South", "isle", FIRST, 0, 0, None, None, None),
        (None, "World", THIRD, 1600, 90, 10, 9, 3),
    )
    return make_table_df(spark, "cases", rows)


def test_timeline_keeps_rollups_and_sorts_by_code_point(cases):
    upper_states_rows = [("Upper States", day) for day in (FIRST, SECOND, THIRD)]
    expected = [
        ("Estates", FIRST),
        *upper_states_rows,
        ("World", THIRD),
        ("isle", FIRST),
    ]
    assert_rows_equal(
        reports.case_timeline(cases).select("location", "date"), expected, ordered=True
    )


def test_fatality_rate_is_rounded_before_conversion_to_percentage(cases):
    rates_df = reports.case_fatality_rate(cases).select("date", "death_perc")
    assert_rows_equal(
        rates_df, [(FIRST, None), (SECOND, 3.33), (THIRD, 10.0)], ordered=True
    )


def test_infection_rate_is_null_for_zero_population(cases):
    rates_df = reports.infection_rate(cases).select("death_perc")
    assert_rows_equal(
        rates_df, [(10.0,), (1.0,), (3.0,), (4.0,), (5.625,), (None,)], ordered=True
    )


def test_peak_infection_sorts_nulls_last(cases):
    expected = [
        ("Estates", 50, 10.0),
        ("World", 90, 5.625),
        ("Upper States", 40, 4.0),
        ("isle", 0, None),
    ]
    assert_rows_equal(
        reports.peak_infection_rate(cases).drop("population"), expected, ordered=True
    )


def test_peak_deaths_exclude_rollups_and_do_not_sum_locations(cases):
    expected_by_location = [("Estates", 5), ("Upper States", 4), ("isle", None)]
    assert_rows_equal(
        reports.peak_deaths_by_location(cases), expected_by_location, ordered=True
    )
    assert_rows_equal(
        reports.peak_deaths_by_continent(cases),
        [("North", 5), ("South", None)],
        ordered=True,
    )


def test_global_totals_always_return_one_row(cases):
    assert_rows_equal(reports.global_totals(cases), [(90, 9, 10.0)])
    assert_rows_equal(
        reports.global_totals(cases.filter("location = 'World'")), [(None, None, None)]
    )


def test_vaccination_running_total_sums_joined_rows_and_is_equal_within_a_day(
    spark, cases
):
    matched_rows = [
        ("Upper States", FIRST, None),
        ("Upper States", SECOND, 100),
        ("Upper States", THIRD, None),
    ]
    unmatched_rows = [
        ("Upper States", date(2020, 12, 31), 7),
        ("World", THIRD, 100),
        ("ESTATES", FIRST, 1),
    ]
    vaccinations = make_records(
        "vaccinations", "location date new_vaccinations", *matched_rows, *unmatched_rows
    )
    cases_with_duplicate_df = cases.union(cases.filter(cases["date"] == SECOND))
    progress_df = reports.vaccination_progress(
        cases_with_duplicate_df, make_table_df(spark, "vaccinations", vaccinations)
    )
    expected = [
        (FIRST, None, None),
        (SECOND, 200, 20.0),
        (SECOND, 200, 20.0),
        (THIRD, 200, 20.0),
    ]
    assert_rows_equal(
        progress_df.select("date", "people_vac", "people_vac_perc"), expected
    )
