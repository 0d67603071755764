"""Test column expressions against Python's date handling and arithmetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import bitsets, dates, numbers
from tallyhouse.sales.lines import parse_subcategory_id
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_rows


def test_date_labels_match_strftime_over_thirty_years(spark):
    days = [date(1999, 12, 1) + timedelta(offset) for offset in range(11_000)]
    date_col = dates.parse_compact_date("text")
    labels_df = make_df(spark, "text", [(f"{d:%Y%m%d}",) for d in days]).select(
        date_col,
        dates.year_week_label(date_col),
        dates.year_month_label(date_col),
        dates.month_label(date_col),
        dates.week_start(date_col),
    )
    expected = [
        (d, f"{d:%Y%W}", f"{d:%Y%m}", f"{d:%b %Y}", d - timedelta(d.weekday()))
        for d in days
    ]
    assert_rows_equal(labels_df, expected, ordered=True)


def test_bitmaps_count_distinct_ids_at_bucket_and_int64_boundaries(spark):
    ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    ids_df = make_df(spark, "id", zip(ids * 2))
    bitmaps_df = ids_df.groupBy(bitsets.bitmap_bucket("id")).agg(
        bitsets.bitmap_agg("id").alias("bits")
    )
    assert collect_rows(bitmaps_df.agg(bitsets.bitmap_cardinality("bits"))) == [
        (len(ids),)
    ]


def test_rounds_binary_value_half_away_from_zero(spark):
    values_df = make_df(spark, "value", [(1.005,), (0.125,), (-0.125,), (None,)])
    assert collect_rows(
        values_df.select(numbers.round_half_away(F.col("value"), 2))
    ) == [(1.0,), (0.13,), (-0.13,), (None,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_null_and_zero_operands(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    a, b = F.col("a"), F.col("b")
    result_df = make_df(spark, "a b", [(1, 4), (9, 0), (None, 2), (None, None)]).select(
        numbers.safe_divide(a, b),
        numbers.percentage(a, b),
        numbers.add_known(a, b),
        numbers.clamp(a, 2, 5),
    )
    assert collect_rows(result_df) == [
        (0.25, 25.0, 5, 2),
        (None, None, 9, 5),
        (None, None, 2, None),
        (None,) * 4,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_subcategory_ids_are_parsed_as_decimals(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = [(text, 7) for text in ("7", "7.0", "07", " 7 ", "+7")]
    invalid_cases = [
        (text, None) for text in ("7.5", "7.0000000001", "n/a", "", "9" * 40, None)
    ]
    ids_df = make_df(spark, "text expected", valid_cases + invalid_cases)
    assert_rows_equal(
        ids_df.select("text", parse_subcategory_id("text")), valid_cases + invalid_cases
    )
