"""Daily time series, deduplicated to the latest report for each location and day.

With one row per location and day, the size of each location's window partition is bounded by the number of dates.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.versions import get_latest_records

DAY_KEY = ["location", "date"]


def exclude_rollups(cases: DataFrame) -> DataFrame:
    """Filter out roll-up rows such as ``World``, which have a null continent."""
    return cases.filter(F.col("continent").isNotNull())


def get_latest_daily_reports(reports: DataFrame) -> DataFrame:
    """Return the latest case or vaccination report for each location and day."""
    return get_latest_records(reports, DAY_KEY, "reportedat")


def location_date_window() -> WindowSpec:
    """Return a per-location window ordered by date. ``rangeBetween`` counts calendar days, so it respects gaps."""
    return Window.partitionBy("location").orderBy(F.unix_date("date"))


def case_series_filled(cases: DataFrame) -> DataFrame:
    """Fill date gaps in each location's time series, forward-filling totals over missing days and nulls."""
    reported_days = get_latest_daily_reports(cases).select(
        *DAY_KEY,
        F.last("total_cases", ignorenulls=True)
        .over(location_date_window())
        .alias("total_cases"),
        F.last("total_deaths", ignorenulls=True)
        .over(location_date_window())
        .alias("total_deaths"),
        F.zeroifnull(
            F.datediff(F.lead("date").over(location_date_window()), "date") - 1
        ).alias("missing_after"),
    )
    total_cases = F.col("total_cases")
    is_reported = F.col("later") == 0
    return (
        reported_days.withColumn(
            "last_reported", F.lag(total_cases).over(location_date_window())
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), "missing_after")))
        .select(
            "location",
            F.date_add("date", "later").alias("date"),
            is_reported.alias("reported"),
            "total_cases",
            "total_deaths",
            (
                total_cases
                - F.when(is_reported, F.col("last_reported")).otherwise(total_cases)
            ).alias("case_change"),
        )
    )
