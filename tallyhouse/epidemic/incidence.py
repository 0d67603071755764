"""Incidence and growth metrics, computed from the latest report for each location and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.epidemic.series import (
    DAY_KEY,
    location_date_window,
    get_latest_daily_reports,
    exclude_rollups,
)
from tallyhouse.functions.dates import month_start, week_start
from tallyhouse.functions.numbers import as_double, safe_divide
from tallyhouse.operators.ordering import top_k_with_ties

INCIDENCE_POPULATION_BASE = 100_000


def _incidence(cases: str) -> Column:
    return F.when(
        F.col("population") > 0,
        safe_divide(as_double(cases) * INCIDENCE_POPULATION_BASE, "population"),
    )


def rolling_incidence(cases: DataFrame) -> DataFrame:
    """Compute cases over the trailing seven calendar days, incidence per 100,000 people and week-over-week growth."""
    week_window = location_date_window().rangeBetween(-6, 0)
    previous_week_window = location_date_window().rangeBetween(-13, -7)
    rolling_sums = get_latest_daily_reports(cases).select(
        *DAY_KEY,
        "population",
        F.sum("new_cases").over(week_window).alias("cases_7d"),
        F.count("new_cases").over(week_window).alias("days_reported"),
        F.sum("new_cases").over(previous_week_window).alias("cases_prev_7d"),
    )
    growth = F.when(
        F.col("cases_prev_7d") > 0, safe_divide("cases_7d", "cases_prev_7d") - 1
    )
    return rolling_sums.withColumns(
        {"incidence": _incidence("cases_7d"), "growth": growth}
    ).drop("population")


def weekly_hotspots(cases: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` locations by incidence for each week and continent, including ties."""
    weekly_incidence = (
        exclude_rollups(get_latest_daily_reports(cases))
        .filter(F.col("new_cases").isNotNull() & (F.col("population") > 0))
        .groupBy(week_start("date").alias("week_start"), "continent", "location")
        .agg(
            F.sum("new_cases").alias("week_cases"),
            F.max("population").alias("population"),
        )
        .filter(F.col("week_cases") > 0)
        .withColumn("incidence", _incidence("week_cases"))
        .drop("population")
    )
    return top_k_with_ties(
        weekly_incidence, F.desc("incidence"), k, by=["week_start", "continent"]
    )


def outbreak_episodes(
    cases: DataFrame, min_incidence: int = 100, min_days: int = 7
) -> DataFrame:
    """Find runs of at least ``min_days`` reported days with a seven-day incidence of ``min_incidence`` or more.

    A reported day below the threshold ends a run; a missing day does not. The peak is the earliest day with the
    highest seven-day case count.
    """
    cases_7d = F.col("cases_7d")
    population = F.col("population").cast("decimal(19,0)")
    meets_threshold = (
        cases_7d.cast("decimal(19,0)") * INCIDENCE_POPULATION_BASE
        >= population * min_incidence
    )
    is_outbreak_day = F.coalesce((population > 0) & meets_threshold, F.lit(False))
    return (
        get_latest_daily_reports(cases)
        .fillna(0, ["new_cases"])
        .withColumn(
            "cases_7d",
            F.sum("new_cases").over(location_date_window().rangeBetween(-6, 0)),
        )
        .withColumn(
            "calm_days_before",
            F.count_if(~is_outbreak_day).over(location_date_window()),
        )
        .filter(is_outbreak_day)
        .groupBy("location", "calm_days_before")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("day_cnt"),
            F.sum("new_cases").alias("episode_cases"),
            F.max(cases_7d).alias("peak_cases_7d"),
            F.min_by("date", F.struct(-cases_7d, "date")).alias("peak_date"),
        )
        .filter(F.col("day_cnt") >= min_days)
        .drop("calm_days_before")
    )


def case_growth_fit(cases: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a log-linear least-squares trend per location and month, using only days with positive case counts.

    ``start_level`` is the fitted case count on the first of the month, and ``daily_factor`` is the daily growth factor.
    """
    log_cases = F.log("new_cases")
    day_offset = F.dayofmonth("date") - 1
    return (
        get_latest_daily_reports(cases)
        .filter(F.col("new_cases") > 0)
        .groupBy("location", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("day_cnt"),
            F.exp(F.regr_intercept(log_cases, day_offset)).alias("start_level"),
            F.exp(F.regr_slope(log_cases, day_offset)).alias("daily_factor"),
        )
        .filter(F.col("day_cnt") >= min_days)
    )
