"""Per-capita mortality and the lagged correlation between cases and deaths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.epidemic.series import (
    location_date_window,
    get_latest_daily_reports,
    exclude_rollups,
)
from tallyhouse.functions.dates import calendar_days_between
from tallyhouse.functions.numbers import as_double, safe_divide


def deaths_per_population(cases: DataFrame) -> DataFrame:
    """Compute deaths per million people at the ``location``, ``continent`` and ``all`` levels.

    Uses each location's latest report that has a continent, a death total and a positive population.
    """
    latest_reports = (
        exclude_rollups(cases)
        .filter(F.col("total_deaths").isNotNull() & (F.col("population") > 0))
        .groupBy("location")
        .agg(
            F.max(
                F.struct(
                    "date", "reportedat", "continent", "total_deaths", "population"
                )
            ).alias("report")
        )
        .select("location", "report.*")
    )
    level = F.when(F.grouping("continent") == 1, "all").when(
        F.grouping("location") == 1, "continent"
    )
    return (
        latest_reports.rollup("continent", "location")
        .agg(
            level.otherwise("location").alias("level"),
            F.sum("total_deaths").alias("deaths"),
            F.sum("population").alias("population"),
        )
        .select("level", "continent", "location", "deaths", "population")
        .withColumn(
            "deaths_per_million",
            safe_divide(as_double("deaths") * 1_000_000, "population"),
        )
    )


def case_death_lag(
    cases: DataFrame, max_lag: int = 28, min_pairs: int = 30
) -> DataFrame:
    """Compute the correlation between daily cases and later deaths, per location and lag in calendar days.

    A sliding window collects each day's subsequent deaths, so the pairs are aggregated in the same task without a
    shuffle. The correlation is null if either series is constant.
    """

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    death_record = F.when(
        F.col("new_deaths").isNotNull(),
        F.struct(F.col("date").alias("died_on"), "new_deaths"),
    )
    pearson = safe_divide(
        F.covar_pop("new_cases", "new_deaths"),
        F.stddev_pop("new_cases") * F.stddev_pop("new_deaths"),
    )
    return (
        exclude_rollups(get_latest_daily_reports(cases))
        .withColumn(
            "later",
            F.collect_list(death_record).over(
                location_date_window().rangeBetween(0, max_lag)
            ),
        )
        .filter(F.col("new_cases").isNotNull())
        .select("location", "date", "new_cases", F.inline("later"))
        .groupBy("location", calendar_days_between("died_on", "date").alias("lag_days"))
        .agg(
            F.count("*").alias("pair_cnt"),
            F.when(
                has_variance("new_cases") & has_variance("new_deaths"), pearson
            ).alias("correlation"),
        )
        .filter(F.col("pair_cnt") >= min_pairs)
    )
