"""Vaccination coverage, from the latest report for each location and day. Location names must match exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.epidemic.series import (
    DAY_KEY,
    location_date_window,
    get_latest_daily_reports,
    exclude_rollups,
)
from tallyhouse.functions.dates import calendar_days_between
from tallyhouse.functions.numbers import percentage


def join_lagged_outcomes(
    cases: DataFrame, vaccinations: DataFrame, lag_days: int
) -> DataFrame:
    """Return each location's daily cases with cumulative ``doses`` and the ``later_deaths`` ``lag_days`` days later.

    Roll-ups and days without a case count, a lagged death count or a positive population are dropped, but their doses
    still count towards the running total.
    """
    daily_df = get_latest_daily_reports(cases).join(
        get_latest_daily_reports(vaccinations).drop("reportedat"), DAY_KEY, "full"
    )
    daily_df = daily_df.withColumns(
        {
            "doses": F.zeroifnull(
                F.sum("new_vaccinations").over(location_date_window())
            ),
            "later_deaths": F.max("new_deaths").over(
                location_date_window().rangeBetween(lag_days, lag_days)
            ),
        }
    )
    return (
        exclude_rollups(daily_df)
        .dropna(subset=["new_cases", "later_deaths"])
        .filter(F.col("population") > 0)
    )


def vaccination_milestones(
    cases: DataFrame,
    vaccinations: DataFrame,
    milestones: Sequence[int] = (1, 10, 25, 50),
) -> DataFrame:
    """Find when each location first reached each milestone (doses per 100 people), and the days since its first dose.

    Uses the latest reported population. Later corrections do not undo a milestone. Milestones that were never reached
    have a null ``reached_date`` and ``days_taken``.
    """
    populations = (
        exclude_rollups(get_latest_daily_reports(cases))
        .filter(F.col("population") > 0)
        .groupBy("location")
        .agg(F.max_by("population", "date").alias("population"))
    )
    cumulative_doses = get_latest_daily_reports(vaccinations).withColumn(
        "doses", F.sum("new_vaccinations").over(location_date_window())
    )

    def first_date_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("date")))

    def build_milestone_struct(milestone: int) -> Column:
        reached_date = first_date_where(
            F.col("doses") * 100 >= F.col("population") * milestone
        )
        return F.struct(
            F.lit(milestone).cast("long").alias("milestone"),
            reached_date.alias("reached_date"),
        )

    return (
        populations.join(cumulative_doses, "location", "left")
        .groupBy("location", "population")
        .agg(
            F.array(*map(build_milestone_struct, milestones)).alias("all"),
            first_date_where(F.col("new_vaccinations") > 0).alias("began"),
        )
        .select("*", F.inline("all"))
        .withColumn("days_taken", calendar_days_between("reached_date", "began"))
        .select("location", "milestone", "population", "reached_date", "days_taken")
    )


def fatality_by_vaccination_level(
    cases: DataFrame, vaccinations: DataFrame, lag_days: int = 14
) -> DataFrame:
    """Compute the lagged case fatality rate per continent and ``band`` of doses per 100 people (0, 10, ..., 100)."""
    band = F.expr("10 * least(greatest(doses * 10 DIV population, 0), 10)")
    return (
        join_lagged_outcomes(cases, vaccinations, lag_days)
        .groupBy("continent", band.alias("band"))
        .agg(
            F.count("*").alias("day_cnt"),
            F.sum("new_cases").alias("case_cnt"),
            F.sum("later_deaths").alias("death_cnt"),
        )
        .withColumn("death_perc", percentage("death_cnt", "case_cnt"))
    )
