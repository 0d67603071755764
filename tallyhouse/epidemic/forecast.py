"""One-week-ahead death forecasts per location."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.epidemic.series import get_latest_daily_reports, exclude_rollups
from tallyhouse.functions.dates import week_start
from tallyhouse.functions.numbers import clamp
from tallyhouse.sources.scratch import materialize

_CASE_LAG_WEEKS = 4
_DEATH_LAG_WEEKS = 2

# Comparable to the sample weight of one training week whose previous week had no deaths.
_RIDGE_PENALTY = 1.0


def weekly_death_forecast(
    cases: DataFrame, train_before: str = "2021-04-05"
) -> DataFrame:
    """Forecast deaths for each week from ``train_before`` onward, using only data from earlier weeks.

    Deaths lag cases, so a regression pooled across all locations predicts the week-over-week change in deaths from
    recent changes in cases and deaths. Log ratios make small and large locations comparable. A week is used only if
    both it and the previous week have all seven daily death counts. A ridge penalty shrinks the model towards
    "no change", so with less training data the forecast stays closer to the previous week's deaths.
    """
    cutoff = F.lit(train_before).cast("date")
    weekly_df = materialize(_build_weekly_features(cases))
    previous_deaths = F.greatest("previous_deaths", F.lit(0))
    features = [
        F.lit(1.0),
        *(
            F.col("changes")[index]
            for index in range(_CASE_LAG_WEEKS + _DEATH_LAG_WEEKS)
        ),
    ]
    label = _log_ratio(F.col("actual_deaths"), F.col("previous_deaths"))
    # Upweight large counts, which are less noisy. Downweight outliers, which are usually reporting backlogs.
    weight = F.sqrt(previous_deaths + 1) / (1 + label * label)

    moments = [
        F.zeroifnull(F.sum(weight * x * y))
        for x in features
        for y in (*features, label)
    ]
    moments = np.reshape(
        weekly_df.filter(F.date_add("week_start", 7) <= cutoff).agg(*moments).first(),
        (len(features), -1),
    )
    coefficients = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), moments[:, -1]
    )

    log_change = sum(
        feature * coefficient
        for feature, coefficient in zip(features, coefficients.tolist())
    )
    forecast = F.greatest((previous_deaths + 1) * F.exp(log_change) - 1, F.lit(0.0))
    return (
        weekly_df.filter(F.col("week_start") >= cutoff)
        .withColumn("forecast_deaths", forecast)
        .drop("changes")
    )


def _build_weekly_features(cases: DataFrame) -> DataFrame:
    week_window = Window.partitionBy("location").orderBy(F.unix_date("week_start"))

    def lag_by_weeks(column: str, weeks: int) -> Column:
        return F.max(column).over(week_window.rangeBetween(-7 * weeks, -7 * weeks))

    # asinh is nearly linear for typical changes and dampens the spikes caused by reporting backlogs.
    lag_features = [
        F.zeroifnull(
            F.asinh(
                2 * _log_ratio(lag_by_weeks(column, lag), lag_by_weeks(column, lag + 1))
            )
            / 2
        )
        for column, max_lag in (
            ("cases", _CASE_LAG_WEEKS),
            ("deaths", _DEATH_LAG_WEEKS),
        )
        for lag in range(1, max_lag + 1)
    ]

    def estimate_weekly_total(column: str) -> Column:
        """Scale the daily mean to seven days, ignoring missing days and negative corrections as uninformative."""
        return 7 * F.avg(F.when(F.col(column) >= 0, F.col(column)))

    return (
        exclude_rollups(get_latest_daily_reports(cases))
        .groupBy("location", week_start("date").alias("week_start"))
        .agg(
            F.when(F.count("new_deaths") == 7, F.sum("new_deaths")).alias(
                "actual_deaths"
            ),
            estimate_weekly_total("new_cases").alias("cases"),
            estimate_weekly_total("new_deaths").alias("deaths"),
        )
        .withColumns(
            {
                "previous_deaths": lag_by_weeks("actual_deaths", 1),
                "changes": F.array(*lag_features),
            }
        )
        .dropna(subset=["actual_deaths", "previous_deaths"])
        .drop("cases", "deaths")
    )


def _log_ratio(current: Column, previous: Column) -> Column:
    """Return ``log((current + 1) / (previous + 1))``, with negative inputs clamped to zero."""
    upper_bound = float("inf")
    return F.log1p(clamp(current, 0, upper_bound)) - F.log1p(
        clamp(previous, 0, upper_bound)
    )
