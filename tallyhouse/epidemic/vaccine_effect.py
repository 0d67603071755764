"""Deaths averted by vaccination."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.epidemic.series import exclude_rollups
from tallyhouse.epidemic.vaccination import join_lagged_outcomes
from tallyhouse.functions.dates import week_start
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.sources.scratch import materialize

_Z_SCORE_95 = 1.96
_DOSES_PER_COURSE = 2

# A very weak prior on every coefficient keeps the estimate finite for weeks with no deaths.
_PRIOR_VARIANCE = 100.0


class VaccineEffect(NamedTuple):
    """Fitted vaccine effect: deaths per case are scaled by ``exp(-strength * coverage)``."""

    strength: float
    standard_error: float


def vaccination_effect_on_deaths(
    cases: DataFrame, vaccinations: DataFrame, lag_days: int = 14, max_steps: int = 100
) -> DataFrame:
    """Estimate deaths averted by vaccination per location, holding cases fixed, with a 95% confidence interval.

    The model has a baseline fatality rate per location, a fixed effect per week, and a shared vaccination coefficient.
    Global improvements, such as better treatment, are therefore not attributed to vaccination: the coefficient is
    identified by differences in rollout speed between locations. Prevented infections are not counted.

    Returns one row per location that has a continent. Its estimates are null if it has no day with cases, lagged deaths
    and a population. All estimates are null if the vaccination effect can't be separated from the time trend. Raises
    ``ArithmeticError`` if the fit doesn't converge within ``max_steps``.
    """
    # Coverage increases with doses and saturates as they approach one full course per person.
    courses_per_capita = (
        F.greatest(safe_divide("doses", "population"), F.lit(0.0)) / _DOSES_PER_COURSE
    )
    weekly_df = materialize(
        join_lagged_outcomes(cases, vaccinations, lag_days)
        .groupBy("location", F.unix_date(week_start("date")).alias("week"))
        .agg(
            F.sum("new_cases").alias("cases"),
            F.sum("later_deaths").alias("deaths"),
            F.avg(courses_per_capita / (1 + courses_per_capita**4) ** 0.25).alias(
                "coverage"
            ),
        )
    )
    effect = fit_vaccine_effect(weekly_df, max_steps)

    def sum_averted_deaths(z_score: float) -> Column:
        strength = effect and effect.strength + z_score * effect.standard_error
        return F.sum(F.col("deaths") * F.expm1(F.col("coverage") * F.lit(strength)))

    ci_bounds = sum_averted_deaths(-_Z_SCORE_95), sum_averted_deaths(_Z_SCORE_95)
    estimates_df = weekly_df.groupBy("location").agg(
        F.sum("cases").alias("case_cnt"),
        F.sum("deaths").alias("death_cnt"),
        F.max("coverage").alias("peak_coverage"),
        sum_averted_deaths(0).alias("averted_deaths"),
        F.least(*ci_bounds).alias("averted_low"),
        F.greatest(*ci_bounds).alias("averted_high"),
    )
    return (
        exclude_rollups(cases)
        .select("location")
        .distinct()
        .join(estimates_df, "location", "left")
    )


def fit_vaccine_effect(
    weekly_df: DataFrame, max_steps: int = 100
) -> VaccineEffect | None:
    """Fit a Poisson regression of ``deaths`` per ``cases`` on ``coverage``, with location and week fixed effects.

    The location effects have a closed form, so each Newton step needs one pass over the locations and a linear system
    whose size depends only on the number of weeks. Data corrections can make weekly totals negative: weeks without a
    positive case count are dropped, and negative deaths are clipped to zero. The standard error is clustered by location.
    """
    week_struct = F.struct(
        "week", "cases", F.greatest("deaths", F.lit(0)).alias("deaths"), "coverage"
    )
    series_df = materialize(
        weekly_df.filter(F.col("cases") > 0)
        .groupBy("location")
        .agg(F.collect_list(week_struct).alias("weeks"))
    )
    sorted_weeks = np.array(
        weekly_df.agg(F.array_sort(F.collect_set("week"))).first()[0]
    )
    coefs = np.zeros(len(sorted_weeks) + 1)
    for _ in range(max_steps):
        gradient, information, score_products = _compute_derivatives(
            series_df, sorted_weeks, coefs
        )
        covariance = np.linalg.inv(information + np.eye(len(coefs)) / _PRIOR_VARIANCE)
        step = covariance @ (gradient - coefs / _PRIOR_VARIANCE)
        coefs += step / max(np.abs(step).max(), 1.0)
        if np.abs(step).max() < 1e-3:
            variance = max(
                covariance[-1] @ score_products @ covariance[-1], covariance[-1, -1]
            )
            return (
                VaccineEffect(coefs[-1], math.sqrt(variance))
                if variance < _PRIOR_VARIANCE / 10
                else None
            )
    raise ArithmeticError(
        f"the effect of vaccination did not converge in {max_steps} steps"
    )


def _compute_derivatives(
    series_df: DataFrame, sorted_weeks: np.ndarray, coefs: np.ndarray
) -> list[np.ndarray]:
    """Return the log-likelihood gradient, the information matrix, and the summed outer products of per-location scores.

    ``coefs`` holds the week effects followed by the vaccine strength.
    """
    n_coefs = len(coefs)

    # A closure is serialized with the job, so the executors don't need this package installed.
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((2 * n_coefs + 1, n_coefs))
        for batch in batches:
            week, cases, deaths, coverage = (
                field.to_numpy() for field in batch["weeks"].flatten().flatten()
            )
            indices = batch["weeks"].value_parent_indices().to_numpy(), np.searchsorted(
                sorted_weeks, week
            )
            risk, observed, coverage_matrix = np.zeros((3, len(batch), n_coefs - 1))
            risk[indices] = cases * np.exp(coefs[indices[1]] - coefs[-1] * coverage)
            observed[indices], coverage_matrix[indices] = deaths, coverage
            shares, total_deaths = risk / risk.sum(axis=1, keepdims=True), observed.sum(
                axis=1, keepdims=True
            )
            scores, means, coverage_moments = (
                np.column_stack([weekly, -(weekly * coverage_matrix).sum(axis=1)])
                for weekly in (
                    observed - total_deaths * shares,
                    shares,
                    -total_deaths * shares * coverage_matrix,
                )
            )
            moments = np.diag((total_deaths * means).sum(axis=0))
            moments[-1] = moments[:, -1] = coverage_moments.sum(axis=0)
            stats += np.vstack(
                [
                    scores.sum(axis=0),
                    moments - means.T @ (total_deaths * means),
                    scores.T @ scores,
                ]
            )
        yield pa.record_batch({"cell": np.arange(stats.size), "value": stats.ravel()})

    cell_sums = (
        series_df.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    stats = np.bincount(
        cell_sums[0].to_numpy(), cell_sums[1].to_numpy(), (2 * n_coefs + 1) * n_coefs
    ).reshape(-1, n_coefs)
    return [stats[0], *np.split(stats[1:], 2)]
