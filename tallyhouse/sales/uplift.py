"""Sales uplift and discount cost of seasonal offers."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_days_between
from tallyhouse.functions.numbers import as_double, safe_divide
from tallyhouse.sales.lines import (
    SEASONAL_OFFER_TYPE,
    gross_amount,
    sum_by_subcategory,
    with_subcategory,
)
from tallyhouse.sales.offers import explode_offer_days
from tallyhouse.sources.scratch import materialize

_Z_SCORE_95 = 1.96

_EFFECTS_SCHEMA = (
    "productsubcategoryid bigint, specialofferid bigint, offer_days bigint, actual_units bigint,"
    " extra_units double, extra_units_se double"
)


def discount_sales_uplift(
    order_detail: DataFrame,
    product: DataFrame,
    subcategory: DataFrame,
    special_offer: DataFrame,
    offer_type: str = SEASONAL_OFFER_TYPE,
    max_steps: int = 200,
) -> DataFrame:
    """Estimate incremental units per subcategory and offer of ``offer_type``, with a 95% confidence interval and cost.

    Counting discounted lines would overstate the uplift, since most would have sold anyway. Instead, a Poisson
    regression fits each subcategory's daily units on trend, seasonality, weekday and active offers, which separates
    the effects of overlapping offers of any type. ``cost_per_extra_unit`` is null unless the interval's lower bound is
    positive. The job fails if a fit does not converge within ``max_steps`` iterations.
    """
    sales = materialize(
        with_subcategory(order_detail, product, subcategory)
        .where(F.col("productsubcategoryid").isNotNull())
        .groupBy(
            "productsubcategoryid",
            F.to_date("modifieddate").alias("day"),
            "specialofferid",
        )
        .agg(
            F.sum("orderqty").alias("units"), F.sum(gross_amount()).alias("list_value")
        )
    )
    active_offers = (
        explode_offer_days(special_offer, sales)
        .groupBy("day")
        .agg(F.collect_list("specialofferid").alias("offers"))
    )
    date_ranges = sales.groupBy("productsubcategoryid").agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    )
    daily_sales = (
        date_ranges.select("productsubcategoryid", F.explode("days").alias("day"))
        .unionByName(sales, allowMissingColumns=True)
        .groupBy("productsubcategoryid", "day")
        .agg(F.zeroifnull(F.sum("units")).alias("units"))
        .join(active_offers, "day", "left")
        .withColumns(
            {"day": F.unix_date("day"), "offers": F.coalesce("offers", F.array())}
        )
    )
    return _with_interval_and_cost(
        _fit_offer_effects(daily_sales, max_steps),
        sales,
        subcategory,
        special_offer,
        offer_type,
    )


def outlet_holdout_uplift(
    outlet_order_detail: DataFrame,
    product: DataFrame,
    subcategory: DataFrame,
    special_offer: DataFrame,
    offer_type: str = SEASONAL_OFFER_TYPE,
) -> DataFrame:
    """Estimate the same metrics as :func:`discount_sales_uplift`, using ``holdout`` outlets as a control group.

    Offers coincide with weeks of atypical demand, a confounder that a calendar model cannot capture. Holdout outlets
    never run offers of ``offer_type``, so days without such offers give a baseline ratio of treatment to control units
    per subcategory. An offer's incremental units are the treatment units above that baseline while it was active, and
    days with overlapping offers are split equally between them. Estimates are null where the control group has no
    baseline sales. Duplicate lines are dropped.
    """
    lines = outlet_order_detail.distinct().withColumn("day", F.to_date("modifieddate"))
    measures = {
        "units": F.col("orderqty"),
        "squares": F.col("orderqty") ** 2,
        "list_value": gross_amount(),
    }
    group_cols = ["productsubcategoryid", "day", "holdout", "specialofferid"]
    sales = materialize(
        sum_by_subcategory(lines, product, subcategory, group_cols, **measures)
    )
    active_offers = explode_offer_days(
        special_offer.where(F.col("type").contains(offer_type)), sales
    ).select(
        "day",
        "specialofferid",
        (calendar_days_between("last_day", "first_day") + 1).alias("offer_days"),
        (1 / F.count("*").over(Window.partitionBy("day"))).alias("share"),
    )

    def aggregate_group(in_group: Column) -> Column:
        """Return the weighted units of the treatment or control group and their variance, assuming independent lines."""
        share = F.when(in_group, F.col("share")).otherwise(0)
        agg_exprs = F.sum(share * F.col("units")).alias("units"), F.sum(
            share**2 * F.col("squares")
        ).alias("variance")
        return F.struct(*agg_exprs)

    daily_sales = sales.drop("specialofferid")
    group_aggs = aggregate_group(~F.col("holdout")).alias("own"), aggregate_group(
        F.col("holdout")
    ).alias("held")
    treatment = F.col("own")
    control = F.col("held")
    ratio = F.col("multiple")
    diff_variance = treatment.variance + ratio**2 * control.variance
    non_offer_sales = daily_sales.join(active_offers, "day", "left_anti").withColumn(
        "share", F.lit(1.0)
    )
    baseline = (
        non_offer_sales.groupBy("productsubcategoryid")
        .agg(*group_aggs)
        .withColumn("multiple", safe_divide(treatment.units, control.units))
    )
    baseline = baseline.select(
        "productsubcategoryid",
        "multiple",
        safe_divide(diff_variance, control.units**2).alias("multiple_variance"),
    )
    effects = (
        daily_sales.join(active_offers, "day")
        .groupBy("productsubcategoryid", "specialofferid", "offer_days")
        .agg(*group_aggs)
    )
    effects = effects.join(baseline, "productsubcategoryid", "left").withColumns(
        {
            "actual_units": F.round(treatment.units).cast("long"),
            "extra_units": treatment.units - ratio * control.units,
            "extra_units_se": F.sqrt(
                diff_variance + control.units**2 * F.col("multiple_variance")
            ),
        }
    )
    return _with_interval_and_cost(
        effects, sales, subcategory, special_offer, offer_type
    )


def _with_interval_and_cost(
    effects: DataFrame,
    sales: DataFrame,
    subcategory: DataFrame,
    special_offer: DataFrame,
    offer_type: str,
) -> DataFrame:
    """Filter effects to offers of ``offer_type`` and add the 95% confidence interval and discount cost."""
    gross_sales = sales.groupBy("productsubcategoryid", "specialofferid").agg(
        F.sum("list_value").alias("list_value")
    )
    cost = as_double(F.zeroifnull("list_value")) * as_double("discountpct")
    ci_lower, ci_upper = (
        F.col("extra_units") + sign * _Z_SCORE_95 * F.col("extra_units_se")
        for sign in (-1, 1)
    )
    return (
        effects.join(
            special_offer.where(F.col("type").contains(offer_type)), "specialofferid"
        )
        .join(subcategory, "productsubcategoryid")
        .join(gross_sales, ["productsubcategoryid", "specialofferid"], "left")
        .select(
            "specialofferid",
            "productsubcategoryid",
            "name",
            "offer_days",
            "actual_units",
            "extra_units",
            "extra_units_se",
            ci_lower.alias("extra_units_low"),
            ci_upper.alias("extra_units_high"),
            cost.alias("discount_cost"),
            F.when(ci_lower > 0, safe_divide(cost, "extra_units")).alias(
                "cost_per_extra_unit"
            ),
        )
    )


def _fit_offer_effects(daily_sales: DataFrame, max_steps: int) -> DataFrame:
    """Fit a Poisson regression per subcategory in parallel. Expects one row per subcategory and calendar day."""

    # A closure is serialised with the job, so the executors don't need this package installed.
    def fit_subcategory(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        day = pdf["day"].to_numpy()
        raw_units = pdf["units"].to_numpy()
        units = np.maximum(raw_units, 0)
        offer_ids = sorted(
            {offer_id for active_ids in pdf["offers"] for offer_id in active_ids}
        )
        if not offer_ids or not units.any():
            return pd.DataFrame()

        years = (day - day.mean()) / 365.25
        fourier_terms = [
            trig_fn(2 * np.pi * harmonic * years)
            for harmonic in (1, 2)
            for trig_fn in (np.sin, np.cos)
        ]
        weekday_dummies = [day % 7 == weekday for weekday in range(1, 7)]
        offer_dummies = np.array(
            [np.isin(offer_ids, active_ids) for active_ids in pdf["offers"]]
        )
        design = np.column_stack(
            [np.ones(len(day)), years, *fourier_terms, *weekday_dummies, offer_dummies]
        )

        # Newton's method on the quasi-likelihood. A weak prior keeps the coefficient finite for an offer with no sales.
        coefs = np.zeros(design.shape[1])
        for _ in range(max_steps):
            expected = units.mean() * np.exp(design @ coefs)
            dispersion = max(np.mean((units - expected) ** 2 / expected), 1.0)
            precision = (design.T * expected) @ design / dispersion + np.eye(len(coefs))
            step = np.linalg.solve(
                precision, design.T @ (units - expected) / dispersion - coefs
            )
            coefs += step / max(np.abs(step).max(), 1.0)
            if np.abs(step).max() < 1e-8:
                break
        else:
            subcategory_id = pdf["productsubcategoryid"].iloc[0]
            raise ArithmeticError(
                f"the fit for subcategory {subcategory_id} did not converge in {max_steps} steps"
            )

        expected_with_offer = expected @ offer_dummies
        attributable_fraction = -np.expm1(-coefs[-len(offer_ids) :])
        # Delta method: the gradient of each offer's incremental units with respect to the coefficients.
        gradient = (design.T * expected) @ offer_dummies * attributable_fraction
        gradient[-len(offer_ids) :] += np.diag(
            expected_with_offer * (1 - attributable_fraction)
        )
        return pd.DataFrame(
            {
                "productsubcategoryid": pdf["productsubcategoryid"].iloc[0],
                "specialofferid": offer_ids,
                "offer_days": offer_dummies.sum(axis=0),
                "actual_units": raw_units @ offer_dummies,
                "extra_units": expected_with_offer * attributable_fraction,
                "extra_units_se": np.sqrt(
                    (gradient * np.linalg.solve(precision, gradient)).sum(axis=0)
                ),
            }
        )

    return daily_sales.groupBy("productsubcategoryid").applyInPandas(
        fit_subcategory, _EFFECTS_SCHEMA
    )
