"""Next year's monthly demand forecast per subcategory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import start_of_day, month_number
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.sales.lines import sum_by_subcategory
from tallyhouse.sources.scratch import materialize

# Historical unit count at which a subcategory's seasonality and the company-wide seasonality have equal weight.
_SEASONALITY_SHRINKAGE_UNITS = 5_000

# Historical unit count at which the fitted trend and the yearly mean have equal weight.
_TREND_SHRINKAGE_UNITS = 20_000


def demand_forecast(
    order_detail: DataFrame,
    product: DataFrame,
    subcategory: DataFrame,
    year: int = 2014,
) -> DataFrame:
    """Forecast monthly units per subcategory for ``year`` from earlier years, with actual and prior-year units.

    The forecast is the product of the company-wide trend in yearly units, the subcategory's expected share and the
    month's seasonal share. A small subcategory's history is mostly noise, so its estimates shrink toward the
    company-wide seasonality and its own mean share; a large one follows its own seasonality and trend.
    """
    lines = order_detail.filter(
        F.col("modifieddate") < start_of_day(f"{year + 1}-01-01")
    )
    lines = lines.withColumns(
        {
            "years_on": F.year("modifieddate") - year,
            "month": month_number("modifieddate"),
        }
    )
    group_cols = ["productsubcategoryid", "years_on", "month"]
    sales = sum_by_subcategory(
        lines, product, subcategory, group_cols, units=F.col("orderqty")
    )
    sales = materialize(sales.filter(F.col("productsubcategoryid").isNotNull()))
    history = sales.filter(F.col("years_on") < 0).withColumn(
        "units", F.greatest("units", F.lit(0))
    )

    def sum_units_for_year(year_offset: int) -> Column:
        return F.sum(F.when(F.col("years_on") == year_offset, F.col("units")))

    monthly_units = sales.groupBy("productsubcategoryid", "month").agg(
        sum_units_for_year(0).alias("actual_units"),
        sum_units_for_year(-1).alias("last_year_units"),
        F.sum(F.when(F.col("years_on") < 0, F.greatest("units", F.lit(0)))).alias(
            "month_units"
        ),
    )
    month_window = Window.partitionBy("month")
    company_seasonality = F.zeroifnull(
        safe_divide(
            F.sum("month_units").over(month_window),
            F.sum("past_units").over(month_window),
        )
    )
    seasonality = (
        F.col("month_units") + _SEASONALITY_SHRINKAGE_UNITS * company_seasonality
    ) / (F.col("past_units") + _SEASONALITY_SHRINKAGE_UNITS)
    return (
        _yearly_forecast(history)
        .withColumn("month", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(12))))
        .join(monthly_units, ["productsubcategoryid", "month"], "left")
        .fillna(0)
        .withColumn("forecast_units", F.col("year_units") * seasonality)
        .select(
            "productsubcategoryid",
            "month",
            "actual_units",
            "last_year_units",
            "forecast_units",
        )
    )


def _yearly_forecast(history: DataFrame) -> DataFrame:
    """Return each subcategory's ``past_units`` and its expected ``year_units`` in the forecast year (``years_on`` = 0)."""

    def extrapolate_trend(value_col: str, units_col: str) -> Column:
        trend_weight = F.sum(units_col) / (F.sum(units_col) + _TREND_SHRINKAGE_UNITS)
        fitted = F.coalesce(F.regr_intercept(value_col, "years_on"), F.avg(value_col))
        return F.greatest(
            F.avg(value_col) + trend_weight * (fitted - F.avg(value_col)), F.lit(0.0)
        )

    company_totals = history.groupBy("years_on").agg(
        F.sum("units").alias("company_units"),
        (F.sum("units") * 12 / F.count_distinct("month")).alias("full_year"),
    )
    company_forecast = company_totals.agg(
        extrapolate_trend("full_year", "company_units")
    ).scalar()

    yearly_units = history.groupBy("productsubcategoryid", "years_on").agg(
        F.sum("units").alias("units")
    )
    years_since_launch = yearly_units.groupBy("productsubcategoryid").agg(
        F.sequence(F.min("years_on"), F.lit(-1)).alias("years")
    )
    return (
        years_since_launch.select(
            "productsubcategoryid", F.explode("years").alias("years_on")
        )
        .join(yearly_units, ["productsubcategoryid", "years_on"], "left")
        .join(company_totals, "years_on")
        .withColumn("share", safe_divide(F.zeroifnull("units"), "company_units"))
        .groupBy("productsubcategoryid")
        .agg(
            F.sum("units").alias("past_units"),
            extrapolate_trend("share", "units").alias("share"),
        )
        .withColumn("year_units", F.col("share") * company_forecast)
    )
