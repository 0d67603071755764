"""Special offer usage metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import as_double, safe_divide
from tallyhouse.sales.lines import discount_amount
from tallyhouse.sources.scratch import materialize


def explode_offer_days(special_offer: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return one row per offer and active ``day`` within the date range of ``daily_df``. A null bound is open-ended.

    Offer periods overlap, so a range join on days would need a nested loop. Exploding them allows an equi-join.
    """
    first_day = F.greatest(F.to_date("startdate"), daily_df.agg(F.min("day")).scalar())
    last_day = F.least(F.to_date("enddate"), daily_df.agg(F.max("day")).scalar())
    offer_periods = special_offer.withColumns(
        {"first_day": first_day, "last_day": last_day}
    )
    active_offers = offer_periods.filter(F.col("first_day") <= F.col("last_day"))
    return active_offers.withColumn(
        "day", F.explode(F.sequence("first_day", "last_day"))
    )


def offer_uptake(order_detail: DataFrame, special_offer: DataFrame) -> DataFrame:
    """Return, per offer, the share of lines that used it while active, its out-of-period usage and its total cost."""
    is_out_of_period = (F.col("day") < F.to_date("startdate")) | (
        F.col("day") > F.to_date("enddate")
    )
    daily_usage = materialize(
        order_detail.withColumn("day", F.to_date("modifieddate"))
        .join(special_offer, "specialofferid", "left")
        .groupBy("day", "specialofferid")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_out_of_period).alias("strays"),
            F.sum(discount_amount()).alias("cost"),
        )
    )
    exposure = (
        explode_offer_days(special_offer, daily_usage)
        .join(daily_usage.select("day", "lines"), "day")
        .groupBy("specialofferid")
        .agg(F.sum("lines").alias("period_lines"))
    )
    usage = daily_usage.groupBy("specialofferid").agg(
        F.sum(F.col("lines") - F.col("strays")).alias("used_lines"),
        F.sum("strays").alias("stray_lines"),
        as_double(F.sum("cost")).alias("total_cost"),
    )
    count_cols = ["period_lines", "used_lines", "stray_lines"]
    return (
        special_offer.join(exposure, "specialofferid", "left")
        .join(usage, "specialofferid", "left")
        .fillna(0, count_cols)
        .select(
            "specialofferid",
            *count_cols,
            safe_divide("used_lines", "period_lines").alias("uptake"),
            "total_cost"
        )
    )
