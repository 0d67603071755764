"""Data quality checks for gaps, revisions and inconsistencies in each location's time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.epidemic.series import DAY_KEY, location_date_window
from tallyhouse.functions.dates import calendar_days_between


def case_series_audit(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Count the days per location that are missing, revised, falling, mismatched or without a vaccination report.

    A day is falling if its total is below that of the previous calendar day, and mismatched if its new cases differ
    from the change in the total. Both checks use the latest report for each day.
    """
    daily_cases = cases.groupBy(*DAY_KEY).agg(
        (F.min("reportedat") < F.max("reportedat")).alias("revised"),
        F.max_by("total_cases", "reportedat").alias("total_cases"),
        F.max_by("new_cases", "reportedat").alias("new_cases"),
    )
    vaccination_days = (
        vaccinations.select(*DAY_KEY).distinct().withColumn("paired", F.lit(True))
    )
    previous_total = F.max("total_cases").over(
        location_date_window().rangeBetween(-1, -1)
    )
    return (
        daily_cases.join(vaccination_days, DAY_KEY, "left")
        .withColumn("change", F.col("total_cases") - previous_total)
        .groupBy("location")
        .agg(
            F.count("*").alias("day_cnt"),
            (
                calendar_days_between(F.max("date"), F.min("date")) + 1 - F.count("*")
            ).alias("missing_days"),
            F.count_if("revised").alias("revised_days"),
            F.count_if(F.col("change") < 0).alias("falling_days"),
            F.count_if(F.col("change") != F.col("new_cases")).alias("mismatched_days"),
            F.count_if(F.col("paired").isNull()).alias("unpaired_days"),
        )
    )
