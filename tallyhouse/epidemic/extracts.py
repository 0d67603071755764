"""Drill-down tables that expose the intermediate steps of the standard epidemic reports, without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.epidemic.reports import count_report_pairs, infected_percentage
from tallyhouse.epidemic.series import DAY_KEY, location_date_window, exclude_rollups
from tallyhouse.functions.numbers import percentage
from tallyhouse.operators.joins import expand_copies, salted_join
from tallyhouse.sources.tables import read_table, read_tables


def infected_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the infected count and percentage of the population for every report, unsorted."""
    return read_table(spark, folder, "cases").select(
        *DAY_KEY,
        F.col("total_cases").alias("infected"),
        infected_percentage().alias("infected_perc")
    )


def flagged_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return all case reports with an ``is_rollup`` flag marking the rows excluded from totals."""
    return read_table(spark, folder, "cases").select(
        "*", F.col("continent").isNull().alias("is_rollup")
    )


def survivor_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return total cases minus total deaths for every report, as a count and as a percentage of cases."""
    survivors = F.col("total_cases") - F.col("total_deaths")
    return read_table(spark, folder, "cases").select(
        *DAY_KEY,
        survivors.alias("survivors"),
        percentage(survivors, "total_cases").alias("survivor_perc")
    )


def worst_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest daily case count and the highest infected percentage reported by each location."""
    return (
        read_table(spark, folder, "cases")
        .groupBy("location")
        .agg(
            F.max("new_cases").alias("highest_new_cases"),
            F.max(infected_percentage()).alias("highest_perc"),
        )
    )


def report_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the input to the global totals in one row: report count, non-null counts and date range."""
    return exclude_rollups(read_table(spark, folder, "cases")).agg(
        F.count("*").alias("report_cnt"),
        F.count("new_cases").alias("with_cases"),
        F.count("new_deaths").alias("with_deaths"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def paired_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Join case and vaccination reports on location and date, excluding roll-ups."""
    return expand_copies(
        count_report_pairs(*read_tables(spark, folder, "cases", "vaccinations"))
    )


def running_doses(spark: SparkSession, folder: str) -> DataFrame:
    """Return every vaccination report with its location's running total. Same-day reports share the total."""
    reports = read_table(spark, folder, "vaccinations").drop("reportedat")
    daily_doses = reports.groupBy(*DAY_KEY).agg(
        F.sum("new_vaccinations").alias("doses")
    )
    return salted_join(
        reports,
        daily_doses.select(
            *DAY_KEY, F.sum("doses").over(location_date_window()).alias("people_vac")
        ),
        DAY_KEY,
    )
