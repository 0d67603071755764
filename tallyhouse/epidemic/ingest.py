"""Ingestion of case reports and maintenance of the ``current_cases`` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.merges import upsert_latest
from tallyhouse.sources.store import Store, StoredTable
from tallyhouse.sources.text_files import LoadResult

CURRENT_CASES = StoredTable(
    name="current_cases",
    schema="location string, date date, continent string, population bigint, total_cases bigint, new_cases bigint,"
    " total_deaths bigint, new_deaths bigint, reportedat timestamp_ntz",
    key=("location", "date"),
    partition_by="trunc(date, 'month')",
)


def merge_reports(store: Store, cases: DataFrame) -> None:
    """Upsert reports by location and date, replacing revised rows in full. Stale or duplicate reports are ignored."""
    upsert_latest(
        store, CURRENT_CASES, cases, CURRENT_CASES.partitions_of(cases), "reportedat"
    )


def summarize_load(load_result: LoadResult) -> DataFrame:
    """Count accepted and rejected rows per location, with the date range and totals of the accepted rows."""
    accepted = load_result.accepted.withColumn("accepted", F.lit(True))
    rejected = load_result.rejected.select("location", F.lit(True).alias("rejected"))
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("location")
        .agg(
            F.count("accepted").alias("accepted_cnt"),
            F.count("rejected").alias("rejected_cnt"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
        )
    )
