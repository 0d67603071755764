"""Entry points that run each streaming job until all available files in an input folder are processed.

``output`` is the path of the job's store. Rerunning with the same path merges only newly arrived files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import read_tables
from tallyhouse.streaming import epidemic, sales, web


def stream_daily_traffic(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Compute daily traffic and bounce rate per source from deduplicated sessions."""
    return web.DAILY_TRAFFIC_JOB.catch_up(spark, folder, output, **options)


def stream_revenue_by_source(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Compute revenue per source over sliding seven-day windows."""
    return web.WINDOW_REVENUE_JOB.catch_up(spark, folder, output, **options)


def stream_visits_from_hits(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Sessionize hits into visits using a 30-minute inactivity gap, across session and day boundaries."""
    return web.VISITS_JOB.catch_up(spark, folder, output, **options)


def stream_subcategory_sales(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Compute daily sales and discount cost per subcategory."""
    job = sales.subcategory_sales_job(
        *read_tables(spark, folder, "product", "subcategory", "special_offer")
    )
    return job.catch_up(spark, folder, output, **options)


def stream_order_line_match(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Join order lines to their headers, regardless of arrival order."""
    return sales.LINE_MATCH_JOB.catch_up(spark, folder, output, **options)


def stream_pending_purchases(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Compute the count and value of currently pending purchase orders per vendor."""
    return sales.PENDING_PURCHASES_JOB.catch_up(spark, folder, output, **options)


def stream_vaccination_totals(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    buckets: int = epidemic.LOCATION_BUCKETS,
    **options
) -> DataFrame:
    """Compute running vaccination totals per location, accounting for late and revised reports."""
    return epidemic.vaccination_totals_job(buckets).catch_up(
        spark, folder, output, **options
    )
