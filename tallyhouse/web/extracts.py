"""Drill-down tables: the intermediate steps of the standard web reports, over all dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    compact_month,
    parse_compact_date,
    year_month_label,
    year_week_label,
)
from tallyhouse.functions.numbers import from_micros, safe_divide
from tallyhouse.operators.joins import salted_join
from tallyhouse.web import reports
from tallyhouse.web.sessions import (
    ACTION,
    PRODUCT_NAME,
    PURCHASE,
    QUANTITY,
    REVENUE,
    SESSION_KEY,
    SKU,
    filter_by_date_range,
    has_action,
    is_paid,
    explode_paid_products,
    explode_products,
    read_sessions,
)


def session_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's source and totals as top-level columns."""
    return read_sessions(spark, folder).select(
        *SESSION_KEY, "trafficsource.source", "totals.*"
    )


def session_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar date of each session."""
    return read_sessions(spark, folder).select(
        *SESSION_KEY, parse_compact_date("date").alias("day")
    )


def session_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reporting month of each session as ``YYYYMM``."""
    return session_days(spark, folder).withColumn("month", year_month_label("day"))


def session_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reporting week of each session as ``YYYYWW``."""
    return session_days(spark, folder).withColumn("week", year_week_label("day"))


def sessions_in_range(
    spark: SparkSession, folder: str, start: str = "20170101", end: str = "20170331"
) -> DataFrame:
    """Return the sessions dated between ``start`` and ``end``, inclusive."""
    return filter_by_date_range(read_sessions(spark, folder), start, end).select(
        *SESSION_KEY, "date"
    )


def quick_purchase_sessions(
    spark: SparkSession, folder: str, max_pageviews: int = 5
) -> DataFrame:
    """Return the sessions with at least one transaction and at most ``max_pageviews`` pageviews."""
    counters = session_counters(spark, folder)
    return counters.filter(
        (F.col("transactions") >= 1) & (F.col("pageviews") <= max_pageviews)
    )


def flat_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product row with its session key and action type."""
    products = explode_products(read_sessions(spark, folder, ACTION, SKU, REVENUE))
    return products.select(
        *SESSION_KEY, "date", "hit.ecommerceaction.action_type", "item.*"
    )


def other_purchase_rows(
    spark: SparkSession, folder: str, anchor: str = reports.BEST_SELLER
) -> DataFrame:
    """Return the product rows of purchase hits for products other than ``anchor``."""
    products = explode_products(
        read_sessions(spark, folder, ACTION, PRODUCT_NAME, QUANTITY)
    )
    return products.filter(
        has_action(PURCHASE) & (F.col("item.v2productname") != anchor)
    ).select(*SESSION_KEY, "item.*")


def revenue_without_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return paid product rows of sessions with null transactions, which count in both purchaser report segments."""
    products = explode_products(read_sessions(spark, folder, SKU, REVENUE))
    return products.filter(is_paid() & F.col("totals.transactions").isNull()).select(
        *SESSION_KEY, "item.*"
    )


def anchor_buyers(
    spark: SparkSession, folder: str, anchor: str = reports.BEST_SELLER
) -> DataFrame:
    """Return the distinct visitors who bought ``anchor``."""
    return reports.get_product_buyers(
        read_sessions(spark, folder, PRODUCT_NAME, REVENUE), anchor
    )


def anchor_buyer_purchases(
    spark: SparkSession, folder: str, anchor: str = reports.BEST_SELLER
) -> DataFrame:
    """Return all paid product rows of the visitors who bought ``anchor``."""
    purchases = explode_paid_products(
        read_sessions(spark, folder, PRODUCT_NAME, QUANTITY, REVENUE)
    ).select(*SESSION_KEY, "item.*")
    return salted_join(
        purchases, anchor_buyers(spark, folder, anchor), "fullvisitorid", "left_semi"
    )


def monthly_purchaser_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly visitors in each purchaser report segment, keeping months that have only one segment."""
    products = explode_products(read_sessions(spark, folder, REVENUE))

    def count_monthly_visitors(name: str, condition: Column) -> DataFrame:
        by_month = products.filter(condition).groupBy(
            compact_month("date").alias("month")
        )
        return by_month.agg(F.count_distinct("fullvisitorid").alias(name))

    non_purchasers = count_monthly_visitors(
        "non_purchasers", F.col("totals.transactions").isNull()
    )
    return count_monthly_visitors("purchasers", is_paid()).join(
        non_purchasers, "month", "full"
    )


def monthly_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count product rows per month and action, in total and with a non-null SKU, which the funnel requires."""
    return (
        explode_products(read_sessions(spark, folder, ACTION, SKU))
        .groupBy(
            compact_month("date").alias("month"), "hit.ecommerceaction.action_type"
        )
        .agg(F.count("*").alias("row_cnt"), F.count("item.productsku").alias("sku_cnt"))
    )


def monthly_bounce_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return total bounces divided by total visits per month and source."""
    return (
        read_sessions(spark, folder)
        .groupBy(compact_month("date").alias("month"), "trafficsource.source")
        .agg(
            safe_divide(F.sum("totals.bounces"), F.sum("totals.visits")).alias(
                "bounce_share"
            )
        )
    )


def _aggregate_revenue_by_period(
    spark: SparkSession, folder: str, grain: str, label: Column
) -> DataFrame:
    return (
        reports.daily_source_revenue(read_sessions(spark, folder, REVENUE))
        .groupBy(label.alias("time"))
        .agg(from_micros(F.sum("micros")).alias("revenue"))
        .select(F.lit(grain).alias("type_time"), "time", "revenue")
    )


def shop_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue across all sources, with ``type_time`` set to ``Month``."""
    return _aggregate_revenue_by_period(spark, folder, "Month", compact_month("date"))


def shop_revenue_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of monthly and weekly revenue across all sources."""
    weekly = _aggregate_revenue_by_period(
        spark, folder, "Week", year_week_label(parse_compact_date("date"))
    )
    return shop_revenue_by_month(spark, folder).union(weekly)
