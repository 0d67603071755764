"""Entry points for the web shop jobs. Each runs over an input folder and reads only the nested fields it needs.

Extra keyword arguments are forwarded to the underlying analysis. Jobs with an ``output`` parameter write their result
to that path, or to a new scratch folder by default.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.batches import new_batches
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.shards import ensure_shards, read_shards_by_prefix, read_shards
from tallyhouse.sources.tables import publish_table, read_table
from tallyhouse.sources.text_files import load_json_lines
from tallyhouse.web import (
    affinity,
    anomalies,
    attribution,
    audience,
    audit,
    conversion,
    estimates,
    ingest,
    propensity,
    reports,
    sessions,
)
from tallyhouse.web.sessions import (
    ACTION,
    HIT_TIME,
    HIT_TYPE,
    PAGE_PATH,
    PAGEVIEWS,
    PRICE,
    PRODUCT_NAME,
    QUANTITY,
    REVENUE,
    SESSION_KEY,
    SKU,
    SOURCE,
    TRANSACTIONS,
    VISITS,
    read_sessions,
)


def monthly_traffic(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return visits, pageviews and transactions per month."""
    return reports.monthly_traffic(read_sessions(spark, folder), **options)


def bounce_rate_by_source(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the bounce rate per traffic source."""
    return reports.bounce_rate_by_source(read_sessions(spark, folder), **options)


def revenue_by_source_period(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return revenue per traffic source by month and by week."""
    return reports.revenue_by_source_period(
        read_sessions(spark, folder, SOURCE, REVENUE), **options
    )


def pageviews_by_purchaser_type(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return the average pageviews of purchasers and non-purchasers per month."""
    sessions_df = read_sessions(spark, folder, PAGEVIEWS, TRANSACTIONS, REVENUE)
    return reports.pageviews_by_purchaser_type(sessions_df, **options)


def transactions_per_purchaser(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return the average transactions per purchasing visitor, by month."""
    return reports.transactions_per_purchaser(
        read_sessions(spark, folder, TRANSACTIONS, REVENUE), **options
    )


def revenue_per_visit(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the average revenue per purchasing visit, by month."""
    return reports.revenue_per_visit(
        read_sessions(spark, folder, VISITS, REVENUE), **options
    )


def also_purchased(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the other products purchased by the buyers of a given product."""
    sessions_df = read_sessions(
        spark, folder, TRANSACTIONS, PRODUCT_NAME, QUANTITY, REVENUE
    )
    return reports.also_purchased(sessions_df, **options)


def product_funnel(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the monthly funnel from product view to cart to purchase."""
    return reports.product_funnel(
        read_sessions(spark, folder, ACTION, SKU, REVENUE), **options
    )


def purchaser_session_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly metrics for deduplicated purchasing and non-purchasing sessions."""
    return audience.purchaser_session_metrics(read_sessions(spark, folder, REVENUE))


def visitor_weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly retention rates of visitor cohorts by acquisition medium."""
    return audience.visitor_weekly_retention(read_sessions(spark, folder))


def rolling_active_visitors(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return exact daily, 7-day and 28-day active visitor counts."""
    return audience.rolling_active_visitors(read_sessions(spark, folder), **options)


def landing_page_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return views, entrances, exits, bounce rate and average time on page for each page."""
    return audience.landing_page_stats(
        read_sessions(spark, folder, HIT_TIME, HIT_TYPE, PAGE_PATH)
    )


def ordered_funnel_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions that viewed each SKU, then added it to the cart, then purchased it."""
    return conversion.ordered_funnel_by_product(
        read_sessions(spark, folder, ACTION, SKU, REVENUE)
    )


def abandoned_carts(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return products added to the cart and not purchased within a week, by default."""
    return conversion.abandoned_carts(
        read_sessions(spark, folder, ACTION, SKU, QUANTITY, REVENUE, PRICE), **options
    )


def revenue_attribution(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return revenue per traffic source under first-touch, last non-direct and linear attribution."""
    return attribution.revenue_attribution(
        read_sessions(spark, folder, REVENUE), **options
    )


def source_removal_effect(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the conversion probability overall and with each traffic source removed."""
    return attribution.source_removal_effect(read_sessions(spark, folder), **options)


def also_purchased_all_products(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return the top co-purchased products for every product."""
    sessions_df = read_sessions(
        spark, folder, TRANSACTIONS, PRODUCT_NAME, QUANTITY, REVENUE
    )
    return affinity.also_purchased_all_products(sessions_df, **options)


def also_purchased_reach(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return every product reachable from a given product through shared buyers."""
    return affinity.also_purchased_reach(
        read_sessions(spark, folder, PRODUCT_NAME, REVENUE), **options
    )


def approx_top_viewed_products(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return each month's most viewed SKUs, with estimated view counts."""
    return estimates.top_viewed_products(
        read_sessions(spark, folder, ACTION, SKU), **options
    )


def purchase_propensity(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Predict the purchase probability of later sessions with a model trained on earlier ones."""
    return propensity.purchase_propensity(read_sessions(spark, folder), **options)


def traffic_anomaly_alerts(
    spark: SparkSession, folder: str, table: str = "sessions", **options
) -> DataFrame:
    """Detect daily anomalies in each source's visits, bounce rate or revenue, in ``sessions`` or ``campaign_sessions``."""
    columns = [*SESSION_KEY, "date", "trafficsource", "totals", REVENUE]
    return anomalies.traffic_anomaly_alerts(
        read_table(spark, folder, table, columns), **options
    )


def session_product_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all product rows as one flat table."""
    sessions_df = read_sessions(
        spark, folder, ACTION, SKU, PRODUCT_NAME, QUANTITY, REVENUE
    )
    return publish_table(sessions.session_product_rows(sessions_df), output)


def visitor_profiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one profile per visitor."""
    return publish_table(
        audience.visitor_profiles(read_sessions(spark, folder, REVENUE)), output
    )


def session_totals_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the sessions that are duplicated or whose totals are inconsistent with their hits."""
    return publish_table(
        audit.session_totals_audit(read_sessions(spark, folder, HIT_TYPE, REVENUE)),
        output,
    )


def approx_visitors_by_source(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Write a visitor sketch per day and source, and merge the sketches to estimate monthly and overall visitors."""
    sketches = estimates.daily_visitor_sketches(read_sessions(spark, folder), **options)
    return estimates.visitors_by_source(publish_table(sketches, output))


def session_shard_load(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Load new session files into daily shards in export order, skipping duplicates, and summarise the shards."""
    shards_path = output or new_scratch_path(spark, "shards")
    with new_batches(
        spark, folder, "sessions", "exportedat", batches, shards_path
    ) as exports:
        ingest.load_exports(spark, exports, shards_path)
    return ingest.summarise_shards(
        read_shards(spark, shards_path, columns=["exportedat", REVENUE])
    )


def scan_shards(
    spark: SparkSession, folder: str, prefix: str = "201707", shards: str | None = None
) -> DataFrame:
    """Read the daily shards whose date starts with ``prefix``, with the rest of the date as ``table_suffix``.

    Sessions that are not yet sharded by date are first written as shards to ``shards`` or a scratch folder.
    """
    sessions_df = read_shards_by_prefix(
        spark, ensure_shards(spark, folder, shards), prefix
    )
    return sessions_df.select(
        "table_suffix", *SESSION_KEY, "trafficsource.source", "totals.pageviews"
    )


def scan_shard_range(
    spark: SparkSession,
    folder: str,
    prefix: str = "2017",
    first: str = "0101",
    last: str = "0331",
    shards: str | None = None,
) -> DataFrame:
    """Count the rows, visitors and pageviews of each daily shard in an inclusive range of suffixes.

    Sessions that are not yet sharded by date are first written as shards to ``shards`` or a scratch folder.
    """
    sessions_df = read_shards_by_prefix(
        spark, ensure_shards(spark, folder, shards), prefix, (first, last)
    )
    return sessions_df.groupBy("table_suffix").agg(
        F.count("*").alias("row_cnt"),
        F.count_distinct("fullvisitorid").alias("visitor_cnt"),
        F.sum("totals.pageviews").alias("pageviews"),
    )


def load_session_json(
    spark: SparkSession, export: str, output: str | None = None
) -> DataFrame:
    """Load sessions from a folder of JSON Lines files, quarantine malformed lines, and summarise the load by month."""
    return ingest.summarise_load(load_json_lines(spark, export, "sessions", output))
