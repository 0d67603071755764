"""Approximate audience metrics from sketches, whose size and shuffle cost don't grow with visitor or SKU counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import compact_month
from tallyhouse.web.sessions import PRODUCT_VIEW, has_action, explode_products


def daily_visitor_sketches(sessions: DataFrame, precision: int = 14) -> DataFrame:
    """Return the exact ``row_cnt`` and a HyperLogLog sketch of ``visitors`` per date and source.

    The default precision uses at most 16 KB per sketch and has a standard error of 0.8%.
    """
    return sessions.groupBy("date", "trafficsource.source").agg(
        F.count("*").alias("row_cnt"),
        # Hash the id first, because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("fullvisitorid"), precision).alias("visitors"),
    )


def visitors_by_source(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct visitors per source, for each month and for ``all`` dates."""
    return (
        sketches.withColumn(
            "period", F.explode(F.array(compact_month("date"), F.lit("all")))
        )
        .groupBy("source", "period")
        .agg(
            F.sum("row_cnt").alias("row_cnt"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias(
                "visitor_estimate"
            ),
        )
    )


def top_viewed_products(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the SKUs with at least ``min_share`` of each month's product views, with estimated view counts.

    The frequent-items sketch has an error below a tenth of ``min_share``. The threshold is 75% of ``min_share``, so
    no qualifying SKU is missed and none with less than half that share is included.
    """
    top_k = int(2 / min_share)
    top_skus = F.call_function(
        "approx_top_k", F.col("item.productsku"), F.lit(top_k), F.lit(20 * top_k)
    )
    return (
        explode_products(sessions)
        .filter(has_action(PRODUCT_VIEW) & F.col("item.productsku").isNotNull())
        .groupBy(compact_month("date").alias("month"))
        .agg(F.count("*").alias("month_views"), top_skus.alias("leaders"))
        .select(
            "month",
            "month_views",
            F.inline("leaders").alias("productsku", "view_estimate"),
        )
        .filter(F.col("view_estimate") >= 0.75 * min_share * F.col("month_views"))
        .select("month", "productsku", "month_views", "view_estimate")
    )
