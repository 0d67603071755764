"""Product conversion funnel and cart abandonment. Duplicate sessions are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import SECONDS_PER_DAY
from tallyhouse.functions.numbers import from_micros, sum_micros
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.web.sessions import (
    ADD_TO_CART,
    PRODUCT_VIEW,
    PURCHASE,
    SESSION_KEY,
    has_action,
    is_paid,
    explode_paid_products,
    explode_products,
)


def ordered_funnel_by_product(sessions: DataFrame) -> DataFrame:
    """Count the sessions that viewed each SKU, then added it to the cart, then purchased it, in strict hit order."""
    is_view = has_action(PRODUCT_VIEW)
    is_add = has_action(ADD_TO_CART)
    is_purchase = has_action(PURCHASE) & is_paid()
    hit_index = F.col("hit_index")
    session_funnels = (
        explode_products(sessions)
        .filter(F.col("item.productsku").isNotNull() & (is_view | is_add | is_purchase))
        .groupBy(*SESSION_KEY, "item.productsku")
        .agg(
            F.min(F.when(is_view, hit_index)).alias("first_view"),
            # The set size is bounded by the number of hits in a single session.
            F.collect_set(F.when(is_add, hit_index)).alias("adds"),
            F.max(F.when(is_purchase, hit_index)).alias("last_purchase"),
        )
        .filter(F.col("first_view").isNotNull())
        .withColumn(
            "first_add",
            F.array_min(
                F.filter("adds", lambda add_index: add_index > F.col("first_view"))
            ),
        )
    )
    return session_funnels.groupBy("productsku").agg(
        F.count("*").alias("viewed_cnt"),
        F.count("first_add").alias("carted_cnt"),
        F.count_if(F.col("last_purchase") > F.col("first_add")).alias("purchased_cnt"),
    )


def abandoned_carts(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Return SKUs added to a cart that the visitor didn't buy in that session or one starting within ``days`` after it.

    Time is bucketed into periods of that length. A cart converted if its own period has a purchase at or after it, or
    the next period has one within the limit. Each cart therefore joins to at most one aggregated row instead of to
    each of the visitor's purchases. An add-to-cart with a null quantity counts as one unit.
    """
    window_seconds = days * SECONDS_PER_DAY
    start_time = F.col("visitstarttime")
    period = F.floor(start_time / max(window_seconds, 1))

    units = F.coalesce("productquantity", F.lit(1))
    carts = (
        explode_products(sessions)
        .filter(has_action(ADD_TO_CART) & F.col("item.productsku").isNotNull())
        .select(
            *SESSION_KEY,
            "hit_index",
            "item_index",
            "item.productsku",
            "item.productquantity",
            "item.productprice"
        )
        .distinct()
        .groupBy(*SESSION_KEY, "productsku")
        .agg(
            F.sum(units).alias("quantity"),
            from_micros(sum_micros(units * F.col("productprice"))).alias("cart_value"),
        )
        .withColumn("period", period)
    )
    purchases = (
        explode_paid_products(sessions)
        .select(
            *SESSION_KEY,
            "item.productsku",
            F.explode(F.array(period, period - 1)).alias("period")
        )
        .groupBy("fullvisitorid", "productsku", "period")
        .agg(
            F.max(F.when(period == F.col("period"), start_time)).alias(
                "last_in_period"
            ),
            F.min(F.when(period > F.col("period"), start_time)).alias("first_in_next"),
        )
    )
    is_purchased = (F.col("last_in_period") >= start_time) | (
        F.col("first_in_next") <= start_time + window_seconds
    )
    return (
        skew_aware_join(
            carts, purchases, ["fullvisitorid", "productsku", "period"], "left"
        )
        .filter(~F.coalesce(is_purchased, F.lit(False)))
        .select(*SESSION_KEY, "productsku", "quantity", "cart_value")
    )
