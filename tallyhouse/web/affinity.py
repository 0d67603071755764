"""Product affinity based on each visitor's purchases across all sessions. Products are matched by exact name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import shortest_hops_from
from tallyhouse.operators.partners import top_cooccurring_items
from tallyhouse.sources.scratch import materialize
from tallyhouse.web.reports import BEST_SELLER
from tallyhouse.web.sessions import has_transaction, explode_paid_products


def _get_named_purchases(sessions: DataFrame) -> DataFrame:
    product_name = F.col("item.v2productname")
    return (
        explode_paid_products(sessions)
        .filter(product_name.isNotNull())
        .withColumn("name", product_name)
    )


def also_purchased_all_products(sessions: DataFrame, k: int = 5) -> DataFrame:
    """For each product, return the top ``k`` other products ranked by the units that its buyers purchased.

    As in ``reports.also_purchased``, a buyer is a visitor who paid for the product in a session with a transaction,
    and sessions are not deduplicated.
    """
    purchases = (
        _get_named_purchases(sessions)
        .groupBy("fullvisitorid", "name")
        .agg(F.sum("item.productquantity"), F.bool_or(has_transaction()))
        .toDF("group", "item", "weight", "is_anchor")
    )
    return top_cooccurring_items(purchases, k).toDF(
        "anchor", "other_product", "quantity", "buyer_cnt", "rk"
    )


def also_purchased_reach(sessions: DataFrame, anchor: str = BEST_SELLER) -> DataFrame:
    """Return each product reachable from ``anchor`` through shared buyers, with its minimum hops and buyer count."""
    purchases = materialize(
        _get_named_purchases(sessions)
        .select("fullvisitorid", "name")
        .distinct()
        .toDF("group", "item")
    )
    buyer_counts = purchases.groupBy("item").agg(F.count("*").alias("buyer_cnt"))
    reachable_products = shortest_hops_from(purchases, anchor).join(
        buyer_counts, "item"
    )
    return reachable_products.select(
        F.col("item").alias("product_name"), F.col("hops").cast("long"), "buyer_cnt"
    )
