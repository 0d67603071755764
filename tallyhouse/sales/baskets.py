"""Market basket analysis. A basket is the set of distinct products in one order, regardless of quantity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import connected_components, shared_group_pagerank
from tallyhouse.operators.joins import with_group_size
from tallyhouse.operators.pairs import (
    symmetrize_pairs,
    frequent_pairs,
    build_similarity_edges,
)


def _distinct_basket_items(order_detail: DataFrame) -> DataFrame:
    return order_detail.select(
        F.col("salesorderid").alias("group"), F.col("productid").alias("item")
    ).distinct()


def basket_rules(order_detail: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute support, confidence and lift, in both directions, for product pairs in at least ``min_baskets``."""
    confidence = F.col("shared") / F.col("item_cnt")
    return (
        symmetrize_pairs(
            frequent_pairs(_distinct_basket_items(order_detail), min_baskets)
        )
        .withColumn(
            "baskets", order_detail.agg(F.count_distinct("salesorderid")).scalar()
        )
        .select(
            F.col("item").alias("productid"),
            F.col("other").alias("other_productid"),
            F.col("shared").alias("pair_cnt"),
            (F.col("shared") / F.col("baskets")).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("other_cnt") / F.col("baskets"))).alias("lift"),
        )
    )


def product_bundle_groups(
    order_detail: DataFrame, min_baskets: int = 3, min_jaccard: float = 0.2
) -> DataFrame:
    """Group products into connected components of the co-purchase graph; an isolated product is its own group.

    Two products are connected if they share at least ``min_baskets`` baskets and the Jaccard similarity of their
    basket sets is at least ``min_jaccard``. The group id is the smallest product id in the component.
    """
    edges, degrees = build_similarity_edges(
        _distinct_basket_items(order_detail), min_baskets, min_jaccard
    )
    components = with_group_size(connected_components(edges), "component", "size")
    connected_nodes = components.join(degrees.toDF("node", "count"), "node")
    return (
        order_detail.select("productid")
        .distinct()
        .join(connected_nodes, F.col("productid") == F.col("node"), "left")
        .select(
            "productid",
            F.coalesce("component", "productid").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            F.zeroifnull("count").alias("link_cnt"),
        )
    )


def copurchase_rank(order_detail: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count."""
    return shared_group_pagerank(
        _distinct_basket_items(order_detail), damping
    ).withColumnRenamed("item", "productid")
