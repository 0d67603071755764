"""Product recommendations per customer, based on association rules with a popularity fallback."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import start_of_day
from tallyhouse.operators.joins import salted_join, skew_aware_join, with_group_size
from tallyhouse.operators.ordering import top_k_rows
from tallyhouse.operators.pairs import join_shared_groups, tiled_pair_join
from tallyhouse.operators.running import row_position, with_window_measures
from tallyhouse.sources.scratch import materialize

# Pseudo-count of baskets without the recommended product, so that low-support rules don't get high confidence.
_CONFIDENCE_SMOOTHING = 3

# Fixed-point scale for one order's vote. Integer sums are deterministic regardless of summation order.
_VOTE_SCALE = 10**7

# Customers who own more products than this are scored across multiple tasks.
_OWNED_PRODUCTS_PER_TASK = 1000

# Popularity ranks are generated in buckets of this size.
_RANK_BUCKET_SIZE = 4096

_ORDER_KEY = ["customerid", "salesorderid"]


def product_recommendations(
    order_detail: DataFrame,
    order_header: DataFrame,
    train_before: str = "2014-07-01",
    k: int = 10,
    best_sellers: int = 10,
    min_baskets: int = 2,
    min_confidence: float = 0.005,
) -> DataFrame:
    """Return the top ``k`` ranked recommendations for each customer who ordered before ``train_before``.

    A product's score is the summed confidence of the rules "x -> product" over every x the customer has bought.
    Popularity breaks ties and backfills the list when there are too few rules. The top ``best_sellers`` products by
    customer count are excluded, as are the customer's own purchases.
    """
    orders = order_header.filter(
        F.col("customerid").isNotNull()
        & (F.col("orderdate") < start_of_day(train_before))
    )
    lines = salted_join(
        order_detail.filter(F.col("orderqty") > 0),
        orders.select(_ORDER_KEY),
        "salesorderid",
    )
    purchases = materialize(lines.select(*_ORDER_KEY, "productid").distinct())
    owned_products = materialize(
        with_group_size(
            purchases.select("customerid", "productid").distinct(), "customerid", "owns"
        )
    )

    buyer_counts = owned_products.groupBy("productid").count()
    ranked = with_window_measures(
        buyer_counts, [], [-F.col("count"), "productid"], popularity=row_position()
    )
    candidates = ranked.select(
        "productid", (F.col("popularity") - best_sellers).alias("popularity")
    )
    candidates = materialize(candidates.filter(F.col("popularity") > 0))

    rules = _mine_association_rules(purchases, min_baskets, min_confidence).join(
        candidates, "productid"
    )
    rule_candidates = skew_aware_join(
        owned_products.withColumnRenamed("productid", "given"), rules, "given"
    ).drop("given")
    scored = _score_candidates(
        rule_candidates.unionByName(
            _get_popular_candidates(owned_products, candidates, k),
            allowMissingColumns=True,
        ),
        owned_products,
    )
    return top_k_rows(
        scored, [F.desc("score"), "popularity"], k, ["customerid"]
    ).select("customerid", "rk", "productid")


def _score_candidates(candidates: DataFrame, owned_products: DataFrame) -> DataFrame:
    """Sum rule confidence per customer and product, excluding products the customer already owns.

    A typical customer's rows land in one partition, so all but the top candidates are pruned before the next shuffle.
    Large accounts are salted by product hash.
    """
    salt = F.pmod(F.hash("productid"), F.ceil(F.col("owns") / _OWNED_PRODUCTS_PER_TASK))
    return (
        candidates.unionByName(
            owned_products.withColumn("is_owned", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("lane", salt)
        .repartition("customerid", "lane")
        .groupBy("customerid", "lane", "productid")
        .agg(
            F.sum("confidence").alias("score"),
            *(F.max(name).alias(name) for name in ("popularity", "is_owned")),
        )
        .filter(F.col("is_owned").isNull())
    )


def _mine_association_rules(
    purchases: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Mine rules from a ``given`` product to another. Confidence is in integer millionths, so sums are deterministic.

    Each order splits one vote evenly among the products bought with the given one, and a rule's confidence is its votes
    per order. In an order with more than ``2 / min_confidence`` other products, each gets less than half of
    ``min_confidence``, so a rule needs the other half from smaller orders. Candidate pairs are therefore generated only
    from small orders, and large orders add votes only to the candidates that survive pruning.
    """
    basket_items = with_group_size(
        purchases.select("salesorderid", "productid").toDF("group", "item"),
        "item",
        "item_cnt",
    )
    basket_items = materialize(
        with_group_size(basket_items, "group", "size").filter(F.col("size") > 1)
    )
    basket_items = basket_items.filter(F.col("item_cnt") >= min_baskets).withColumn(
        "vote", F.floor(_VOTE_SCALE / (F.col("size") - 1))
    )
    size_threshold = math.ceil(2 / min_confidence) + 1
    small_baskets = basket_items.filter(F.col("size") <= size_threshold)
    large_baskets = basket_items.filter(F.col("size") > size_threshold)

    rule_key = ["item", "other", "item_cnt"]
    confidence = (
        F.col("votes") / _VOTE_SCALE / (F.col("item_cnt") + _CONFIDENCE_SMOOTHING)
    )

    def aggregate_votes(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(rule_key).agg(
            F.sum("vote").alias("votes"), F.count("*").alias("shared")
        )

    pairs = tiled_pair_join(
        small_baskets,
        small_baskets.select("group", "size", F.col("item").alias("other")),
        size_threshold,
    )
    candidate_rules = materialize(
        aggregate_votes(pairs.filter(F.col("item") != F.col("other"))).filter(
            confidence >= min_confidence / 2
        )
    )
    consequents = large_baskets.select("group", F.col("item").alias("other"))
    large_basket_votes = aggregate_votes(
        join_shared_groups(candidate_rules, large_baskets.drop("item_cnt"), consequents)
    )
    rules = (
        candidate_rules.union(large_basket_votes)
        .groupBy(rule_key)
        .agg(F.sum("votes").alias("votes"), F.sum("shared").alias("shared"))
    )
    rules = rules.filter(
        (confidence >= min_confidence) & (F.col("shared") >= min_baskets)
    )
    return rules.select("item", "other", F.floor(confidence * 1_000_000)).toDF(
        "given", "productid", "confidence"
    )


def _get_popular_candidates(
    owned_products: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return enough of the most popular candidates per customer that ``k`` remain after excluding owned products."""
    required_counts = (
        owned_products.select("customerid", "owns")
        .distinct()
        .withColumn("needed", F.col("owns") + k)
    )
    # Explode in two stages so that a very large account doesn't need one huge array.
    rank_buckets = required_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "needed", F.lit(_RANK_BUCKET_SIZE)))
    )
    last_rank = F.least("needed", F.col("first") + _RANK_BUCKET_SIZE - 1)
    ranks = rank_buckets.select(
        "customerid",
        "owns",
        F.explode(F.sequence("first", last_rank)).alias("popularity"),
    )

    # The top ranks are hot keys shared by every customer, so broadcast the bounded first bucket to avoid a skewed shuffle.
    in_first_bucket = F.col("popularity") <= _RANK_BUCKET_SIZE
    top_candidates = ranks.join(
        F.broadcast(candidates.filter(in_first_bucket)), "popularity"
    )
    return top_candidates.union(
        ranks.filter(~in_first_bucket).join(candidates, "popularity")
    )
