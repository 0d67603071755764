"""Iterative graph algorithms. Each step is checkpointed to shared storage, so losing an executor costs at most one step.

Where items are connected by a shared group (such as an order or a visitor), the input has one row per distinct
``group`` and ``item``. Traversing this bipartite graph is linear in those rows; item-to-item edges are never
materialized.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join, with_group_size
from tallyhouse.sources.scratch import (
    IterationCheckpointer,
    materialize,
    new_scratch_path,
)


def shortest_hops_from(memberships: DataFrame, source: object) -> DataFrame:
    """Return each ``item`` reachable from ``source`` via shared groups, with its breadth-first distance in ``hops``."""
    spark = memberships.sparkSession
    schema = memberships.select("item").schema
    levels_path = new_scratch_path(spark, "levels")
    frontier = memberships.filter(F.col("item") == source).select("item").distinct()
    previous_level = memberships.select("item").limit(0)
    for hops in itertools.count():
        frontier.write.parquet(f"{levels_path}/hops={hops}")
        level = spark.read.schema(schema).parquet(f"{levels_path}/hops={hops}")
        if level.isEmpty():
            return spark.read.schema(schema).parquet(levels_path)
        groups = memberships.join(level, "item", "left_semi").select("group").distinct()
        neighbours = (
            skew_aware_join(memberships, groups, "group", "left_semi")
            .select("item")
            .distinct()
        )
        # The graph is undirected, so any visited neighbour must be in one of the last two levels.
        frontier = neighbours.join(level.union(previous_level), "item", "left_anti")
        previous_level = level


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. Edges must satisfy ``low < high``.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014). The edge count never increases,
    and a path of length n converges in about log2(n) iterations.
    """
    checkpointer = IterationCheckpointer()
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(checkpointer.store(_large_star(edges))))
    roots = edges.select("low", "low").distinct()
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if the neighbour is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = skew_aware_join(edges, min_neighbours, "low", "left")
    return joined.select(F.coalesce("least", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_aware_join(edges, min_neighbours, "high")
        .select(F.col("least").alias("low"), new_high.alias("high"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()


def shared_group_pagerank(
    memberships: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    max_iterations: int = 200,
) -> DataFrame:
    """Compute weighted PageRank, where an edge's weight is the number of groups its two items share.

    Returns each non-isolated ``item`` with its weighted degree (``strength``) and ``score``. Scores sum to 1.

    The graph is undirected, so ``flow = score / strength`` solves a positive definite system, for which the conjugate
    gradient method needs far fewer passes than power iteration. It stops when no item's residual exceeds
    ``tolerance`` times the per-item restart probability, which bounds each score's relative error by ``tolerance``.
    """
    memberships = materialize(
        with_group_size(memberships, "group", "size").filter(F.col("size") > 1)
    )
    items = memberships.groupBy("item").agg(
        F.sum(F.col("size") - 1).alias("strength"), F.count("*").alias("groups")
    )
    items = materialize(items)
    num_items, total_strength = items.agg(F.count("*"), F.sum("strength")).first()
    if not num_items:
        return items.select("item", "strength", F.lit(0.0).alias("score"))

    strength = F.col("strength")
    residual = F.col("residual")
    direction = F.col("direction")
    restart_prob = (1 - damping) / num_items
    state = items.withColumns(
        {
            "flow": F.lit(1 / total_strength),
            "residual": restart_prob - (1 - damping) * strength / total_strength,
            "direction": F.lit(0.0),
        }
    )
    checkpointer = IterationCheckpointer()
    previous_norm = float("inf")
    for _ in range(max_iterations):
        norm, max_residual = state.agg(
            F.sum(residual * residual / strength), F.max(F.abs(residual))
        ).first()
        if max_residual <= tolerance * restart_prob:
            return state.select(
                "item", "strength", (F.col("flow") * strength).alias("score")
            )
        state = state.withColumn(
            "direction", residual / strength + norm / previous_norm * direction
        )
        state = checkpointer.store(_with_matvec_product(state, memberships, damping))
        step_size = norm / state.agg(F.sum(direction * F.col("response"))).first()[0]
        state = state.withColumns(
            {
                "flow": F.col("flow") + step_size * direction,
                "residual": residual - step_size * F.col("response"),
            }
        )
        previous_norm = norm
    raise ArithmeticError(f"PageRank did not converge in {max_iterations} steps")


def _with_matvec_product(
    state: DataFrame, memberships: DataFrame, damping: float
) -> DataFrame:
    """Set ``response`` to ``strength * direction`` minus the damped, weighted sum of the neighbours' directions."""
    group_sums = (
        memberships.join(state, "item")
        .groupBy("group")
        .agg(F.sum("direction").alias("total"))
    )
    item_sums = (
        skew_aware_join(memberships, group_sums, "group")
        .groupBy("item")
        .agg(F.sum("total").alias("around"))
    )
    neighbour_sum = F.col("around") - F.col("groups") * F.col("direction")
    product = F.col("strength") * F.col("direction") - damping * neighbour_sum
    return state.join(item_sums, "item").withColumn("response", product).drop("around")
