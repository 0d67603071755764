"""Exact item co-occurrence counts that avoid expanding very large groups into all of their pairs.

The input has one row per distinct ``group`` and ``item``, such as an order and a product. Narrow groups (up to ``wide``
items) produce a bounded number of pairs per row. Wide groups are handled by a separate algorithm that is also exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    get_shuffle_partitions,
    skew_aware_join,
    with_group_size,
)
from tallyhouse.operators.ordering import top_k_rows
from tallyhouse.sources.scratch import materialize

WIDE_GROUP_THRESHOLD = 256

# Skipping fewer groups never affects the result, and a constant lets Spark apply the per-item limit before the shuffle.
_MAX_SKIPPED_GROUPS = 500

_PAIR_COLUMNS = ["item", "other", "item_cnt", "other_cnt"]


def frequent_pairs(
    memberships: DataFrame,
    min_shared: int,
    min_jaccard: float = 0.0,
    wide: int = WIDE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return the pairs ``item < other`` that co-occur in at least ``min_shared`` groups.

    The Jaccard similarity of the two items' group sets must also be at least ``min_jaccard``. The result includes the
    co-occurrence count (``shared``) and each item's group count (``item_cnt`` and ``other_cnt``).

    Wide groups are handled by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). If a pair must share n
    groups, the smallest of them can't be among either item's n - 1 largest. Each item therefore skips those groups
    during candidate generation, and they are looked up afterwards only for the candidate pairs.
    """
    return _find_similar_pairs(
        _with_group_sizes(_filter_frequent_members(memberships, min_shared)),
        min_shared,
        min_jaccard,
        wide,
    )


def build_similarity_edges(
    memberships: DataFrame,
    min_shared: int,
    min_jaccard: float,
    wide: int = WIDE_GROUP_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Build the graph of :func:`frequent_pairs` without enumerating pairs that qualify through wide groups alone.

    Returns edges ``low < high`` with the same connected components as the pairs, and each paired ``item`` with its
    degree (``partners``). Items with the same wide groups and the same total group count form an equivalence class:
    they behave identically with respect to wide groups, so only one representative per class is processed there.
    """
    memberships = _with_group_sizes(_filter_frequent_members(memberships, min_shared))
    is_similar = _meets_thresholds(min_shared, min_jaccard)
    wide_memberships = memberships.filter(F.col("size") > wide).drop("size")
    class_keys = ["item_cnt", "shared", "groups"]
    items = wide_memberships.groupBy("item", "item_cnt").agg(
        F.count("*").alias("shared"), group_set_hash().alias("groups")
    )
    classes = items.groupBy(class_keys).agg(
        F.min("item").alias("first"), F.count("*").alias("twins")
    )
    items = materialize(skew_aware_join(items, classes, class_keys))
    representatives = items.filter(F.col("item") == F.col("first"))

    representative_memberships = _with_group_sizes(
        skew_aware_join(wide_memberships, representatives.select("item"), "item")
    )
    inter_class = symmetrize_pairs(
        _find_similar_pairs(representative_memberships, min_shared, min_jaccard, wide)
    ).select("item", "other")
    intra_class = representatives.withColumn("other_cnt", F.col("item_cnt")).filter(
        is_similar & (F.col("twins") > 1)
    )
    class_edges = materialize(
        inter_class.union(intra_class.select("item", "item")).toDF("first", "other")
    )
    neighbour_count = F.col("twins") - (F.col("first") == F.col("other")).cast("int")
    adjacent_classes = class_edges.join(
        representatives.select(F.col("item").alias("other"), "twins"), "other"
    )
    wide_degrees = skew_aware_join(
        items,
        adjacent_classes.groupBy("first").agg(F.sum(neighbour_count).alias("partners")),
        "first",
    )

    # Every remaining pair must share a narrow group, which bounds the number of candidates.
    narrow_pairs = materialize(
        _count_pairs(memberships.filter(F.col("size") <= wide), min_jaccard, wide)
    )
    wide_lookup = wide_memberships.select("group", "item")
    wide_counts = join_shared_groups(
        narrow_pairs, wide_lookup, wide_lookup.toDF("group", "other")
    ).groupBy(*_PAIR_COLUMNS)
    wide_counts = wide_counts.agg(F.count("*").alias("shared")).select(
        *_PAIR_COLUMNS, "shared", is_similar.alias("counted")
    )
    pairs = (
        narrow_pairs.withColumn("counted", F.lit(False))
        .unionByName(wide_counts)
        .groupBy(*_PAIR_COLUMNS)
    )
    pairs = pairs.agg(
        F.sum("shared").alias("shared"), F.bool_or("counted").alias("counted")
    )
    pairs = materialize(pairs.filter(is_similar & ~F.col("counted")))

    edges = (
        pairs.select("item", "other")
        .union(class_edges)
        .union(wide_degrees.select("first", "item"))
    )
    partial_degrees = wide_degrees.select("item", "partners").union(
        symmetrize_pairs(pairs).select("item", F.lit(1))
    )
    return (
        materialize(
            edges.toDF("low", "high").filter(F.col("low") < F.col("high")).distinct()
        ),
        partial_degrees.groupBy("item").agg(F.sum("partners").alias("partners")),
    )


def group_set_hash() -> Column:
    """Aggregate distinct ``group`` values into an order-independent 128-bit hash."""
    return F.concat_ws(
        " ", *(F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in range(2))
    )


def join_shared_groups(
    pairs: DataFrame, item_groups: DataFrame, other_groups: DataFrame
) -> DataFrame:
    """Return a row per pair and ``group`` that has its ``item`` in ``item_groups`` and ``other`` in ``other_groups``."""
    return skew_aware_join(
        skew_aware_join(pairs, item_groups, "item"), other_groups, ["group", "other"]
    )


def _filter_frequent_members(memberships: DataFrame, min_shared: int) -> DataFrame:
    return with_group_size(memberships, "item", "item_cnt").filter(
        F.col("item_cnt") >= min_shared
    )


def _with_group_sizes(memberships: DataFrame) -> DataFrame:
    return materialize(
        with_group_size(memberships, "group", "size").filter(F.col("size") > 1)
    )


def _meets_thresholds(min_shared: int, min_jaccard: float) -> Column:
    union_size = F.col("item_cnt") + F.col("other_cnt") - F.col("shared")
    return (F.col("shared") >= min_shared) & (
        F.col("shared") / union_size >= min_jaccard
    )


def _find_similar_pairs(
    memberships: DataFrame, min_shared: int, min_jaccard: float, wide: int
) -> DataFrame:
    if max_group_size(memberships) <= wide:
        pairs = _count_pairs(memberships, min_jaccard, wide)
    else:
        wide_memberships = memberships.filter(F.col("size") > wide)
        largest_groups = top_k_rows(
            wide_memberships,
            [F.desc("size"), "group"],
            _MAX_SKIPPED_GROUPS,
            by=["item"],
        )
        is_skippable = (F.col("rk") < min_shared) | (
            F.col("rk") / F.col("item_cnt") < min_jaccard
        )
        skipped_memberships = materialize(
            largest_groups.filter(is_skippable).select("group", "item")
        )
        prefix_memberships = memberships.drop("size").join(
            skipped_memberships, ["group", "item"], "left_anti"
        )
        candidates = materialize(
            _count_pairs(
                with_group_size(prefix_memberships, "group", "size"), min_jaccard, wide
            )
        )
        pairs = _add_skipped_groups(
            candidates, skipped_memberships, wide_memberships.select("group", "item")
        )
    return pairs.filter(_meets_thresholds(min_shared, min_jaccard))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row of :func:`frequent_pairs` twice: unchanged, and with ``item`` and ``other`` swapped."""
    swapped_cols = ["other", "item", "other_cnt", "item_cnt"]
    reversed_pair = F.struct(
        *(
            F.col(source).alias(target)
            for source, target in zip(swapped_cols, _PAIR_COLUMNS)
        )
    )
    return pairs.select(
        F.inline(F.array(F.struct(*_PAIR_COLUMNS), reversed_pair)), "shared"
    )


def max_group_size(memberships: DataFrame) -> int:
    """Return the maximum ``size``, or 0 if there are no rows."""
    return memberships.agg(F.max("size")).first()[0] or 0


def tiled_pair_join(items: DataFrame, others: DataFrame, wide: int) -> DataFrame:
    """Join ``item`` to ``other`` within each group, split into tiles of about ``wide`` items for parallelism."""
    num_tiles = F.ceil(F.col("size") / wide)
    items = items.withColumn("tile", F.pmod(F.xxhash64("item"), num_tiles)).drop("size")
    others = others.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).drop("size")
    # The join multiplies rows, so repartition even when its input is small enough for one task.
    num_partitions = get_shuffle_partitions(items.sparkSession)
    return items.repartition(num_partitions, "group", "tile").join(
        others.repartition(num_partitions, "group", "tile"), ["group", "tile"]
    )


def _count_pairs(memberships: DataFrame, min_jaccard: float, wide: int) -> DataFrame:
    others = memberships.withColumnsRenamed({"item": "other", "item_cnt": "other_cnt"})
    jaccard_upper_bound = F.least("item_cnt", "other_cnt") / F.greatest(
        "item_cnt", "other_cnt"
    )
    return (
        tiled_pair_join(memberships, others, wide)
        .filter((F.col("item") < F.col("other")) & (jaccard_upper_bound >= min_jaccard))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _add_skipped_groups(
    pairs: DataFrame, skipped_memberships: DataFrame, wide_memberships: DataFrame
) -> DataFrame:
    """Add to each pair's ``shared`` count the groups that contain both items but were skipped for at least one."""

    def find_skipped_groups(item_col: str, partner_col: str) -> DataFrame:
        skipped = pairs.select(*_PAIR_COLUMNS).join(
            skipped_memberships.withColumnRenamed("item", item_col), item_col
        )
        shared = skipped.join(
            wide_memberships.withColumnRenamed("item", partner_col),
            ["group", partner_col],
            "left_semi",
        )
        return shared.select(*_PAIR_COLUMNS, "group")

    skipped = (
        find_skipped_groups("item", "other")
        .union(find_skipped_groups("other", "item"))
        .distinct()
    )
    increments = skipped.select(*_PAIR_COLUMNS, F.lit(1).alias("shared"))
    return (
        pairs.unionByName(increments)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
