"""Top-k co-occurring items by total weight in shared groups, without generating every pair in wide groups.

Input is one row per distinct ``group`` and ``item``, as in :mod:`tallyhouse.operators.pairs`.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    get_shuffle_partitions,
    skew_aware_join,
    with_group_size,
)
from tallyhouse.operators.ordering import top_k_rows
from tallyhouse.operators.pairs import (
    WIDE_GROUP_THRESHOLD,
    group_set_hash,
    join_shared_groups,
    tiled_pair_join,
    max_group_size,
)
from tallyhouse.operators.running import row_position, with_window_measures
from tallyhouse.sources.scratch import materialize


def top_cooccurring_items(
    members: DataFrame, k: int, wide_threshold: int = WIDE_GROUP_THRESHOLD
) -> DataFrame:
    """Return each ``item``'s top ``k`` ``other`` items by total weight across the groups where it ``is_anchor``.

    ``members`` also has an integer ``weight``, which may be null or negative. The result has the summed ``weight``,
    the number of ``shared`` groups and the rank ``rk``. Null weights sort last and ties go to the smaller item.

    Groups of up to ``wide_threshold`` items produce a bounded number of pairs per row. Each of an anchor's top ``k``
    partners either appears in those pairs or is near the top of the ranking computed from its wide groups alone.
    """
    members = materialize(
        with_group_size(materialize(members), "group", "size").filter(F.col("size") > 1)
    )
    narrow = members.filter(F.col("size") <= wide_threshold)
    wide = members.filter(F.col("size") > wide_threshold).drop("size")
    pairs = _summed(
        tiled_pair_join(*_split_anchors_and_partners(narrow), wide_threshold).filter(
            F.col("item") != F.col("other")
        )
    )
    if max_group_size(members) > wide_threshold:
        pairs, (anchors, partners) = materialize(pairs), _split_anchors_and_partners(
            wide
        )
        # Fetch extra candidates to allow for the anchor itself and for every partner demoted by a negative weight.
        negative_counts = pairs.filter(F.col("weight") < 0).groupBy("item").count()
        depths = (
            anchors.groupBy("item")
            .agg(group_set_hash().alias("groups"))
            .join(negative_counts, "item", "left")
        )
        depths = materialize(
            depths.select(
                "item", "groups", (k + 1 + F.zeroifnull("count")).alias("depth")
            )
        )
        top_wide = skew_aware_join(
            depths,
            _top_wide_group_candidates(anchors, partners, depths, 4 * wide_threshold),
            "groups",
        )
        top_wide = top_wide.filter(
            (F.col("place") <= F.col("depth")) & (F.col("item") != F.col("other"))
        )
        candidates = (
            top_wide.select("item", "other")
            .union(pairs.select("item", "other"))
            .distinct()
        )
        pairs = _summed(
            pairs.unionByName(
                join_shared_groups(candidates, anchors, partners).drop("group")
            )
        )
    return top_k_rows(pairs, [F.desc("weight"), "other"], k, by=["item"])


def _split_anchors_and_partners(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the two sides of the pair join: the anchor rows, and all rows as partners."""
    partners = (
        members.drop("is_anchor")
        .withColumnRenamed("item", "other")
        .withColumn("shared", F.lit(1))
    )
    return members.filter("is_anchor").drop("weight", "is_anchor"), partners


def _summed(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item", "other").agg(
        F.sum("weight").alias("weight"), F.sum("shared").alias("shared")
    )


def _top_wide_group_candidates(
    anchors: DataFrame, partners: DataFrame, depths: DataFrame, tile_size: int
) -> DataFrame:
    """Return the top ``other`` items and their rank (``place``) for each distinct set of an anchor's wide ``groups``.

    The sum of a partner's positive weights is an upper bound on its score for any group set. Partners are sorted by
    that bound and split into tiles. Every group set is scored against the first tile, and the remaining tiles are
    pruned unless they could displace one of its top candidates.
    """
    group_sets = materialize(
        depths.groupBy("groups").agg(
            F.min("item").alias("item"), F.max("depth").alias("depth")
        )
    )
    bucket = F.pmod(
        F.xxhash64("groups"), F.lit(max(1, math.ceil(group_sets.count() / tile_size)))
    )
    probes = skew_aware_join(anchors, group_sets, "item").select(
        "groups", "depth", "group", bucket.alias("lane")
    )

    bounds = partners.groupBy("other").agg(
        (-F.sum(F.greatest("weight", F.lit(0)))).alias("loss")
    )
    ranked = with_window_measures(bounds, [], ["loss", "other"], rank=row_position())
    ranked = ranked.select(
        "other", "loss", F.ceil(F.col("rank") / tile_size).alias("tile")
    )
    tiled_partners = materialize(skew_aware_join(partners, ranked, "other"))
    tile_bounds = tiled_partners.groupBy("group", "tile").agg(
        F.min(F.struct("loss", "other")).alias("best_possible")
    )

    first_pass = materialize(
        _score_tiles(probes.withColumn("tile", F.lit(1).cast("long")), tiled_partners)
    )
    cutoff_rows = first_pass.filter(
        (F.col("place") == F.col("depth")) & F.col("weight").isNotNull()
    )
    cutoffs = cutoff_rows.select(
        "groups", F.struct((-F.col("weight")).alias("loss"), "other").alias("bar")
    )
    remaining = skew_aware_join(
        skew_aware_join(probes, cutoffs, "groups", "left"),
        tile_bounds.filter(F.col("tile") > 1),
        "group",
    )
    remaining = remaining.filter(
        F.col("bar").isNull() | (F.col("best_possible") < F.col("bar"))
    )
    scored = first_pass.unionByName(
        _score_tiles(remaining.drop("bar", "best_possible"), tiled_partners)
    )
    rank = F.row_number().over(
        Window.partitionBy("groups").orderBy(F.desc("weight"), "other")
    )
    return (
        scored.withColumn("place", rank)
        .filter(F.col("place") <= F.col("depth"))
        .select("groups", "other", "place")
    )


def _score_tiles(probes: DataFrame, tiled_partners: DataFrame) -> DataFrame:
    """Score each bucket (``lane``) of group sets against each partner ``tile``; keep the top ``depth`` per set."""

    # Closures are serialized with the job, so the executors don't need this package installed.
    def score_tile(sets: pa.Table, partners: pa.Table) -> pa.Table:
        set_ids = pc.unique(sets["groups"])
        partner_ids = pc.unique(partners["other"]).sort()
        group_ids = pc.unique(sets["group"])
        rows = pc.index_in(sets["groups"], set_ids).to_numpy()
        cols = pc.index_in(partners["other"], partner_ids).to_numpy()
        weights = partners["weight"].fill_null(0).to_numpy()
        has_weight = partners["weight"].is_valid().to_numpy()

        def split_indices_by_group(table: pa.Table) -> list[np.ndarray]:
            codes = pc.index_in(table["group"], group_ids).to_numpy()
            return np.split(
                np.argsort(codes),
                np.cumsum(np.bincount(codes, minlength=len(group_ids)))[:-1],
            )

        # Sort priority: 2 if the partner has a non-null weight, 1 if all its weights are null, 0 if it shares no group.
        sums, priority = np.zeros((2, len(set_ids), len(partner_ids)), np.int64)
        for set_idx, partner_idx in zip(
            split_indices_by_group(sets), split_indices_by_group(partners)
        ):
            cells = np.ix_(rows[set_idx], cols[partner_idx])
            sums[cells] += weights[partner_idx]
            priority[cells] = np.maximum(priority[cells], 1 + has_weight[partner_idx])
        depths = np.zeros(len(set_ids), np.int64)
        depths[rows] = sets["depth"].to_numpy()
        row, rank = np.nonzero(
            np.arange(len(partner_ids))
            < np.minimum(depths, (priority > 0).sum(axis=1))[:, None]
        )
        col = np.lexsort([-sums, -priority])[row, rank]
        result = {
            "groups": set_ids.take(row),
            "depth": depths[row],
            "place": rank + 1,
            "other": partner_ids.take(col),
        }
        return pa.table(
            {**result, "weight": pa.array(sums[row, col], mask=priority[row, col] == 1)}
        )

    matched = skew_aware_join(
        tiled_partners,
        probes.select("group", "tile", "lane").distinct(),
        ["group", "tile"],
    )
    schema = f"groups string, depth long, place long, other {dict(tiled_partners.dtypes)['other']}, weight long"
    # Scoring is expensive relative to its input size, so repartition explicitly to parallelize even small inputs.
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    keys = ["lane", "tile"]
    sets_df = probes.select(
        *(F.col(name).alias(name) for name in probes.columns)
    ).repartition(num_partitions, *keys)
    partners_df = matched.select("group", "other", "weight", *keys).repartition(
        num_partitions, *keys
    )
    return (
        sets_df.groupBy(*keys)
        .cogroup(partners_df.groupBy(*keys))
        .applyInArrow(score_tile, schema)
    )
