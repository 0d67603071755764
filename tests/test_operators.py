"""Test the generic operators against brute-force results on inputs with skewed keys or groups."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import graphs, pairs, running
from tallyhouse.operators.intervals import merge_intervals
from tallyhouse.operators.joins import salted_join, with_group_size
from tallyhouse.operators.markov import expected_visits
from tallyhouse.operators.ordering import sort_with_salted_ties
from tallyhouse.operators.partners import top_cooccurring_items
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows


def generate_memberships(
    seed, num_items=40, small_groups=60, wide_sizes=(40, 36, 30, 12, 9)
):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 4) for _ in range(small_groups)] + list(wide_sizes)
    return {
        group: set(rng.sample(range(num_items), size))
        for group, size in enumerate(sizes)
    }


def make_memberships_df(spark, groups):
    return make_df(
        spark,
        "group item",
        [(group, item) for group, items in groups.items() for item in items],
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("by", [["key"], []])
def test_window_measures_match_native_window_functions(spark, by):
    rng = random.Random(0)
    keys = ["hot"] * 8 + [None] * 4 + list("abc")
    rows = [
        (rng.choice(keys), n, rng.choice([None, None, -1, n]) if n > 150 else None)
        for n in range(400)
    ]
    df = make_df(spark, "key n value", rows)
    value = F.col("value")
    window = Window.partitionBy(*by).orderBy("n")
    measures = {
        "place": (running.row_position(), F.count("*").over(window)),
        "so_far": (running.running_sum(value), F.sum(value).over(window)),
        "record": (running.running_max(value), F.max(value).over(window)),
        "total": (running.group_sum(value), F.sum(value).over(Window.partitionBy(*by))),
        "opening": (running.first(value), F.first(value).over(window)),
        "before": (running.lag_value(value), F.lag(value).over(window)),
        "after": (running.lead_value(value), F.lead(value).over(window)),
    }
    actual_df = running.with_window_measures(
        df, by, ["n"], **{name: measure for name, (measure, _) in measures.items()}
    )
    assert_rows_equal(
        actual_df,
        collect_rows(
            df.withColumns({name: native for name, (_, native) in measures.items()})
        ),
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_with_group_size_uses_aqe_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 4 = 0, id, 1)")
    )
    sized_df = with_group_size(df, "key", "size")
    assert Counter(size for _, _, size in collect_rows(sized_df)) == {
        1: 25_000,
        75_000: 75_000,
    }
    assert "skew=true" in get_physical_plan(sized_df)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_and_null_keys_without_changing_results(spark, how):
    key = F.expr("CASE id % 5 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 1 END").alias("key")
    df = spark.range(0, 20_000, numPartitions=32).select(key)
    lookup_df = make_df(
        spark,
        "key name",
        [(1, "hot"), (1, "hot again"), (5, "cold"), (None, "null"), (7, "unused")],
    )
    salted_rows = collect_rows(
        salted_join(df, lookup_df, "key", how).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_rows_equal(
        [row[:-1] for row in salted_rows], collect_rows(df.join(lookup_df, "key", how))
    )
    assert max(Counter(row[-1] for row in salted_rows).values()) < 0.35 * len(
        salted_rows
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_salted_sort_distributes_ties_across_partitions(spark):
    df = spark.range(0, 8_000, numPartitions=8).select(
        F.expr("if(id % 4 = 0, id, 1)").alias("key")
    )
    keys, partition_ids = zip(
        *collect_rows(
            sort_with_salted_ties(df, "key").withColumn("task", F.spark_partition_id())
        )
    )
    assert list(keys) == sorted(keys)
    assert max(Counter(partition_ids).values()) < 2_000


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    spans=st.lists(
        st.tuples(st.integers(-40, 40), st.sampled_from([0, 0, 1, 25])),
        min_size=1,
        max_size=12,
    )
)
def test_intervals_merge_within_max_gap(spark, spans):
    expected = []
    for start, length in sorted(spans):
        if not expected or start > expected[-1][2] + 5:
            expected.append(["key", start, start, 0])
        expected[-1][2:] = max(expected[-1][2], start + length), expected[-1][3] + 1
    df = make_df(
        spark,
        "key start end n",
        [("key", start, start + length, 1) for start, length in spans],
    )
    assert_rows_equal(merge_intervals(df, "key", "start", "end", 5, ["n"]), expected)


@pytest.mark.parametrize(
    ("wide", "min_shared", "min_jaccard"),
    [(256, 3, 0), (5, 3, 0), (5, 1, 0), (2, 2, 0.25)],
)
def test_frequent_pairs_are_exact_for_narrow_and_wide_groups(
    spark, wide, min_shared, min_jaccard
):
    groups = generate_memberships(seed=1)
    item_counts = Counter(item for items in groups.values() for item in items)
    pair_counts = Counter(
        pair
        for items in groups.values()
        for pair in itertools.combinations(sorted(items), 2)
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= min_shared
        and count >= min_jaccard * (item_counts[a] + item_counts[b] - count)
    ]
    assert expected
    assert_rows_equal(
        pairs.frequent_pairs(
            make_memberships_df(spark, groups), min_shared, min_jaccard, wide
        ),
        expected,
    )


@pytest.mark.parametrize("wide", [256, 20, 2])
def test_top_cooccurring_items_are_exact_with_null_and_negative_weights(spark, wide):
    rng = random.Random(2)
    rows = [
        (
            f"g{group}",
            item,
            rng.choice([None, None, -9, 0, 1, 2, 5]),
            rng.random() < 0.8,
        )
        for group, items in generate_memberships(seed=2).items()
        for item in items
    ]
    weights = defaultdict(lambda: defaultdict(list))
    for (group, item, _, is_anchor), (
        other_group,
        other,
        weight,
        _,
    ) in itertools.product(rows, rows):
        if is_anchor and group == other_group and item != other:
            weights[item][other].append(weight)
    expected = []
    for item, neighbors in weights.items():
        sums = {
            other: None if set(values) == {None} else sum(filter(None, values))
            for other, values in neighbors.items()
        }
        top_items = sorted(
            sums, key=lambda other: (sums[other] is None, -(sums[other] or 0), other)
        )[:3]
        expected += [
            (item, other, sums[other], len(neighbors[other]), rank)
            for rank, other in enumerate(top_items, 1)
        ]
    assert_rows_equal(
        top_cooccurring_items(
            make_df(spark, "group item weight is_anchor", rows), 3, wide
        ),
        expected,
    )


def test_group_with_billions_of_pairs_is_never_expanded(spark):
    wide_group_df = spark.range(100_000).select(
        F.lit(-1).cast("long").alias("group"), F.col("id").alias("item")
    )
    members = make_memberships_df(spark, {1: {1, 2}, 2: {1, 2, 3}}).union(wide_group_df)
    assert_rows_equal(pairs.frequent_pairs(members, 3), [(1, 2, 3, 3, 3)])
    top_items = top_cooccurring_items(
        members.withColumns({"weight": F.lit(1), "is_anchor": F.lit(True)}), 1
    )
    assert_rows_equal(top_items.groupBy("other").count(), [(0, 99_996), (1, 3), (2, 1)])


def test_partially_overlapping_wide_groups_do_not_materialize_pairs(
    spark, scratch_rows
):
    incidence = np.random.default_rng(0).random((20, 1200)) < 0.5
    members = make_df(
        spark,
        "group item weight is_anchor",
        [(*cell, 1, True) for cell in np.argwhere(incidence).tolist()],
    )
    pair_counts = incidence.T.astype(int) @ incidence * (1 - np.eye(1200, dtype=int))
    top_items = np.argsort(-pair_counts, axis=1, kind="stable")[:, :5].tolist()
    expected = [
        (a, b, *[int(pair_counts[a, b])] * 2, rank)
        for a in range(1200)
        for rank, b in enumerate(top_items[a], 1)
    ]
    assert (
        scratch_rows(
            lambda: assert_rows_equal(top_cooccurring_items(members, 5), expected)
        )
        < 5 * incidence.sum()
    )


@pytest.mark.parametrize(
    ("wide", "min_shared", "min_jaccard"), [(5, 3, 0.3), (5, 2, 0.45)]
)
def test_similarity_edges_match_brute_force_connectivity_and_degrees(
    spark, wide, min_shared, min_jaccard
):
    groups = generate_memberships(seed=5, small_groups=50)
    item_counts = Counter(item for items in groups.values() for item in items)
    pair_counts = Counter(
        pair
        for items in groups.values()
        for pair in itertools.combinations(sorted(items), 2)
    )
    jaccard = {
        (a, b): count / (item_counts[a] + item_counts[b] - count)
        for (a, b), count in pair_counts.items()
    }
    similar_pairs = [
        pair
        for pair, count in pair_counts.items()
        if count >= min_shared and jaccard[pair] >= min_jaccard
    ]

    def compute_reachability(edges):
        adjacency = np.eye(40)
        adjacency[tuple(np.transpose(edges))] = 1
        return np.linalg.matrix_power(adjacency + adjacency.T, 40) > 0

    edges, degrees = pairs.build_similarity_edges(
        make_memberships_df(spark, groups), min_shared, min_jaccard, wide
    )
    assert_rows_equal(
        degrees, Counter(item for pair in similar_pairs for item in pair).items()
    )
    assert (
        compute_reachability(collect_rows(edges)) == compute_reachability(similar_pairs)
    ).all()


def test_items_with_identical_wide_groups_do_not_materialize_pairs(spark, scratch_rows):
    members = make_memberships_df(
        spark,
        dict.fromkeys(range(3), range(1200))
        | {3 + item: {item} for item in range(1200)},
    )
    expected = [(item, 1199) for item in range(1200)]
    assert (
        scratch_rows(
            lambda: assert_rows_equal(
                pairs.build_similarity_edges(members, 3, 0.2)[1], expected
            )
        )
        < 2 * members.count()
    )


def test_long_markov_chain_materializes_rows_linear_in_transitions(spark, scratch_rows):
    size = 5000
    p_forward = 0.5
    p_back = 0.4
    p_goal = 0.05
    transitions = [
        (str(n), str((n + step) % size), prob)
        for n in range(size)
        for step, prob in ((1, p_forward), (-1, p_back))
    ]
    transitions += [(str(n), "goal", p_goal) for n in range(size)]
    states = make_df(spark, "state", zip(map(str, range(size))))
    # On a long cycle, the expected visits match those of a random walk on an infinite line.
    expected = [
        (
            str(n),
            (1 - 4 * p_forward * p_back) ** -0.5,
            p_goal / (1 - p_forward - p_back),
        )
        for n in range(size)
    ]

    def check_expected_visits():
        assert_rows_equal(
            expected_visits(
                make_df(spark, "row col value", transitions), states, "goal"
            ),
            expected,
        )

    assert scratch_rows(check_expected_visits) < 15 * len(transitions)


def test_frequent_pairs_are_exact_when_min_jaccard_prunes_wide_groups(spark):
    wide_groups = {group: {1, 2, 3, 4} for group in range(4)}
    singletons = {
        100 * item + n: {item}
        for item, count in [(1, 8), (2, 8), (3, 9), (4, 30)]
        for n in range(count)
    }
    assert_rows_equal(
        pairs.frequent_pairs(
            make_memberships_df(spark, wide_groups | singletons),
            2,
            min_jaccard=0.2,
            wide=2,
        ),
        [(1, 2, 12, 12, 4)],
    )


def test_connected_components_of_long_shuffled_chains_and_a_clique(spark):
    nodes = random.Random(3).sample(range(-200, 200), 330)
    chains = [nodes[:200], sorted(nodes[200:320]), nodes[320:322]]
    clique = nodes[322:]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)] + list(
        itertools.combinations(clique, 2)
    )
    components = graphs.connected_components(
        make_df(spark, "low high", map(sorted, edges))
    )
    assert_rows_equal(
        components,
        [
            (node, min(component))
            for component in [*chains, clique]
            for node in component
        ],
    )


def test_hop_counts_are_shortest_path_lengths(spark):
    members = make_memberships_df(
        spark, {0: "ab", 1: "bc", 2: "cd", 3: "def", 4: "bd", 5: "fg", 6: "xy"}
    )
    assert_rows_equal(
        graphs.shortest_hops_from(members, "a"), zip("abcdefg", [0, 1, 2, 2, 3, 3, 4])
    )
    assert_rows_equal(graphs.shortest_hops_from(members, "unknown"), [])


def test_pagerank_matches_exact_solution_within_tolerance(spark):
    groups = generate_memberships(seed=4, wide_sizes=[25]) | {
        100: {40, 41},
        101: {41, 42},
        102: {43},
    }
    adjacency = np.zeros((44, 44))
    for items in groups.values():
        for pair in itertools.permutations(items, 2):
            adjacency[pair] += 1
    non_isolated = np.flatnonzero(adjacency.sum(axis=0))
    adjacency = adjacency[np.ix_(non_isolated, non_isolated)]
    exact = np.linalg.solve(
        np.eye(len(non_isolated)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(non_isolated), 0.15),
    )

    items, weighted_degrees, scores = zip(
        *sorted(
            collect_rows(
                graphs.shared_group_pagerank(make_memberships_df(spark, groups))
            )
        )
    )
    assert (list(items), list(weighted_degrees)) == (
        list(non_isolated),
        list(adjacency.sum(axis=0)),
    )
    assert scores == pytest.approx(exact / len(non_isolated), rel=5e-4)
    assert sum(scores) == pytest.approx(1)
