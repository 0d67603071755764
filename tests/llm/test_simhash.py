"""Tests for SimHash grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyhouse.llm.bit_slices import find_hamming_pairs
from tallyhouse.llm.queries import simhash_groups
from tallyhouse.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_docs_df,
    ascii_lower,
    generate_text,
    with_edge_case_rows,
    split_words,
    write_corpus,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1)
    ).tolist()


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_near_duplicates(seed, count, bit_positions):
    """Generate distinct fingerprints by flipping a few of the given bits in earlier fingerprints."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64), 0, 2**64 - 1]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 4)))
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_hamming_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = np.random.default_rng(0).choice(
        generate_near_duplicates(radius, 500, range(64)), 700
    )
    bounds = np.array([0, 1, 3, 64, 128, 130, 450, 700])
    bucket_ids = np.repeat(range(7), np.diff(bounds))
    expected = [
        pair
        for pair in brute_force_close_pairs(fingerprints, radius)
        if bucket_ids[pair[0]] == bucket_ids[pair[1]]
    ]
    actual = [
        list(pair)
        for batch in find_hamming_pairs(fingerprints, bounds, radius)
        for pair in zip(*batch)
    ]
    assert expected and sorted(actual) == expected


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 40), (3, 4096)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, configure, radius, bucket_limit
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    fingerprints = generate_near_duplicates(0, 600, [*range(20), 40, 63])
    nodes = fingerprints.view(np.int64).tolist()
    edges = collect_rows(
        build_fingerprint_edges(
            spark.createDataFrame(pa.table({"fingerprint": nodes})),
            radius,
            bucket_limit,
        )
    )
    expected = [
        (nodes[left], nodes[right])
        for left, right in brute_force_close_pairs(fingerprints, radius)
    ]
    assert all(low < high for low, high in edges) and reference_components(
        nodes, edges
    ) == reference_components(nodes, expected)


def test_query_matches_brute_force_on_chained_edits_and_edge_case_rows(spark, tmp_path):
    words = split_words(generate_text(0, 700))
    texts = [" ".join(words[start : start + 500]) for start in range(0, 200, 2)]
    docs = with_edge_case_rows(
        [
            *texts,
            texts[7].upper(),
            "two words",
            "a b c d",
            "a " * 70_000,
            generate_text(1, 200_000),
        ]
    )
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    groups = reference_components(
        range(len(docs)), brute_force_close_pairs(fingerprints, 2)
    )
    min_doc_ids = [
        min({docs[member][0] for member in group} - {None}, default=None)
        for group in groups.values()
    ]
    assert (
        max(
            len({fingerprints[member] for member in group}) for group in groups.values()
        )
        > 3
    )
    expected = [
        (doc[0], f"{fingerprint:016x}", min_doc_id)
        for doc, fingerprint, min_doc_id in zip(docs, fingerprints, min_doc_ids)
    ]
    assert_rows_equal(simhash_groups(spark, write_corpus(tmp_path, docs)), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    colliding_columns = "order root fingerprint"
    docs = [
        (4, text_a.upper()),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (2, text_b),
        *[(None, text_c)] * 2,
        (8, ""),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, docs, colliding_columns))
    assert_rows_equal(
        deduplicated_df,
        [
            (*doc, *colliding_columns.split())
            for doc in [(2, text_a), (2, text_b), (None, text_c), (7, None)]
        ],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_deduplication_shuffles_text_once(spark, configure, tmp_path):
    def count_text_shuffles(node):
        child_shuffles = sum(
            count_text_shuffles(node.children().apply(i))
            for i in range(node.children().size())
        )
        return child_shuffles + (
            node.nodeName() == "Exchange" and "string" in node.schema().simpleString()
        )

    configure({"spark.sql.adaptive.enabled": "false"})
    docs_df = spark.read.parquet(
        write_corpus(tmp_path, [(1, "a b"), (2, "A B"), (3, "c")])
        + "/documents.parquet"
    )
    assert (
        count_text_shuffles(
            drop_near_duplicates(docs_df)._jdf.queryExecution().executedPlan()
        )
        == 1
    )
