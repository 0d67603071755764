"""Tests for column generation against known optima, and for lossless round trips through sequence packing."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.cutting_stock import (
    filled,
    select_bins_to_repack,
    solve_cutting_stock,
)
from tallyhouse.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_chunks,
)
from tallyhouse.llm.queries import packed_sequences
from tallyhouse.llm.settings import packing_tokenization
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_docs_df,
    ids_crc32,
    reference_token_ids,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


def check_sequence_lengths(packed_df):
    """Assert that sequence IDs and chunk offsets are contiguous from 0, and return each sequence's token count."""
    sequence_lengths = []
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        sequence_lengths += [0] * (offset == 0)
        assert (sequence_id, offset) == (
            len(sequence_lengths) - 1,
            sequence_lengths[-1],
        )
        sequence_lengths[-1] += length
    return sequence_lengths


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_covers_histogram_exactly(histogram):
    packed_counts = Counter()
    for pattern, num_bins in solve_cutting_stock(histogram, 60).items():
        assert sum(length * count for length, count in pattern) <= 60
        packed_counts.update({length: count * num_bins for length, count in pattern})
    assert packed_counts == histogram


def test_column_generation_finds_optimum_on_greedy_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert solve_cutting_stock(histogram, 100, pricings=0).total() == 11_000
    assert solve_cutting_stock(histogram, 100) == {
        ((51, 1), (26, 1), (23, 1)): 6000,
        ((27, 2), (23, 2)): 3000,
    }


def test_plan_is_near_optimal_when_perfect_packing_exists():
    rng, histogram = random.Random(0), Counter()
    for _ in range(20_000):
        first_length = rng.randint(70, 95)
        second_length = rng.randint(70, 95)
        histogram.update(
            [first_length, second_length, 256 - first_length - second_length]
        )
    assert (
        solve_cutting_stock(histogram, 256).total()
        <= 20_020
        < 21_000
        < solve_cutting_stock(histogram, 256, pricings=0).total()
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**9)),
    st.sampled_from([0, 0.01, 0.2]),
)
def test_repacks_only_enough_bins_to_meet_max_excess(histogram, max_excess):
    def bin_lower_bound(bins):
        return math.ceil(
            sum(filled(pattern) * num_bins for pattern, num_bins in bins.items()) / 60
        )

    plan = solve_cutting_stock(histogram, 60)
    bins_to_repack = select_bins_to_repack(plan, 60, max_excess)
    max_bins = bin_lower_bound(plan) + int(max_excess * bin_lower_bound(plan))
    assert bins_to_repack <= plan and bool(bins_to_repack) == (plan.total() > max_bins)
    assert (plan - bins_to_repack).total() + bin_lower_bound(bins_to_repack) == min(
        plan.total(), max_bins
    )


def test_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError, match="between 1 and 10"):
        solve_cutting_stock({11: 1}, 10)


@pytest.mark.usefixtures("like_a_cluster")
def test_packs_each_token_exactly_once_with_minimal_padding(spark, tmp_path):
    texts = [generate_text(i, 7 * i) for i in range(150)] + [
        "a " * 2047,
        "a " * 2048,
        generate_text(0, 200_000),
    ]
    docs = with_edge_case_rows(texts)
    packed_df = packed_sequences(spark, write_corpus(tmp_path, docs))
    expected = [
        (doc_id, start, len(chunk), ids_crc32(chunk), len(token_ids))
        for doc_id, token_ids in (
            (doc_id, reference_token_ids(text, 1)) for doc_id, text in docs
        )
        for start, chunk in (
            (start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        )
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = check_sequence_lengths(packed_df)
    assert (
        max(sequence_lengths) == 2048
        and len(sequence_lengths) <= sum(sequence_lengths) // 2048 + 2
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("keep_ids", [True, False])
def test_splits_duplicates_just_over_half_capacity_to_reduce_padding(spark, keep_ids):
    over_half_capacity_text = " ".join("abcdefghijk" * 3)
    texts = {
        i: over_half_capacity_text if i % 10 else generate_text(i, 1 + i // 5)
        for i in range(300)
    }
    docs = [*texts.items(), (1, over_half_capacity_text), (None, None)]
    packed_df = pack_documents(
        make_docs_df(spark, docs, "skipped offset"),
        packing_tokenization(),
        64,
        keep_ids,
    )
    assert ("ids" in packed_df.columns) == keep_ids
    sequence_lengths = check_sequence_lengths(packed_df)
    assert max(sequence_lengths) == 64 and len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths) / 64
    )

    token_ids_by_doc = {doc_id: reference_token_ids(text, 1) for doc_id, text in docs}
    position_counts = Counter()
    for chunk in packed_df.collect():
        expected_ids = token_ids_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert expected_ids and (chunk.ids_crc32, chunk.doc_tokens) == (
            ids_crc32(expected_ids),
            len(token_ids_by_doc[chunk.doc_id]),
        )
        assert not keep_ids or np.frombuffer(chunk.ids, "<u4").tolist() == expected_ids
        position_counts.update(
            (chunk.doc_id, chunk.start + position) for position in range(chunk.length)
        )
    assert position_counts == Counter(
        (doc_id, position)
        for doc_id, _ in docs
        for position in range(len(token_ids_by_doc[doc_id]))
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_ranks_skewed_group_of_identical_chunks_across_multiple_tasks(spark):
    chunks_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "1L AS doc_id", "0L AS start", "3L AS length"
    )
    packed_df = pack_chunks(chunks_df, 10)
    assert check_sequence_lengths(packed_df) == [9] * 2666 + [6]
    assert (
        max(pq.read_metadata(path).num_rows for path in packed_df.inputFiles()) <= 2000
    )


def test_documents_round_trip_through_assembled_sequences(spark):
    docs = [(i, generate_text(i, 1 + i)) for i in range(8)]
    chunks_df = chunk_documents(
        make_docs_df(spark, docs, "ids start"), packing_tokenization(), 64
    )
    packed_df = pack_chunks(
        chunks_df.withColumns({"rank": F.lit("mine"), "offset": F.lit("replaced")}), 64
    )
    assert collect_rows(packed_df.select("rank").distinct()) == [("mine",)]
    recovered_ids = {}
    for _, token_ids, doc_ids, lengths in collect_rows(
        assemble_sequences(packed_df, pad_id=7, capacity=64)
    ):
        *chunks, padding = np.split(
            np.frombuffer(token_ids, "<u4"), list(itertools.accumulate(lengths))
        )
        assert padding.tolist() == [7] * (64 - sum(lengths))
        recovered_ids |= {
            doc_id: chunk.tolist() for doc_id, chunk in zip(doc_ids, chunks)
        }
    assert recovered_ids == {
        doc_id: reference_token_ids(text, 1) for doc_id, text in docs
    }
