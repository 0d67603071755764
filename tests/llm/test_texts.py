"""Tests for the batch text helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import tokenizing
from tallyhouse.llm.sampling import sample_passages
from tallyhouse.llm.settings import storage_tokenization
from tallyhouse.llm.tasks import with_text_features
from tallyhouse.llm.texts import SLICE_BYTES, Texts, names_of, iter_slices
from tallyhouse.llm.tokenizing import WordEncoder
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    reference_token_ids,
    generate_text,
    split_words,
)

TEXTS = st.lists(
    st.one_of(
        st.sampled_from(EDGE_CASE_TEXTS), st.text(), st.text("aB' \n\v\x1cé\u0301Σ1.")
    ),
    min_size=1,
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(TEXTS)
def test_word_splitting_and_code_point_offsets(strings):
    texts = Texts.of(pa.array(["skipped", *strings], pa.string())[1:])
    words = texts.words()
    spans = zip(
        words.owners, texts.code_points(words.starts), texts.code_points(words.ends)
    )
    actual = [strings[text_index][start:end] for text_index, start, end in spans]
    assert actual == [word for text in strings for word in split_words(text)]
    assert words.spaced.decode() == "".join(f"{word} " for word in actual)
    assert (
        len(set(zip(actual, words.names())))
        == len(set(actual))
        == len(set(words.names()))
    )


@deterministic_settings
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(strings):
    ids, bounds = storage_tokenization().encode(
        Texts.of(pa.array(strings, pa.string()))
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == [
        reference_token_ids(text, 2) for text in strings
    ]


def test_encoding_matches_tokenizer_for_all_latin_character_pairs():
    characters = [chr(code) for code in (*range(0x21, 0x7F), *range(0xA0, 0x100))]
    text = " ".join(first + second for first in characters for second in characters)
    assert storage_tokenization().encode(Texts.of(pa.array([text])))[
        0
    ].tolist() == reference_token_ids(text, 2)


@pytest.mark.parametrize("hashes", [3, 2**63])
def test_hash_collisions_and_cache_eviction_do_not_change_token_ids(
    monkeypatch, hashes
):
    monkeypatch.setattr(
        tokenizing, "names_of", lambda column: names_of(column) % hashes
    )
    encoder = WordEncoder(
        lambda words: [list(map(ord, word)) for word in words], capacity=50
    )
    for text in [
        *(generate_text(seed % 7, 40) for seed in range(30)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]:
        ids, _ = encoder(Texts.of(pa.array([text], pa.string())).words())
        assert ids.tolist() == list(map(ord, "".join(split_words(text))))


def test_full_word_cache_evicts_non_recurring_words():
    cache_misses = []
    encoder = WordEncoder(
        lambda words: cache_misses.extend(words) or [[ord(word)] for word in words],
        capacity=3,
    )
    for text in ["a b a c d", "a e", "a b e"]:
        assert encoder(Texts.of(pa.array([text])).words())[0].tolist() == list(
            map(ord, text.split())
        )
    assert cache_misses == list("abcdeb")


def test_slices_are_bounded_and_do_not_split_texts():
    column = pa.array(["x" * (SLICE_BYTES // 2), None, "x" * 3 * SLICE_BYTES, "", "x"])
    assert list(iter_slices(column)) == [slice(0, 3), slice(3, 5)]


def test_with_text_features_replaces_colliding_columns_and_runs_udf_once(spark):
    docs_df = make_docs_df(spark, [(1, "a b"), (2, None)], "N _measured a.b")
    docs_df = docs_df.withColumn("tags", F.create_map("doc_id", "text"))
    word_counts_df = with_text_features(
        docs_df, lambda texts: {"n": texts.words().counts}, "n long"
    ).filter("n > 0")
    assert_rows_equal(word_counts_df, [(1, "a b", "_measured", "a.b", [(1, "a b")], 2)])
    assert get_physical_plan(word_counts_df.select("n")).count(") ArrowEvalPython") == 1


def test_sample_is_bounded_distinct_and_independent_of_order_and_partitioning(spark):
    docs = [(doc_id, generate_text(doc_id % 5, 300)) for doc_id in range(15)] + [
        (None, None),
        (20, "x" * 500),
    ]
    sample = collect_rows(sample_passages(make_docs_df(spark, docs), 30, 100))
    assert len(set(sample)) == 30 and all(0 < len(text) <= 100 for (text,) in sample)
    assert sample == collect_rows(
        sample_passages(make_docs_df(spark, docs[::-1]).coalesce(1), 30, 100)
    )
