"""Tests for recompression consistency, and for repeated passage removal against reference SQL and brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.queries import repeated_passage_removal
from tallyhouse.llm.recompression import window_anchors
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.texts import Texts
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    split_words,
    write_corpus,
)


def generate_repetitive_text(seed, vocab_size, min_words):
    """Generate a list of random words mixed with runs, periodic sequences and copies of earlier passages."""
    rng, words = random.Random(seed), []
    while len(words) < min_words:
        new_words = [f"w{rng.randrange(vocab_size)}" for _ in range(rng.randint(1, 12))]
        start = rng.randrange(len(words) + 1)
        copied_words = words[start : start + rng.randint(15, 30)]
        words += rng.choice(
            [
                new_words,
                new_words,
                copied_words,
                new_words[: rng.randint(1, 7)] * rng.randint(2, 12),
            ]
        )
    return words


@pytest.mark.parametrize(("width", "shortest"), [(20, 4), (20, 2), (7, 2), (50, 4)])
@pytest.mark.parametrize("alphabet", [2, 5, 1000])
def test_equal_windows_have_equal_anchor_hashes_at_distinct_positions(
    alphabet, width, shortest
):
    words = generate_repetitive_text(alphabet, alphabet, 40_000)
    anchors, hashes = window_anchors(
        Texts.of(pa.array([" ".join(words)])).words().names(), width, shortest
    )
    hash_by_window, occurrences = {}, set()
    for start, anchor in enumerate(anchors[: len(words) - width + 1]):
        window = tuple(words[start : start + width])
        anchor_hash = hashes[anchor] if anchor >= 0 else None
        assert hash_by_window.setdefault(window, anchor_hash) == anchor_hash
        assert anchor < 0 or (window, anchor) not in occurrences
        occurrences.add((window, anchor))


def test_sparse_anchors_cover_most_prose_windows():
    anchors, _ = window_anchors(
        Texts.of(pa.array([generate_text(0, 20_000)])).words().names(), 20, 4
    )
    assert np.mean(anchors >= 0) > 0.95 and len(set(anchors)) < 0.3 * len(anchors)


def test_query_matches_sql_on_sample_tables(spark, sample_folder):
    assert assert_matches_sql(
        repeated_passage_removal(spark, sample_folder),
        repeated_passage_removal,
        sample_folder,
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_query_matches_sql_on_edge_case_rows_and_shuffles_text_once(spark, tmp_path):
    words = generate_repetitive_text(0, 4, 9000) + generate_repetitive_text(
        1, 500, 9000
    )
    long_text = generate_text(0, 200_000)
    texts = [
        " \t\n"[start % 3].join(words[start : start + 100])
        for start in range(0, len(words), 100)
    ]
    texts += [
        long_text[-500:],
        long_text,
        "\v".join(split_words(long_text)[:19]),
        *[generate_text(1, 30)] * 100,
        *EDGE_CASE_TEXTS,
    ]
    corpus_dir = write_corpus(
        tmp_path,
        list(zip(random.Random(0).sample(range(-999, 999), len(texts)), texts)),
    )
    result_df = repeated_passage_removal(spark, corpus_dir)
    assert_matches_sql(result_df, repeated_passage_removal, corpus_dir)
    assert "ReusedExchange" in get_physical_plan(result_df)


@pytest.mark.parametrize("window", [1, 50])
def test_custom_window_sizes_match_brute_force(spark, window):
    words = generate_repetitive_text(2, 50, 3000)
    seen = set()
    expected = []
    docs = [
        (doc_id, words[start : start + 200])
        for doc_id, start in enumerate(range(0, 3000, 140))
    ]
    for doc_id, doc_words in docs:
        removed = set()
        for start in range(len(doc_words) - window + 1):
            removed.update(
                range(start, start + window)
                if tuple(doc_words[start : start + window]) in seen
                else ()
            )
            seen.add(tuple(doc_words[start : start + window]))
        expected.append((doc_id, len(doc_words), len(removed)))
    cleaned_df = remove_repeated_passages(
        make_docs_df(
            spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in docs]
        ),
        window,
    )
    assert_rows_equal(cleaned_df.drop("text"), expected)


def test_preserves_whitespace_and_orders_null_and_duplicate_ids_as_documented(spark):
    first_doc = (5, "a b c d")
    docs = [
        (None, "b c d e"),
        first_doc,
        first_doc,
        (6, " x\n\na  b\tc\ny "),
        (7, None),
        (8, "p q r 1"),
        (8, "p q r 2"),
    ]
    cleaned_rows = collect_rows(
        remove_repeated_passages(
            make_docs_df(spark, docs, "doc tag spans n_words"), window=3
        )
    )
    expected = [
        (None, 4, 3, "e"),
        (5, 4, 0, "a b c d"),
        (5, 4, 0, "a b c d"),
        (6, 5, 3, " x\n\ny "),
        (7, 0, 0, ""),
    ]
    assert_rows_equal([row for row in cleaned_rows if row[0] != 8], expected)
    assert sorted(row[2] for row in cleaned_rows if row[0] == 8) == [0, 3]
