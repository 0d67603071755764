"""Tests for prediction by partial matching (PPM) against a byte-level reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.ppm import score_documents
from tallyhouse.llm.queries import partial_match_scores
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_docs_df,
    ascii_lower,
    generate_text,
    with_edge_case_rows,
    split_words,
    write_corpus,
)


def context_byte_pairs(text, order):
    padded = b"\n" * order + " ".join(split_words(ascii_lower(text))).encode() + b"\n"
    return [
        (padded[end - order : end], padded[end]) for end in range(order, len(padded))
    ]


def reference_ppm_model(texts, order):
    """Return a function for P(byte | context) that escapes to shorter contexts, excluding bytes seen in longer ones."""
    trie = defaultdict(Counter)
    for (context, byte), count in Counter(
        pair for text in texts for pair in context_byte_pairs(text, order)
    ).items():
        for offset in range(order + 1):
            trie[context[offset:]][byte] += count

    @cache
    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for byte_counts in filter(
            None, (trie[context[offset:]] for offset in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return escape_prob * byte_counts[byte] / total
            escape_prob, excluded = escape_prob * len(
                byte_counts
            ) / total, excluded | set(byte_counts)
        return escape_prob / (256 - len(excluded))

    return probability


def reference_scores(docs, is_training, order):
    training_texts = [text for doc_id, text in docs if is_training(doc_id)]
    probability = reference_ppm_model(training_texts, order)
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(ascii_lower(text)), None]
    )
    total = counts.total()
    for doc_id, text in docs:
        token_counts = [
            counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        base_score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        score = math.fsum(
            math.log10(probability(*pair)) for pair in context_byte_pairs(text, order)
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), total, base_score, score


@pytest.mark.parametrize("context", [b"then", b"zzen", b"zzzz", b"\n\n\n\n"])
def test_reference_model_probabilities_sum_to_one(context):
    probability = reference_ppm_model([generate_text(0, 300)], 4)
    assert sum(probability(context, byte) for byte in range(256)) == pytest.approx(1)


def test_query_matches_reference_on_edge_case_rows(spark, tmp_path):
    def is_training(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 != 2

    docs = with_edge_case_rows(
        [f"{generate_text(seed, 60)} {chr(400 + seed)}" for seed in range(40)]
        + [generate_text(0, 170_000)]
    )
    scores_df = partial_match_scores(spark, write_corpus(tmp_path, docs))
    expected = [
        (doc_id, not is_training(doc_id), *rest)
        for doc_id, *rest in reference_scores(docs, is_training, 4)
    ]
    assert any(row[1] for row in expected)
    assert_rows_equal(scores_df.drop("bits_per_byte"), expected)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("order", "broadcast_keys"), [(0, 0), (6, 300)])
def test_keys_over_broadcast_limit_are_joined_exactly(spark, order, broadcast_keys):
    docs = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(12)]
    docs_df = make_docs_df(spark, docs, "row training score")
    scores_df = score_documents(
        docs_df, F.col("doc_id") < 8, order, ["doc_id", "row", "score"], broadcast_keys
    )
    expected = [
        (doc_id, "row", *rest)
        for doc_id, *rest in reference_scores(docs, lambda doc_id: doc_id < 8, order)
    ]
    assert_rows_equal(scores_df.drop("bits_per_byte"), expected)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_documents(
        make_docs_df(spark, [(1, "some text"), (2, None)]),
        F.lit(None).cast("boolean"),
        order=1,
    )
    assert_rows_equal(
        scores_df.select("n_known", "train_tokens", "base_score", "bits_per_byte"),
        [(0, 0, 0.0, 8.0)] * 2,
    )


def test_unseen_prose_has_fewer_bits_per_byte_than_reversed_text(spark):
    docs = [
        *((doc_id, generate_text(doc_id, 400)) for doc_id in range(1, 40)),
        (0, generate_text(0, 400)),
        (-1, generate_text(0, 400)[::-1]),
    ]
    bits_per_byte = dict(
        collect_rows(
            score_documents(make_docs_df(spark, docs), F.col("doc_id") > 0).select(
                "doc_id", "bits_per_byte"
            )
        )
    )
    assert bits_per_byte[0] < 2.5 and bits_per_byte[-1] > 6
