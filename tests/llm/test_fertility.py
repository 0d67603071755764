"""Tests for quality filtering: metrics against a Python reference, and filter decisions against held-out labels."""

import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallyhouse.llm.fertility import drop_low_quality, evaluate_quality
from tallyhouse.llm.queries import fertility_quality
from tallyhouse.llm.settings import quality_vocabularies
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_docs_df,
    generate_text,
    read_stored_rows,
    with_edge_case_rows,
    split_words,
    write_corpus,
)

LATIN_TO_CYRILLIC = str.maketrans(
    "abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопщрстувшжыз"
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def reference_metrics(model, text):
    token_ids = [
        token_id for word in split_words(text) for token_id in model.encode(word)
    ]
    blocks = [token_ids[start : start + 128] for start in range(0, len(token_ids), 128)]
    entropy = sum(
        count * math.log2(len(block) / count)
        for block in blocks
        for count in Counter(block).values()
    )
    max_entropy = sum(len(block) * math.log2(len(block)) for block in blocks)
    num_tokens = max(len(token_ids), 1)
    return (
        len("".join(split_words(text))) / num_tokens,
        sum(map(model.is_byte, token_ids)) / num_tokens,
        entropy / max(max_entropy, 1),
    )


def test_counts_and_metrics_match_python_reference(spark, tmp_path):
    repeated_phrase = " ".join(f"w{i}" for i in range(15))
    texts = [
        f"{repeated_phrase} {generate_text(1, count)} {repeated_phrase}"
        for count in (69, 70)
    ] + [generate_text(2, 19), generate_text(2, 20), "a " * 8]
    texts += ["a " * 9, "x\n \nx\r\n \nx\n<#|>\n\n", generate_text(3, 200_000)]
    docs = with_edge_case_rows(texts)
    model = sentencepiece.SentencePieceProcessor(
        model_file=quality_vocabularies().pieces
    )
    quality_df = fertility_quality(spark, write_corpus(tmp_path, docs))
    assert_rows_equal(
        quality_df.select(
            *quality_df.columns[:7],
            "chars_per_token",
            "fallback_share",
            "token_entropy",
        ),
        [
            (doc_id, *reference_counts(text), *reference_metrics(model, text))
            for doc_id, text in docs
        ],
    )
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_quality_bands_agree_with_labels(spark, sample_folder):
    labels = dict(read_stored_rows(sample_folder, "labels", "doc_id", "quality"))
    predictions = collect_rows(
        fertility_quality(spark, sample_folder)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), is_kept) for doc_id, is_kept in predictions
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, False] >= 5 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 10
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_quality_bands_are_per_language_and_script_and_robust_to_duplicates(spark):
    # The garbled texts are synthetic test data.
    glyphs = random.Random(0).choices(
        [chr(code_point) for code_point in range(0x1D400, 0x1D430)], k=60
    )
    garbled_texts = {
        100: generate_text(100, 300).upper(),
        101: generate_text(101, 300).replace(" ", " | "),
    }
    garbled_texts[102] = " ".join([generate_text(102, 300), *glyphs])
    docs = [(i, generate_text(i, 300)) for i in range(30)] + [
        *garbled_texts.items(),
        *[(100, garbled_texts[100])] * 60,
    ]
    docs += [
        (200 + i, generate_text(i, 300).lower().translate(LATIN_TO_CYRILLIC))
        for i in range(10)
    ]
    docs += [(300 + i, generate_text(i, 300).upper()) for i in range(10)]
    docs_df = make_docs_df(spark, docs).withColumn(
        "lang", F.when(F.col("doc_id") >= 300, "shouted")
    )
    quality_df = evaluate_quality(docs_df, quality_vocabularies())
    rejection_reasons = dict(
        collect_rows(quality_df.filter("NOT kept").select("doc_id", "out_of_band"))
    )
    assert rejection_reasons.keys() == garbled_texts.keys()
    assert (
        "chars_per_token" in rejection_reasons[100]
        and "token_entropy" in rejection_reasons[101]
        and "fallback_share" in rejection_reasons[102]
    )
    assert_rows_equal(
        quality_df.filter("doc_id BETWEEN 200 AND 299").select("script").distinct(),
        [("cyrillic",)],
    )


def test_drop_low_quality_preserves_columns_and_duplicate_rows(spark):
    valid_doc = (1, generate_text(0, 100))
    extra_columns = "lang kept group script n_words texts"
    filtered_df = drop_low_quality(
        make_docs_df(
            spark, [valid_doc, valid_doc, (2, None), (3, "short")], extra_columns
        ),
        quality_vocabularies(),
    )
    assert_rows_equal(filtered_df, [(*valid_doc, *extra_columns.split())] * 2)
