"""Tests for benchmark decontamination against the reference SQL and hand-computed cases."""

import pytest

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.queries import benchmark_contamination
from tests.comparison import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    make_docs_df,
    generate_text,
    with_edge_case_rows,
    split_words,
    write_corpus,
)

QUESTION_WORDS = [f"q{i}" for i in range(40)]


def question_passage(start, end):
    return " ".join(QUESTION_WORDS[start:end])


def test_matches_reference_sql_on_sample_data(spark, sample_folder):
    result = benchmark_contamination(spark, sample_folder)
    assert "Exchange" not in get_physical_plan(result)
    assert assert_matches_sql(result, benchmark_contamination, sample_folder)
    assert not result.filter("contaminated").isEmpty()


def test_matches_reference_sql_on_edge_cases(spark, tmp_path):
    items = [
        (9, question_passage(0, 40)),
        (10, question_passage(5, 19)),
        (9, question_passage(0, 40)),
        (11, "One"),
        (None, "two words"),
    ]
    items += [
        (12, None),
        (13, " ?! "),
        (14, "la " * 15),
        (15, "École İ ß"),
        (16, "ÉCOLE İ ß"),
    ]
    texts = [
        question_passage(start, start + length)
        for start in range(28)
        for length in (12, 13)
    ]
    texts += [
        question_passage(0, 20).upper().replace(" ", "--_\n"),
        f"x{question_passage(0, 13)}",
        "la " * 12,
        "la " * 40,
    ]
    texts += [f"{generate_text(1, 30_000)} {question_passage(20, 40)}"]
    folder = write_corpus(tmp_path, with_edge_case_rows(texts), items)
    assert_matches_sql(
        benchmark_contamination(spark, folder), benchmark_contamination, folder
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = spark.createDataFrame(
        [(1, question_passage(0, 8)), (2, question_passage(8, 16))],
        "doc_id long, text string",
    ).coalesce(1)
    result = find_contamination(
        docs, make_docs_df(spark, [(1, question_passage(0, 16))], key="item_id")
    )
    assert_rows_equal(
        result.select("doc_id", "n_hit", "item_ids"), [(1, 0, []), (2, 0, [])]
    )


def test_hit_offsets_refer_to_original_text(spark):
    expected_span = "WHAT is,  the\ncafé"
    text = f"😀 é: «x» {expected_span}? Then nothing."
    benchmark = make_docs_df(spark, [(7, "What is the café")], key="item_id")
    (hit,) = (
        find_contamination(make_docs_df(spark, [(1, text)]), benchmark).first().hits
    )
    assert text[hit.start : hit.end] == expected_span and (
        hit.first_word,
        hit.end_word,
    ) == (3, 7)


@pytest.mark.parametrize("automaton_bytes", [100, 10_000])
def test_sharded_benchmark_counts_overlapping_hits_once(spark, automaton_bytes):
    benchmark = make_docs_df(
        spark,
        [(start, question_passage(start, start + 15)) for start in range(0, 25, 4)],
        key="item_id",
    )
    docs = make_docs_df(
        spark,
        [
            (0, question_passage(0, 5)),
            (1, question_passage(0, 40)),
            (2, question_passage(0, 15)),
        ],
    ).coalesce(1)
    result = find_contamination(docs, benchmark, automaton_bytes=automaton_bytes)
    assert_rows_equal(
        result.selectExpr("n_hit", "item_ids", "get(hits.first_word, 0)"),
        [
            (0, [], None),
            (39, ["0", "12", "16", "20", "24", "4", "8"], 0),
            (15, ["0"], 0),
        ],
    )


def test_sharded_benchmark_materializes_corpus_once(spark, scratch_rows):
    benchmark = make_docs_df(
        spark,
        [(start, question_passage(start, start + 15)) for start in range(0, 25, 4)],
        key="item_id",
    )
    docs = make_docs_df(
        spark,
        [
            (0, question_passage(0, 40)),
            *((i, generate_text(i, 20)) for i in range(1, 100)),
        ],
    )
    assert (
        scratch_rows(
            lambda: find_contamination(docs, benchmark, automaton_bytes=100).collect()
        )
        < 110
    )


def test_drops_documents_at_five_percent_overlap_and_preserves_columns(spark):
    filler_words = split_words(generate_text(0, 300))
    extra_columns = "hits contaminated n_words new_ids"
    texts = [
        " ".join([*QUESTION_WORDS[:13], *filler_words[:count]]) for count in (247, 248)
    ]
    docs = make_docs_df(spark, [*enumerate(texts), (2, None)], extra_columns)
    clean_df = drop_contaminated(
        docs, make_docs_df(spark, [(1, question_passage(0, 40))], key="item_id")
    )
    assert_rows_equal(
        clean_df,
        [(1, texts[1], *extra_columns.split()), (2, None, *extra_columns.split())],
    )
    assert drop_contaminated(docs, make_docs_df(spark, [], key="item_id")).count() == 3
