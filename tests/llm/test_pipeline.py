"""Tests for each corpus pipeline stage, and for every query on empty tables. All PII here is synthetic test data."""

import pytest

import corpus_pipeline
from tallyhouse.catalog import discover_jobs
from tallyhouse.llm import queries
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_docs_df,
    ids_crc32,
    reference_token_ids,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)}
    question = generate_text(100, 30)
    dirty_docs = {
        30: "buy now " * 50,
        31: generate_text(31, 200).replace(" ", " | "),
        32: clean_docs[3].replace("\n", " "),
        33: f"{generate_text(33, 200)} {question}",
        34: f"{generate_text(34, 200)} or write to ana@mail.example today",
    }
    corpus_dir = write_corpus(
        tmp_path, list((clean_docs | dirty_docs).items()), [(1, question)]
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for stage_df in stage_dfs
    )
    for stage_df, remaining_dirty_ids in zip(
        stage_dfs, ([32, 33, 34], [33, 34], [34], [34])
    ):
        assert_rows_equal(
            stage_df.select("doc_id"), zip([*clean_docs, *remaining_dirty_ids])
        )
    expected_docs = clean_docs | {
        34: dirty_docs[34].replace("ana@mail.example", "[EMAIL]")
    }
    assert_rows_equal(
        stage_dfs[-1].select("text", "n_chars"),
        [(text, len(text)) for text in expected_docs.values()],
    )
    checksums = [
        (doc_id, ids_crc32(reference_token_ids(text, 1)))
        for doc_id, text in expected_docs.items()
    ]
    assert_rows_equal(packed_df.select("doc_id", "ids_crc32"), checksums)
    assert_rows_equal(packed_df.selectExpr("doc_id", "crc32(ids)"), checksums)


@pytest.mark.parametrize(("number", "rows"), list(enumerate([6, 11, 14, 15, 15])))
def test_every_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, number, rows
):
    colliding_columns = "lang source n_chars kept order root hits contaminated spans ids length _carried_0"
    docs_df = make_docs_df(
        spark,
        with_edge_case_rows([generate_text(11, 50), generate_text(12, 50)]),
        colliding_columns,
    )
    result_df = corpus_pipeline.STAGES[number][1](
        spark, docs_df, write_corpus(tmp_path, items=[(1, "two words")])
    )
    assert len(collect_rows(result_df)) == rows
    assert result_df.columns == docs_df.columns or number == 4


@pytest.mark.parametrize(
    "query", [*discover_jobs(queries).values(), corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert collect_rows(query(spark, write_corpus(tmp_path))) == []
