"""Tests for balanced sharding against a reference running total."""

import itertools
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import balanced_shards
from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    make_docs_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("longest", [10, 200_000])
def test_query_matches_reference_running_total(spark, configure, tmp_path, longest):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    docs = with_edge_case_rows(
        [
            *(generate_text(seed, seed % 90) for seed in range(600)),
            generate_text(0, longest),
        ]
    )
    doc_stats = [
        (doc_id, len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
        for doc_id, text in docs
    ]
    doc_stats.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    sizes = [size for _, size, _ in doc_stats]
    expected = []
    rows_per_shard = Counter()
    bytes_per_shard = Counter()
    for row, offset in zip(doc_stats, itertools.accumulate(sizes, initial=0)):
        shard = (2 * offset + row[1]) * 24 // (2 * sum(sizes))
        expected.append((*row, "bytes", shard, rows_per_shard[shard], None))
        rows_per_shard[shard] += 1
        bytes_per_shard[shard] += row[1]
    assert_rows_equal(balanced_shards(spark, write_corpus(tmp_path, docs)), expected)
    assert all(
        abs(bytes_per_shard[shard] - sum(sizes) / 24) <= max(sizes)
        for shard in range(24)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_duplicate_rows_are_distributed_across_tasks_and_shards(spark):
    df = spark.range(0, 8000, numPartitions=8).select(F.lit(1).alias("doc_id"))
    sharded_df = assign_shards(df, 5, F.lit(10**14))
    assert_rows_equal(
        sharded_df, [(1, shard, slot) for shard in range(5) for slot in range(1600)]
    )
    assert len(sharded_df.inputFiles()) >= 4


def test_handles_null_and_negative_sizes_and_column_name_collisions(spark):
    df = make_df(
        spark,
        "doc_id size part shard",
        zip([1, 2, 3, 4], [None, 6, 6, -5], "abcd", "xxxx"),
    )
    expected = [
        (1, None, "a", 0, 0),
        (2, 6, "b", 0, 1),
        (3, 6, "c", 1, 0),
        (4, -5, "d", 1, 1),
    ]
    assert_rows_equal(assign_shards(df, 2, F.col("size")), expected)
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(df, 0, F.col("size"))


def test_written_shards_preserve_document_order(spark, tmp_path):
    docs = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(40)]
    write_shards(make_docs_df(spark, docs), str(tmp_path / "out"), 4)
    shards = [
        pq.read_table(tmp_path / f"out/shard={shard}").sort_by("slot").to_pylist()
        for shard in range(4)
    ]
    assert [(row["doc_id"], row["text"]) for shard in shards for row in shard] == docs
