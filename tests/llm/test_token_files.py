"""Tests for compressed token files: lossless round trips, random access and corruption handling."""

import itertools
import json
import shutil

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from tallyhouse.llm.queries import compressed_token_files
from tallyhouse.llm.settings import storage_tokenization
from tallyhouse.llm.token_files import (
    CorruptTokenFilesError,
    TokenFiles,
    write_token_files,
)
from tallyhouse.llm.tokenizing import TokenizerConfig, vocabulary_path
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    make_docs_df,
    ids_crc32,
    reference_token_ids,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)

SHORT_DOCS = [(3 * seed, generate_text(seed, 25)) for seed in range(1500)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a folder with é and 100%"
    write_token_files(
        make_docs_df(spark, SHORT_DOCS),
        str(path),
        storage_tokenization(),
        8000,
        samples=500,
    )
    return path


@pytest.mark.usefixtures("like_a_cluster")
def test_round_trip_is_sorted_by_id_across_part_files(spark, tmp_path):
    def sort_key(doc):
        text_hash = (
            42 if doc[1] is None else xxhash.xxh64_intdigest(doc[1].encode(), 42)
        )
        return doc[0] is not None, doc[0] or 0, text_hash ^ 2**63

    docs = with_edge_case_rows(
        [*(generate_text(seed, 50) for seed in range(60)), generate_text(0, 200_000)]
    )
    encoded = [
        (doc_id, reference_token_ids(text, 2))
        for doc_id, text in sorted(docs, key=sort_key)
    ]
    offsets = itertools.accumulate((len(ids) for _, ids in encoded), initial=0)
    result_df = compressed_token_files(
        spark, write_corpus(tmp_path, docs), str(tmp_path / "out")
    ).drop("stored_bytes")
    assert_rows_equal(
        result_df,
        [
            (doc_id, offset, len(ids), ids_crc32(ids))
            for (doc_id, ids), offset in zip(encoded, offsets)
        ],
    )
    assert len(list(tmp_path.glob("out/part-*"))) > 3


def test_reads_single_document_by_id(folder):
    token_files = TokenFiles(str(folder))
    assert all(
        token_files.document(doc_id).tolist() == reference_token_ids(text, 2)
        for doc_id, text in SHORT_DOCS[::107]
    )
    with pytest.raises(KeyError):
        token_files.document(1)


def test_dictionary_improves_compression_of_short_documents(spark, folder):
    baseline_bytes = sum(
        len(zstandard.compress(np.array(reference_token_ids(text, 2), "<u2").tobytes()))
        for _, text in SHORT_DOCS
    )
    assert (
        TokenFiles(str(folder)).read(spark).agg(F.sum("stored_bytes")).first()[0]
        < 0.9 * baseline_bytes
    )


def test_part_files_are_valid_zstandard_streams(folder):
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict((folder / "dictionary.zdict").read_bytes())
    )
    part_paths = [
        folder / part["name"]
        for part in json.loads((folder / "manifest.json").read_text())["parts"]
    ]
    decompressed = b"".join(
        decompressor.stream_reader(path.read_bytes(), read_across_frames=True).read()
        for path in part_paths
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for _, text in SHORT_DOCS for token in reference_token_ids(text, 2)
    ]


def test_ignores_orphan_files_and_rejects_mismatched_dictionary(
    spark, folder, tmp_path
):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    shutil.copy(
        next(copy_dir.glob("part-*")), copy_dir / "part-00000-lost-attempt.ids.zst"
    )
    assert TokenFiles(str(copy_dir)).read(spark).count() == len(SHORT_DOCS)
    # Simulate a mismatched dictionary with dummy bytes.
    (copy_dir / "dictionary.zdict").write_bytes(b"something else")
    with pytest.raises(CorruptTokenFilesError):
        TokenFiles(str(copy_dir)).document(0)
    with pytest.raises(FileExistsError):
        write_token_files(
            make_docs_df(spark, []), str(copy_dir), storage_tokenization()
        )


@pytest.mark.parametrize("text", ["two  spaces\n\nand Lines ", None])
def test_handles_large_token_ids_whitespace_preserving_vocabulary_and_too_few_samples(
    spark, tmp_path, text
):
    tokenizer_config = TokenizerConfig(
        vocabulary_path("byte_bpe_50k.json"), end_id=70_000
    )
    token_files = write_token_files(
        make_docs_df(spark, [(5, text)], "ids origin"),
        str(tmp_path / "out"),
        tokenizer_config,
    )
    assert token_files.document(5).tolist() == reference_token_ids(
        text, 70_000, "byte_bpe_50k.json"
    )
