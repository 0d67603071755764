"""Compressed binary storage for token ids, with random access to individual documents.

An output folder contains:

- ``dictionary.zdict``: a Zstandard dictionary trained on serialized id arrays. Short documents have too little
  context to compress well without it.
- ``part-*.ids.zst``: one Zstandard frame per document, then a skippable frame with the offset index, the document
  count and the SHA-256 of the dictionary. ``zstd -d -D dictionary.zdict`` decompresses a part file to raw ids.
- ``manifest.json``, written last: the id width, the dictionary hash and the ordered list of part files. Unlisted
  files are orphans from failed task attempts.

Part files are opened with PyArrow, so the folder must be on a shared mount, HDFS or a store that PyArrow supports.
"""

import hashlib
import itertools
import json
import struct
import uuid
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.sampling import sample_passages
from tallyhouse.llm.tasks import Columns, map_batches, iter_text_slices
from tallyhouse.llm.texts import SLICE_BYTES, counts_to_bounds, group_bounds, pack
from tallyhouse.llm.tokenizing import ID_TYPE, TokenizerConfig, with_token_ids
from tallyhouse.sources import files

_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<i8"),
        ("n_tokens", "<i8"),
    ]
)
_TRAILER = struct.Struct("<Q32s")
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_PART_SCHEMA = "number int, name string, first_id long, last_id long, n_tokens long"
_SAMPLE_CHARS = 2000


class CorruptTokenFilesError(ValueError):
    """Raised when the dictionary or a part file does not match the dictionary hash in the manifest."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_config: TokenizerConfig,
    dictionary_bytes: int = 112_640,
    samples: int = 4000,
    compression_level: int = 3,
) -> "TokenFiles":
    """Tokenize each ``text`` without truncation and write the ids to a new folder, in ascending ``doc_id`` order.

    The dictionary is trained on at most ``samples`` passages of up to 2,000 characters. If there are too few to train
    on, the samples themselves are used as the dictionary. Each shuffle partition is written as one part file.

    Null or empty text is stored as just the end-of-document id. Null ids sort first, rows with the same id are ordered
    by text hash, and duplicate rows are preserved. Empty input produces a manifest with no parts. Other columns are
    ignored.
    """
    spark, folder = docs.sparkSession, files.qualify_path(docs.sparkSession, folder)
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    id_type = "<u2" if tokenizer_config.largest_id() < 1 << 16 else "<u4"
    sample_rows = (
        with_token_ids(sample_passages(docs, samples, _SAMPLE_CHARS), tokenizer_config)
        .select("ids")
        .collect()
    )
    training_samples = [
        np.frombuffer(row.ids, ID_TYPE).astype(id_type).tobytes() for row in sample_rows
    ]
    dictionary = _train_dictionary(
        training_samples, dictionary_bytes, compression_level
    )
    files.write_bytes(spark, f"{folder}/dictionary.zdict", dictionary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded_slices = (
            (rows["doc_id"], *tokenizer_config.encode(texts))
            for rows, texts in iter_text_slices(batches)
        )
        for first_slice in encoded_slices:
            yield _write_part(
                itertools.chain([first_slice], encoded_slices),
                folder,
                dictionary,
                id_type,
                compression_level,
            )

    # Duplicate rows are interchangeable, so the input partition id acts as a salt to spread large groups across parts.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_docs = docs.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    parts = sorted(map_batches(sorted_docs, write_partition, _PART_SCHEMA).collect())
    token_offsets = itertools.accumulate((part.n_tokens for part in parts), initial=0)
    manifest = {
        "id_type": id_type,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "parts": [
            part.asDict() | {"start": start}
            for part, start in zip(parts, token_offsets)
        ],
    }
    files.write_json(spark, f"{folder}/manifest.json", manifest)
    return TokenFiles(folder)


class TokenFiles:
    """Reader for the output folder of a completed :func:`write_token_files` call."""

    def __init__(self, folder: str):
        self.folder = folder

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, using one task per part file.

        The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, ``stored_bytes`` and
        ``ids`` (little-endian unsigned 32-bit integers).
        """
        folder = self.folder
        num_parts = len(self._manifest["parts"])

        def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            reader = TokenFiles(folder)
            for batch in batches:
                for part_index in batch["id"].to_pylist():
                    yield from reader._scan(reader._manifest["parts"][part_index])

        output_schema = (
            "doc_id long, start long, n_tokens long, stored_bytes long, ids binary"
        )
        return map_batches(
            spark.range(num_parts, numPartitions=max(num_parts, 1)),
            read_parts,
            output_schema,
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this id. Reads one index and one frame, without Spark."""
        for part in self._manifest["parts"]:
            if (
                part["first_id"] is not None
                and part["first_id"] <= doc_id <= part["last_id"]
            ):
                with self._open(part["name"]) as file:
                    index = self._index(file)
                    for entry in index[index["has_id"] & (index["doc_id"] == doc_id)]:
                        return self._decode(
                            file.read_at(entry["size"], entry["offset"])
                        )
        raise KeyError(doc_id)

    @cached_property
    def _manifest(self) -> dict:
        with self._open("manifest.json") as file:
            return json.loads(file.read())

    @cached_property
    def _decompressor(self) -> zstandard.ZstdDecompressor:
        with self._open("dictionary.zdict") as file:
            dictionary = file.read()
        self._check(hashlib.sha256(dictionary).digest())
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    def _open(self, name: str) -> pa.NativeFile:
        filesystem, path = _resolve_filesystem(f"{self.folder}/{name}")
        return filesystem.open_input_file(path)

    def _check(self, dictionary_hash: bytes) -> None:
        if dictionary_hash.hex() != self._manifest["dictionary_sha256"]:
            raise CorruptTokenFilesError(
                f"the files in {self.folder} don't belong to the same dictionary"
            )

    def _index(self, file: pa.NativeFile) -> np.ndarray:
        index_end = file.size() - _TRAILER.size
        num_docs, dictionary_hash = _TRAILER.unpack(
            file.read_at(_TRAILER.size, index_end)
        )
        self._check(dictionary_hash)
        return np.frombuffer(
            file.read_at(
                num_docs * _INDEX_ENTRY_DTYPE.itemsize,
                index_end - num_docs * _INDEX_ENTRY_DTYPE.itemsize,
            ),
            _INDEX_ENTRY_DTYPE,
        )

    def _decode(self, frame: bytes) -> np.ndarray:
        return np.frombuffer(
            self._decompressor.decompress(frame), self._manifest["id_type"]
        ).astype(ID_TYPE)

    def _scan(self, part: dict) -> Iterator[Columns]:
        with self._open(part["name"]) as file:
            index = self._index(file)
            token_offsets = part["start"] + counts_to_bounds(index["n_tokens"])
            for start, end in itertools.pairwise(
                group_bounds(token_offsets[:-1] // SLICE_BYTES)
            ):
                entries = index[start:end]
                frame_bounds = counts_to_bounds(entries["size"])
                frames = file.read_at(frame_bounds[-1], entries["offset"][0])
                ids = np.concatenate(
                    [
                        self._decode(frames[a:b])
                        for a, b in itertools.pairwise(frame_bounds)
                    ]
                )
                yield {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": token_offsets[start:end],
                    "n_tokens": entries["n_tokens"].copy(),
                    "stored_bytes": entries["size"].copy(),
                    "ids": pack(ids, counts_to_bounds(entries["n_tokens"])),
                }


def _train_dictionary(
    samples: list[bytes], dictionary_bytes: int, compression_level: int
) -> bytes:
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=6, level=compression_level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:dictionary_bytes]


def _write_part(
    encoded_slices: Iterator[tuple],
    folder: str,
    dictionary: bytes,
    id_type: str,
    compression_level: int,
) -> Columns:
    """Write slices of (document ids, token ids, bounds) to one part file and return its metadata as a single row."""
    partition_id = TaskContext.get().partitionId()
    # Each attempt uses a unique file name, so a retried or speculative task can't corrupt the successful one's output.
    file_name = f"part-{partition_id:05}-{uuid.uuid4().hex}.ids.zst"
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        compression_level, compression_dict, write_checksum=True, write_dict_id=False
    )
    filesystem, path = _resolve_filesystem(f"{folder}/{file_name}")
    index_chunks = []
    with filesystem.open_output_stream(path, compression=None) as file:
        for doc_ids, token_ids, bounds in encoded_slices:
            frames = [
                compressor.compress(document)
                for document in np.split(token_ids.astype(id_type), bounds[1:-1])
            ]
            file.write(b"".join(frames))
            entries = np.zeros(len(frames), _INDEX_ENTRY_DTYPE)
            entries["doc_id"], entries["has_id"] = (
                doc_ids.fill_null(0),
                doc_ids.is_valid(),
            )
            entries["size"], entries["n_tokens"] = list(map(len, frames)), np.diff(
                bounds
            )
            index_chunks.append(entries)
        index = np.concatenate(index_chunks)
        index["offset"] = counts_to_bounds(index["size"])[:-1]
        footer = index.tobytes() + _TRAILER.pack(
            len(index), hashlib.sha256(dictionary).digest()
        )
        file.write(struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(footer)) + footer)
    non_null_ids = index["doc_id"][index["has_id"]].tolist() or [None]
    return {
        "number": [partition_id],
        "name": [file_name],
        "first_id": non_null_ids[:1],
        "last_id": non_null_ids[-1:],
        "n_tokens": [index["n_tokens"].sum()],
    }


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within it."""
    scheme, authority, uri_path, _, _ = urlsplit(quote(path, safe="/:@"))
    if not scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{uri_path}"
    )
