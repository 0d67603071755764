"""Duplicate detection over a very large number of hash-keyed occurrences in a corpus.

There can be one occurrence per word, so occurrences are shuffled as packed binary blocks rather than rows. Each task
deduplicates locally first and forwards only the earliest occurrence of each key for comparison. This limits skew: a key
that covers a third of the corpus reaches its bucket only once per million occurrences. Results are also shuffled as
blocks, bucketed by document.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallyhouse.llm.tasks import Columns, map_batches, iter_text_slices
from tallyhouse.llm.texts import (
    Texts,
    combine,
    group_bounds,
    pack,
    concat_ranges,
    unpack,
)
from tallyhouse.operators.joins import get_shuffle_partitions

OCCURRENCE_DTYPE = np.dtype(
    [
        ("name", "u8"),
        ("check", "u4"),
        ("doc", "i8"),
        ("tag", "i8"),
        ("start", "i4"),
        ("count", "i4"),
    ]
)
"""A span of ``count`` positions from ``start`` in document (``doc``, ``tag``), keyed by (``name``, ``check``)."""

SPAN_DTYPE = np.dtype([("start", "i4"), ("count", "i4")])

_BLOCK_SCHEMA = "bucket int, settled boolean, places binary"
_OCCURRENCES_PER_BATCH = 1 << 20


def find_repeated_spans(
    docs: DataFrame,
    extract_occurrences: Callable[
        [pa.RecordBatch, Texts], tuple[np.ndarray, np.ndarray]
    ],
    num_buckets: int,
    with_earliest: bool,
) -> DataFrame:
    """Return the ``spans`` whose key also occurs earlier, with one row per ``doc`` and ``tag`` that has any.

    ``extract_occurrences`` returns two arrays for a slice of ``docs``: the keyed occurrences to compare, and additional
    occurrences to report regardless of key. Occurrences are ordered by document, tag and start. ``with_earliest`` also
    reports the first occurrence of each duplicated key. ``spans`` is a packed :data:`SPAN_DTYPE` array whose elements
    may overlap.
    """

    def bucket_by_document(occurrences: np.ndarray) -> Columns:
        occurrences = _merge_adjacent(occurrences)
        doc_hashes = combine(
            occurrences["doc"].astype(np.uint64), occurrences["tag"].astype(np.uint64)
        )
        return _serialize_blocks(occurrences, doc_hashes % num_buckets, settled=True)

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keyed, unkeyed in _coalesce_batches(
            extract_occurrences(rows, texts)
            for rows, texts in iter_text_slices(batches)
        ):
            earliest, duplicates = _resolve_duplicates(keyed, with_earliest)
            yield _serialize_blocks(
                earliest, earliest["name"] % num_buckets, settled=False
            )
            yield bucket_by_document(np.concatenate([duplicates, unkeyed]))

    def resolve_bucket(blocks: pa.Table) -> pa.Table:
        occurrences, settled = _deserialize_blocks(blocks)
        return pa.table(
            bucket_by_document(
                np.concatenate(
                    [
                        _resolve_duplicates(occurrences[~settled], with_earliest)[1],
                        occurrences[settled],
                    ]
                )
            )
        )

    def collect_spans(blocks: pa.Table) -> pa.Table:
        merged = _merge_adjacent(_deserialize_blocks(blocks)[0])
        bounds = group_bounds(merged["doc"], merged["tag"])
        spans = pack(merged[list(SPAN_DTYPE.names)].astype(SPAN_DTYPE), bounds).cast(
            pa.binary()
        )
        return pa.table(
            {
                "doc": merged["doc"][bounds[:-1]],
                "tag": merged["tag"][bounds[:-1]],
                "spans": spans,
            }
        )

    resolved = _group_by_bucket(
        map_batches(docs, emit_blocks, _BLOCK_SCHEMA)
    ).applyInArrow(resolve_bucket, _BLOCK_SCHEMA)
    return _group_by_bucket(resolved).applyInArrow(
        collect_spans, "doc long, tag long, spans binary"
    )


def _group_by_bucket(blocks: DataFrame) -> GroupedData:
    """Group by bucket, assigning buckets to partitions round-robin. Hash partitioning would spread them unevenly."""
    return blocks.repartitionById(
        get_shuffle_partitions(blocks.sparkSession), blocks["bucket"]
    ).groupBy("bucket")


def _coalesce_batches(
    slices: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate pairs of occurrence arrays into fewer, larger pairs of bounded size."""
    pending, count = [], 0
    for pair in slices:
        pending.append(pair)
        count += sum(map(len, pair))
        if count >= _OCCURRENCES_PER_BATCH:
            batch, pending, count = (
                [np.concatenate(arrays) for arrays in zip(*pending)],
                [],
                0,
            )
            yield batch
    if pending:
        yield [np.concatenate(arrays) for arrays in zip(*pending)]


def _resolve_duplicates(
    occurrences: np.ndarray, with_earliest: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest occurrence of each key and the duplicates to report. One listed twice counts once."""
    order = np.argsort(occurrences["name"].copy())
    group_sizes = np.diff(group_bounds(occurrences["name"][order]))
    is_unique = np.repeat(group_sizes == 1, group_sizes)
    candidates = _deduplicate(
        occurrences.take(order[~is_unique]), "name", "check", "doc", "tag", "start"
    )
    bounds = group_bounds(candidates["name"], candidates["check"])
    should_report = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    should_report[bounds[:-1]] &= with_earliest
    return (
        np.concatenate(
            [occurrences.take(order[is_unique]), candidates.take(bounds[:-1])]
        ),
        candidates[should_report],
    )


def _deduplicate(occurrences: np.ndarray, *fields: str) -> np.ndarray:
    """Sort by ``fields`` and keep one occurrence per distinct combination of their values."""
    occurrences = occurrences.take(
        np.lexsort([occurrences[field] for field in reversed(fields)])
    )
    return occurrences.take(
        group_bounds(*(occurrences[field] for field in fields))[:-1]
    )


def _merge_adjacent(occurrences: np.ndarray) -> np.ndarray:
    """Sort occurrences by document, merge adjacent spans and clear their keys, covering the same positions."""
    occurrences = _deduplicate(occurrences, "doc", "tag", "start", "count")
    ends = occurrences["start"] + occurrences["count"]
    run_ids = np.cumsum(occurrences["start"] > np.roll(ends, 1))
    run_starts = group_bounds(occurrences["doc"], occurrences["tag"], run_ids)[:-1]
    merged = occurrences.take(run_starts)
    merged["count"] = np.maximum.reduceat(ends, run_starts) - merged["start"]
    merged["name"] = merged["check"] = 0
    return merged


def _serialize_blocks(
    occurrences: np.ndarray, bucket_ids: np.ndarray, settled: bool
) -> Columns:
    """Serialize occurrences into one row per bucket, ordered by document within each bucket."""
    order = np.argsort(
        bucket_ids.astype(np.int64) << 32 | occurrences["doc"] & 0xFFFFFFFF
    )
    bounds = group_bounds(bucket_ids[order])
    record_bytes = occurrences.take(order).view(np.uint8)
    plane_bytes = np.empty(occurrences.nbytes, np.uint8)
    for byte_offset, positions in enumerate(_byte_plane_indices(bounds)):
        plane_bytes[positions] = record_bytes[byte_offset :: OCCURRENCE_DTYPE.itemsize]
    return {
        "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32),
        "settled": np.full(len(bounds) - 1, settled),
        "places": pack(plane_bytes, bounds * OCCURRENCE_DTYPE.itemsize).cast(
            pa.binary()
        ),
    }


def _deserialize_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrences packed by :func:`_serialize_blocks`, and whether each is resolved (``settled``)."""
    plane_bytes, bounds = unpack(blocks["places"].combine_chunks(), np.uint8)
    record_bytes = np.empty_like(plane_bytes)
    for byte_offset, positions in enumerate(
        _byte_plane_indices(bounds // OCCURRENCE_DTYPE.itemsize)
    ):
        record_bytes[byte_offset :: OCCURRENCE_DTYPE.itemsize] = plane_bytes[positions]
    return record_bytes.view(OCCURRENCE_DTYPE), np.repeat(
        blocks["settled"].to_numpy(), np.diff(bounds) // OCCURRENCE_DTYPE.itemsize
    )


def _byte_plane_indices(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each byte plane in blocks that store all first bytes, then all second bytes, and so on.

    Most planes are constant, so shuffle compression reduces them to almost nothing.
    """
    sizes = np.diff(bounds)
    positions = concat_ranges(bounds[:-1] * OCCURRENCE_DTYPE.itemsize, sizes)
    stride = np.repeat(sizes, sizes)
    for _ in range(OCCURRENCE_DTYPE.itemsize):
        yield positions
        positions = positions + stride
