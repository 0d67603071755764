"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated before comparison. If the bits are split into ``max_distance + 2`` blocks, two
fingerprints within that Hamming distance match exactly on at least two blocks, so only fingerprints that share such a
*bucket* are compared. Oversized buckets are split recursively on their remaining bits, which bounds the bucket size
without missing any pairs.
"""

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.bit_slices import unpack_bits, find_hamming_pairs, pack_bits
from tallyhouse.llm.columns import PassthroughColumns
from tallyhouse.llm.tasks import Columns, with_text_features, map_batches
from tallyhouse.llm.texts import Texts, group_bounds, concat_ranges
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_BUCKET_KEY = ["mask", "masked"]


def with_fingerprints(docs: DataFrame, shingle_size: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of each document's full text.

    A-Z is lowercased, and each shingle of ``shingle_size`` consecutive words is joined with spaces and hashed with
    XXH64. A shorter text forms a single shingle. A bit is set if it is set in more than half of the hashes, so null
    texts and texts with no words get 0.
    """
    return with_text_features(
        docs,
        lambda texts: {"fingerprint": _compute_fingerprints(texts, shingle_size)},
        "fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, with the ``keep`` columns, ``fingerprint``, ``component_id`` (the group's smallest
    ``doc_id``) and ``root`` (its smallest fingerprint). Null texts and texts with no words have fingerprint 0 and are
    linked like any other. Repeated rows are treated as exact duplicates. IDs do not affect grouping, and
    ``component_id`` is null only if every ID in the group is null. Empty input returns no rows.
    """
    passthrough = PassthroughColumns(keep)
    fingerprinted, clusters = _cluster_fingerprints(
        docs.select(*passthrough.hidden(), "doc_id", "text"), shingle_size, max_distance
    )
    component_ids = clusters.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = skew_aware_join(
        fingerprinted, skew_aware_join(clusters, component_ids, "root"), "fingerprint"
    )
    return passthrough.restore(labeled, "fingerprint", "component_id", "root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each :func:`near_duplicate_groups` group.

    The row with the smallest ``doc_id`` (nulls last) is kept, with ties broken by the smallest text hash. Any remaining
    ties are broken arbitrarily.
    """
    passthrough = PassthroughColumns(docs.columns)
    # Use separate key columns: Spark would cast a struct join key and then shuffle the texts a second time.
    sort_exprs = {
        "no_id": F.col("doc_id").isNull(),
        "id": F.zeroifnull("doc_id"),
        "hash": F.xxhash64("text"),
    }
    keyed = docs.select(*passthrough.hidden(), "doc_id", "text").withColumns(sort_exprs)
    key_cols = list(sort_exprs)
    fingerprinted, clusters = _cluster_fingerprints(
        keyed.select(*key_cols, "doc_id", "text"), shingle_size, max_distance
    )
    groups = skew_aware_join(fingerprinted, clusters, "fingerprint")
    canonical_keys = (
        groups.groupBy("root")
        .agg(F.min(F.struct(*key_cols)).alias("first"))
        .select("first.*")
    )
    # Partial aggregation reduces duplicate rows to one per task before the shuffle.
    deduplicated = keyed.drop("doc_id", "text").dropDuplicates(key_cols)
    return passthrough.restore(deduplicated.join(canonical_keys, key_cols, "left_semi"))


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 4096
) -> DataFrame:
    """Build edges ``low < high`` giving the same components as all ``fingerprint`` pairs within ``max_distance``."""

    def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for fingerprints, bounds in _iter_complete_buckets(batches):
            roots = _label_components(
                len(fingerprints),
                find_hamming_pairs(fingerprints.view(np.uint64), bounds, max_distance),
            )
            # Two oversized buckets can split into the same sub-bucket, which then contains a fingerprint twice.
            has_edge = fingerprints[roots] != fingerprints
            yield {"low": fingerprints[roots[has_edge]], "high": fingerprints[has_edge]}

    members = _assign_buckets(
        distinct_fingerprints, max_distance, max_bucket_size
    ).select(*_BUCKET_KEY, "fingerprint")
    sorted_members = members.repartition(*_BUCKET_KEY).sortWithinPartitions(
        *_BUCKET_KEY, "fingerprint"
    )
    return materialize(
        map_batches(sorted_members, compare_buckets, "low long, high long").distinct()
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows (without text), and each distinct fingerprint's ``first_id`` and ``root``."""
    fingerprinted = materialize(with_fingerprints(docs, shingle_size).drop("text"))
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    return fingerprinted, distinct_fingerprints.join(
        roots, "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_fingerprints(texts: Texts, shingle_size: int) -> np.ndarray:
    words = texts.lower().words()
    text_bytes = words.spaced
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_offset in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        word_starts = shingle_starts[batch_offset : batch_offset + _SHINGLES_PER_BATCH]
        doc_indices = words.owners[word_starts]
        word_ends = np.minimum(
            word_starts + shingle_size, words.bounds[doc_indices + 1]
        )
        byte_ranges = zip(
            words.offsets[word_starts].tolist(), (words.offsets[word_ends] - 1).tolist()
        )
        hashes = np.fromiter(
            (
                xxh64_intdigest(text_bytes[start:stop], _HASH_SEED)
                for start, stop in byte_ranges
            ),
            np.uint64,
        )
        doc_starts = group_bounds(doc_indices)[:-1]
        # Pack four 16-bit counters into each uint64. A batch has too few shingles to overflow a counter.
        packed_counters = unpack_bits(hashes).astype(np.uint16).view(np.uint64)
        bit_counts[doc_indices[doc_starts]] += np.add.reduceat(
            packed_counters, doc_starts
        ).view(np.uint16)
    return pack_bits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)


def _assign_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets keyed by ``mask`` and ``masked`` bits, so that every close pair shares one."""
    members = distinct_fingerprints.select(
        "fingerprint", F.lit(np.array(_refine_mask(0, max_distance))).alias("finer")
    )
    finished = []
    while True:
        members = members.select("fingerprint", F.explode("finer").alias("mask"))
        members = members.withColumn(
            "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        splittable = members.filter(64 - F.bit_count("mask") >= max_distance + 2)
        oversized = materialize(
            splittable.groupBy(*_BUCKET_KEY)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        # Safe to collect: max_distance bounds the number of masks, regardless of the number of fingerprints.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return functools.reduce(DataFrame.unionByName, finished, members)
        finished.append(skew_aware_join(members, oversized, _BUCKET_KEY, "left_anti"))
        refinements = pa.table(
            {
                "mask": masks,
                "finer": [_refine_mask(mask, max_distance) for mask in masks],
            }
        )
        members = skew_aware_join(members, oversized, _BUCKET_KEY, "left_semi")
        members = members.join(
            F.broadcast(
                distinct_fingerprints.sparkSession.createDataFrame(refinements)
            ),
            "mask",
        )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return signed masks extending ``mask``, such that any ``max_distance`` other bits lie outside at least one."""
    free_bits = np.int64(1) << np.array(
        [bit for bit in range(64) if not mask >> bit & 1]
    )
    block_masks = [
        int(np.bitwise_or.reduce(block))
        for block in np.array_split(free_bits, max_distance + 2)
    ]
    return [
        mask | left | right for left, right in itertools.combinations(block_masks, 2)
    ]


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and their bucket bounds, buffering any bucket that spans batches until it is complete."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        bounds = group_bounds(buffer[0], buffer[1])[:-1]
        if len(bounds) > 1:
            yield buffer[2, : bounds[-1]], bounds
            buffer = buffer[:, bounds[-1] :]
    yield buffer[2], group_bounds(buffer[0], buffer[1])


def _label_components(
    num_nodes: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each node with the smallest index in its connected component, using union-find."""
    parents = np.arange(num_nodes)
    for left, right in edges:
        while (parents[left] != parents[right]).any():
            np.minimum.at(
                parents,
                np.maximum(parents[left], parents[right]),
                np.minimum(parents[left], parents[right]),
            )
            while (parents != parents[parents]).any():
                parents = parents[parents]
    return parents
