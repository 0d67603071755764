"""Exact substring deduplication: keep only the first occurrence of long passages, across and within documents.

1. Recompression assigns each sliding window of words an anchor symbol, usually shared with neighbouring windows.
   Identical windows have the same anchor, so a window whose anchor occurs once in the corpus is unique. Only the
   anchors are shuffled.
2. Candidate windows (those with a repeated anchor or no anchor) are verified with 96-bit hashes of their full content.
3. The words of every window that duplicates an earlier one are removed.

The text itself is shuffled once, to join it with the results of the first two steps.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.recompression import window_anchors
from tallyhouse.llm.repeats import OCCURRENCE_DTYPE, SPAN_DTYPE, find_repeated_spans
from tallyhouse.llm.tasks import Columns, map_batches, iter_text_slices
from tallyhouse.llm.texts import (
    Texts,
    Words,
    counts_to_bounds,
    ranges_to_mask,
    group_bounds,
    group_sums,
    pack,
    unpack,
    rolling_hashes,
)
from tallyhouse.operators.joins import get_shuffle_partitions, skew_aware_join

WINDOW_WORDS = 20

# Maximum bytes of input text per bucket. A task holds one bucket of occurrences in memory.
_BUCKET_TEXT_BYTES = 8 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shortest_anchor: int = 4
) -> DataFrame:
    """Remove from ``text`` the words of every window that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. A window is ``window`` consecutive words of
    one document, and *earlier* means a smaller ``doc_id``, or a smaller offset in the same document. All windows are
    evaluated against the original input. ``shortest_anchor`` only shifts work between the steps and does not affect the
    result: short anchors match by chance too often.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` for each input row. Each word is removed
    together with its trailing whitespace. Null text is treated as empty. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text count as one document and all get the same result.
    Empty input returns no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    doc_stats = docs.groupBy("doc_id").agg(
        F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows")
    )
    text_bytes, has_duplicate_ids = doc_stats.agg(
        F.zeroifnull(F.sum("bytes")), F.max("rows") > 1
    ).first()
    # Every shuffled occurrence carries its document key, so skip the tie-breaking hash when the id is already unique.
    tag = F.when(
        F.lit(bool(has_duplicate_ids)) | F.col("doc_id").isNull(),
        F.xxhash64("doc_id", "text"),
    ).otherwise(0)
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    keyed_docs = docs.select(doc_key.alias("doc"), tag.alias("tag"), "doc_id", "text")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_buckets = num_partitions * max(
        1, math.ceil(text_bytes / _BUCKET_TEXT_BYTES / num_partitions)
    )

    def join_spans(spans: DataFrame, how: str) -> DataFrame:
        return skew_aware_join(keyed_docs, spans, ["doc", "tag"], how)

    def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _remove_spans(rows, texts, window)
            for rows, texts in iter_text_slices(batches)
        )

    # Truncating anchor hashes is safe: a collision only costs an extra verification.
    name_bits = min(text_bytes.bit_length() + 2, 64)
    find_anchors = functools.partial(
        _find_anchor_occurrences,
        window=window,
        shortest=shortest_anchor,
        name_bits=name_bits,
    )
    candidate_spans = find_repeated_spans(
        keyed_docs, find_anchors, num_buckets, with_earliest=True
    )
    find_windows = functools.partial(_find_window_occurrences, window=window)
    repeated_spans = find_repeated_spans(
        join_spans(candidate_spans, "inner"),
        find_windows,
        num_buckets,
        with_earliest=False,
    )
    output_schema = "doc_id long, n_words long, n_removed long, text string"
    return map_batches(
        join_spans(repeated_spans, "left"), remove_repeats, output_schema
    )


def _find_anchor_occurrences(
    rows: pa.RecordBatch, texts: Texts, window: int, shortest: int, name_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of windows that share an anchor, keyed by its hash, and the runs that have no anchor."""
    words = texts.words()
    window_starts = words.window_starts(window)
    if not window_starts.size:
        return np.zeros(0, OCCURRENCE_DTYPE), np.zeros(0, OCCURRENCE_DTYPE)
    anchors, anchor_hashes = window_anchors(words.names(), window, shortest)
    run_bounds = group_bounds(anchors[window_starts], words.owners[window_starts])
    run_starts = window_starts[run_bounds[:-1]]
    occurrences = _build_occurrences(rows, words, run_starts, np.diff(run_bounds))
    has_anchor = anchors[run_starts] >= 0
    occurrences["name"][has_anchor] = (
        anchor_hashes[anchors[run_starts[has_anchor]]] >> 64 - name_bits
    )
    return occurrences[has_anchor], occurrences[~has_anchor]


def _find_window_occurrences(
    rows: pa.RecordBatch, texts: Texts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an occurrence for every window that starts in the rows' spans, keyed by a hash of all its words."""
    words = texts.words()
    starts, ends = _spans_to_word_ranges(rows, words)
    is_start = ranges_to_mask(starts, ends, len(words))
    in_window = ranges_to_mask(starts, ends + window - 1, len(words))
    hashes = words.names(in_window)
    window_starts = np.flatnonzero(is_start[in_window])
    occurrences = _build_occurrences(rows, words, np.flatnonzero(is_start), 1)
    occurrences["name"], occurrences["check"] = (
        rolling_hashes(hashes, window)[window_starts],
        rolling_hashes(~hashes, window)[window_starts] >> 32,
    )
    return occurrences, occurrences[:0]


def _remove_spans(rows: pa.RecordBatch, texts: Texts, window: int) -> Columns:
    words = texts.words()
    starts, ends = _spans_to_word_ranges(rows, words)
    is_removed = ranges_to_mask(starts, ends + window - 1, len(words))
    text_ends = texts.bounds[1:] - 1
    next_starts = np.minimum(
        np.append(words.starts, len(texts.data))[1:], text_ends[words.owners]
    )
    cut_points = np.stack(
        [words.starts[is_removed], next_starts[is_removed]], axis=1
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(cut_points) + 1) % 2 == 0,
        np.diff(cut_points, prepend=0, append=len(texts.data)),
    )
    keep_mask[text_ends] = False
    output_sizes = (
        text_ends
        - texts.bounds[:-1]
        - group_sums((next_starts - words.starts) * is_removed, words.bounds)
    )
    return {
        "doc_id": rows["doc_id"],
        "n_words": words.counts,
        "n_removed": group_sums(is_removed, words.bounds),
        "text": pack(texts.codes[keep_mask], counts_to_bounds(output_sizes)).view(
            pa.large_string()
        ),
    }


def _build_occurrences(
    rows: pa.RecordBatch, words: Words, starts: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    row_indices = words.owners[starts]
    occurrences = np.zeros(len(starts), OCCURRENCE_DTYPE)
    occurrences["doc"], occurrences["tag"] = (
        rows["doc"].to_numpy()[row_indices],
        rows["tag"].to_numpy()[row_indices],
    )
    occurrences["start"], occurrences["count"] = (
        starts - words.bounds[row_indices],
        counts,
    )
    return occurrences


def _spans_to_word_ranges(
    rows: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the rows' spans to half-open ranges of word indices within the batch."""
    spans, bounds = unpack(rows["spans"].fill_null(b""), SPAN_DTYPE)
    starts = np.repeat(words.bounds[:-1], np.diff(bounds)) + spans["start"]
    return starts, starts + spans["count"]
