"""Detect benchmark questions and answers in training documents with an Aho-Corasick automaton.

Documents and benchmark items are normalized the same way: A-Z is lowercased, and every run of non-alphanumeric ASCII
characters is collapsed to one space. The documents are scanned map-side, without a shuffle.
"""

import math
from collections import defaultdict
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import PassthroughColumns
from tallyhouse.llm.tasks import Columns, with_text_features
from tallyhouse.llm.texts import (
    Texts,
    Words,
    ranges_to_mask,
    group_bounds,
    build_list_array,
)
from tallyhouse.sources.scratch import materialize

WINDOW_WORDS = 13

_SEPARATORS = bytes(code for code in range(0x80) if not chr(code).isalnum())
_HITS_SCHEMA = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_percent: float = 5,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``benchmark`` items (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. A document word is a *hit*
    if any occurrence of an n-gram covers it. Adds these columns, replacing existing ones of the same name:

    - ``n_words`` and ``n_hit``;
    - ``hits``, the matched spans as word indices and as code point offsets into the original text, end-exclusive;
    - ``item_ids``, the distinct ids of the matched items, sorted as strings;
    - ``contaminated``, true if at least one word and at least ``max_percent`` percent of all words are hits.

    An automaton uses about 100 times the size of its items in memory in each Python worker, so a benchmark larger than
    ``automaton_bytes`` is split into shards with one automaton each. Each shard is scanned separately, and only its hits
    are materialized. Spans in ``hits`` can overlap only when the benchmark is sharded.

    Null and empty texts have no words, in both documents and items. An item with a null id produces hits but is omitted
    from ``item_ids``. Each document row is evaluated independently, so duplicate rows and null ids pass through. An
    empty benchmark matches nothing.
    """
    passthrough = PassthroughColumns(docs.columns)
    flagged_df = _flag_contaminated(
        docs.select(*passthrough.hidden(), "text"),
        benchmark,
        window,
        max_percent,
        automaton_bytes,
    )
    return passthrough.restore(
        flagged_df, "n_words", "n_hit", "hits", "item_ids", "contaminated"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated, keeping all input columns."""
    passthrough = PassthroughColumns(docs.columns)
    flagged_df = find_contamination(
        docs.select(*passthrough.hidden(), "text"), benchmark, **options
    )
    return passthrough.restore(flagged_df.filter(~F.col("contaminated")))


def _flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_percent: float,
    automaton_bytes: int,
) -> DataFrame:
    shards = _split_benchmark(benchmark, automaton_bytes)
    docs = (
        _scan(docs, shards[0], window)
        if len(shards) == 1
        else _scan_sequentially(docs, shards, window)
    )
    n_hit = F.col("n_hit")
    docs = docs.withColumn("n_hit", _count_covered_words(F.col("hits")))
    return docs.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= max_percent * F.col("n_words"))
    )


def _split_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more shards of about ``shard_bytes`` each."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    ]


def _scan(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Add ``n_words``, plus the ``hits`` and ``item_ids`` for one benchmark shard."""
    matcher_bc = docs.sparkSession.sparkContext.broadcast(
        _WindowMatcher(items.toArrow(), window)
    )
    return with_text_features(
        docs,
        lambda texts: matcher_bc.value.scan(texts),
        f"n_words long, hits {_HITS_SCHEMA}, item_ids array<string>",
    )


def _scan_sequentially(
    docs: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Run :func:`_scan` as one job per shard and merge the results, so that no task holds more than one automaton."""
    # Materialize immediately so that every scan sees the same row ids.
    docs = materialize(docs.withColumn("row", F.monotonically_increasing_id()))
    result_cols = ["hits", "item_ids"]
    scan_dfs = (
        _scan(docs, items, window)
        .filter(F.size("hits") > 0)
        .select("row", *result_cols)
        for items in shards[1:]
    )
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(f"other_{name}") for name in result_cols
    )
    other_hits_df = (
        reduce(DataFrame.union, map(materialize, scan_dfs))
        .groupBy("row")
        .agg(*agg_exprs)
    )
    merged_cols = {
        name: F.array_sort(F.array_union(name, F.coalesce(f"other_{name}", name)))
        for name in result_cols
    }
    return (
        _scan(docs, shards[0], window)
        .join(other_hits_df, "row", "left")
        .withColumns(merged_cols)
    )


def _count_covered_words(hits: Column) -> Column:
    """Count the words covered by a sorted array of possibly overlapping spans."""

    def make_state(max_end: Column, word_count: Column) -> Column:
        return F.struct(
            max_end.cast("long").alias("reach"), word_count.cast("long").alias("words")
        )

    def merge_hit(acc: Column, hit: Column) -> Column:
        max_end = F.greatest(acc["reach"], hit["end_word"])
        return make_state(
            max_end,
            acc["words"] + max_end - F.greatest(acc["reach"], hit["first_word"]),
        )

    return F.aggregate(hits, make_state(F.lit(0), F.lit(0)), merge_hit)["words"]


def _normalise(texts: Texts) -> tuple[Words, str]:
    """Return the lowercased words and a single space-delimited string of them, with one character per byte.

    Each word's entry in ``offsets`` is the position of the space before it.
    """
    words = texts.lower().words(_SEPARATORS)
    return words, " " + words.spaced.decode("latin-1")


class _WindowMatcher:
    """Finds occurrences of benchmark n-grams in documents.

    Indexing all overlapping n-grams would add every word to the automaton ``window`` times. Instead, items are split
    into half-window chunks, so that every n-gram contains a complete chunk. When a chunk matches, the candidate n-grams
    around it are verified with an exact lookup.
    """

    def __init__(self, items: pa.Table, window: int):
        self._items, self._window = items, window

    @cached_property
    def _index(self) -> tuple[ahocorasick.Automaton, dict[str, list[str]]]:
        words, text = _normalise(Texts.of(self._items["text"].combine_chunks()))
        offsets = words.offsets.tolist()
        bounds = words.bounds.tolist()
        spans_by_chunk = defaultdict(set)
        ids_by_ngram = defaultdict(list)
        for item_id, item_start, item_end in zip(
            self._items["item_id"].to_pylist(), bounds, bounds[1:]
        ):
            ngram_size = min(self._window, item_end - item_start)
            chunk_size = (
                (ngram_size + 1) // 2
                if item_end - item_start > ngram_size
                else ngram_size
            )
            for start in (
                range(item_start, item_end - ngram_size + 1) if ngram_size else ()
            ):
                chunk_start = start + (item_start - start) % chunk_size
                anchor = offsets[chunk_start + chunk_size]
                spans_by_chunk[text[offsets[chunk_start] : anchor + 1]].add(
                    (offsets[start] - anchor, offsets[start + ngram_size] - anchor)
                )
                ids_by_ngram[
                    text[offsets[start] : offsets[start + ngram_size] + 1]
                ].append(item_id)
        automaton = ahocorasick.Automaton()
        for chunk, relative_spans in spans_by_chunk.items():
            automaton.add_word(chunk, tuple(relative_spans))
        automaton.make_automaton()
        return automaton, dict(ids_by_ngram)

    def scan(self, texts: Texts) -> Columns:
        automaton, ids_by_ngram = self._index
        words, text = _normalise(texts)
        matches = [
            (anchor + rel_start, anchor + rel_end)
            for anchor, relative_spans in (automaton.iter(text) if ids_by_ngram else ())
            for rel_start, rel_end in relative_spans
            if anchor + rel_start >= 0
            and anchor + rel_end < len(text)
            and text[anchor + rel_start : anchor + rel_end + 1] in ids_by_ngram
        ]
        match_offsets = np.array(matches, np.int64).reshape(-1, 2)
        start_words, end_words = np.searchsorted(words.offsets, match_offsets).T
        in_same_doc = words.owners[start_words] == words.owners[end_words - 1]

        item_ids = [set() for _ in range(len(texts))]
        doc_matches = zip(
            words.owners[start_words[in_same_doc]].tolist(),
            match_offsets[in_same_doc].tolist(),
        )
        for doc_index, ngram in {
            (doc_index, text[first : last + 1])
            for doc_index, (first, last) in doc_matches
        }:
            item_ids[doc_index].update(ids_by_ngram[ngram])

        hit_words = np.flatnonzero(
            ranges_to_mask(start_words[in_same_doc], end_words[in_same_doc], len(words))
        )
        span_bounds = group_bounds(
            hit_words - np.arange(len(hit_words)), words.owners[hit_words]
        )
        first = hit_words[span_bounds[:-1]]
        last = hit_words[span_bounds[1:] - 1]
        word_indices = np.stack([first, last + 1]) - words.bounds[words.owners[first]]
        code_points = texts.code_points(
            np.stack([words.starts[first], words.ends[last]])
        )
        hits = pa.StructArray.from_arrays(
            [*word_indices, *code_points], ["first_word", "end_word", "start", "end"]
        )
        return {
            "n_words": words.counts,
            "hits": build_list_array(hits, words.owners[first], len(texts)),
            "item_ids": [sorted(ids - {None}) for ids in item_ids],
        }
