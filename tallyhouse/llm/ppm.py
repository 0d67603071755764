"""Document scoring with prediction by partial matching (PPM; Cleary and Witten, 1984, with Moffat's escape method C).

The model predicts each byte from the longest context of preceding bytes seen in training. If the byte never followed
that context, the model *escapes* to the next shorter context at a cost, and *excludes* the bytes already ruled out.

The context trie is stored as a Spark table, so it does not need pruning to fit on one machine. Each edge is an n-gram
(``gram``): a context and the next byte, packed into an integer with the most recent byte least significant. A byte's
code length depends only on its n-gram, so it is computed once per distinct n-gram. The most frequent n-grams are
resolved with a map-side broadcast lookup, and the rest with a join.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import PassthroughColumns
from tallyhouse.llm.tasks import (
    Columns,
    with_text_features,
    map_batches,
    iter_text_slices,
)
from tallyhouse.llm.texts import Texts, Words, counts_to_bounds, group_sums
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize

DEFAULT_ORDER = 4

# Words never contain a line feed, so it is safe to use as both start padding and the end-of-text marker.
_BOUNDARY_MARKER = b"\n"
_MAX_BROADCAST_WORD_LENGTH = 64
_COMBINER_BUFFER_SIZE = 1 << 20
_COUNTS_SCHEMA = "gram long, word binary, trained long, seen long"


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = DEFAULT_ORDER,
    keep: Sequence[str] = ("doc_id",),
    max_broadcast_keys: int = 500_000,
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, and score the full ``text`` of every document.

    Each text is normalized by lowercasing A-Z, joining its words with single spaces and appending an end marker.
    Returns one row per input row, with the ``keep`` columns and:

    - ``score``: the text's log10 probability using contexts of up to ``order`` bytes, along with ``bits_per_byte``;
    - ``n_tokens``: the number of words plus the end marker;
    - ``n_known``: how many of those tokens occur among the ``train_tokens`` training tokens;
    - ``base_score``: a baseline log10 probability under a unigram word model with add-one smoothing.

    At most ``max_broadcast_keys`` n-grams and as many words are broadcast; the limit does not affect scores. Null text
    is treated as empty, so only its end marker is scored. A null ``is_training`` is treated as false, and with no
    training documents all bytes are equally likely. Duplicate rows each count in training and are each scored. Empty
    input returns no rows.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must lie between 0 and 6")
    passthrough = PassthroughColumns(keep)
    docs = docs.select(
        *passthrough.hidden(),
        "text",
        F.coalesce(is_training, F.lit(False)).alias("training"),
    )
    counts = materialize(_count(docs.select("text", "training"), order))
    ngrams = materialize(
        _log_probabilities(counts.where(F.col("gram").isNotNull()), order)
    )
    words = counts.where(F.col("word").isNotNull()).select(
        "word", F.col("trained").cast("double"), "seen"
    )
    words = words.toDF("key", "value", "seen")

    doc_totals = _lookup_scores(
        docs.drop("training"), ngrams, words, order, max_broadcast_keys
    )

    n_train_docs = docs.where("training").count()
    train_tokens, vocab_size = words.agg(
        F.zeroifnull(F.sum("value")), F.count_if(F.col("value") > 0)
    ).first()
    train_tokens = int(train_tokens) + n_train_docs
    vocab_size = vocab_size + (n_train_docs > 0)
    base_score = (
        F.col("word_sum")
        + math.log10(n_train_docs + 1)
        - F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
    )
    scored = doc_totals.withColumns(
        {
            "n_known": F.col("n_known") + int(n_train_docs > 0),
            "train_tokens": F.lit(train_tokens).cast("long"),
            "base_score": base_score,
            "bits_per_byte": -F.col("score") * math.log2(10) / F.col("n_bytes"),
        }
    )
    return passthrough.restore(
        scored,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def _extract_ngrams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end marker, and each text's bounds in that array."""
    text_offsets = words.offsets[words.bounds].tolist()
    lines = (
        _BOUNDARY_MARKER * 7 + words.spaced[start:end][:-1] + _BOUNDARY_MARKER
        for start, end in zip(text_offsets, text_offsets[1:])
    )
    windows = [np.ndarray(len(line) - 7, ">i8", line, strides=(1,)) for line in lines]
    return np.concatenate(windows, dtype=np.int64) & 256 ** (
        order + 1
    ) - 1, counts_to_bounds([len(view) for view in windows])


def _count(docs: DataFrame, order: int) -> DataFrame:
    """Count each ``gram`` and ``word`` across all documents (``seen``) and training documents (``trained``)."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        ngram_combiner = _CountCombiner("gram")
        word_combiner = _CountCombiner("word")
        for rows, texts in iter_text_slices(batches):
            words = texts.lower().words()
            is_training = rows["training"].to_numpy(zero_copy_only=False)
            ngrams, bounds = _extract_ngrams(words, order)
            flagged_ngrams, counts = np.unique(
                ngrams << 1 | np.repeat(is_training, np.diff(bounds)),
                return_counts=True,
            )
            yield from ngram_combiner.add(
                flagged_ngrams >> 1, counts * (flagged_ngrams & 1), counts
            )
            vocab = words.encoded.dictionary
            word_ids = words.encoded.indices.to_numpy()
            train_counts = np.bincount(
                word_ids[is_training[words.owners]], minlength=len(vocab)
            )
            yield from word_combiner.add(vocab, train_counts, np.bincount(word_ids))
        yield from ngram_combiner.flush()
        yield from word_combiner.flush()

    agg_exprs = [F.sum(name).alias(name) for name in ("trained", "seen")]
    return (
        map_batches(docs, count_keys, _COUNTS_SCHEMA)
        .groupBy("gram", "word")
        .agg(*agg_exprs)
    )


class _CountCombiner:
    """Map-side combiner that pre-aggregates counts by key in bounded memory, reducing the rows sent to Spark."""

    def __init__(self, key: str):
        self._key, self._parts = key, []

    def add(
        self,
        keys: np.ndarray | pa.Array,
        train_counts: np.ndarray,
        total_counts: np.ndarray,
    ) -> Iterator[Columns]:
        self._parts.append(
            pa.table({"key": keys, "trained": train_counts, "seen": total_counts})
        )
        if sum(map(len, self._parts)) > _COMBINER_BUFFER_SIZE:
            self._parts = [self._summed()]
            if len(self._parts[0]) > _COMBINER_BUFFER_SIZE // 2:
                yield from self.flush()

    def flush(self) -> Iterator[Columns]:
        if self._parts:
            keys, train_counts, total_counts = (
                column.combine_chunks() for column in self._summed().columns
            )
            self._parts, nulls = [], pa.nulls(len(keys))
            yield {
                "gram": nulls,
                "word": nulls,
                self._key: keys,
                "trained": train_counts,
                "seen": total_counts,
            }

    def _summed(self) -> pa.Table:
        groups = pa.concat_tables(self._parts).group_by("key", use_threads=False)
        sums = groups.aggregate([("trained", "sum"), ("seen", "sum")])
        return pa.table(
            {
                "key": sums["key"],
                "trained": sums["trained_sum"],
                "seen": sums["seen_sum"],
            }
        )


def _log_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """For each n-gram (``key``), compute the log10 probability (``value``) of its last byte given its context.

    The probability is ``weight / mass``. A context's mass is its training count plus one escape per distinct byte. A
    byte seen in training is weighted by its count. Unseen bytes split the escape count in proportion to their share of
    the shorter context's mass, after excluding the seen bytes. A context has at most 256 edges and an edge at most 256
    extensions, so neither the windows nor the joins have a hot key.
    """
    levels = [counts.select("gram", "trained", "seen")]
    for length in range(order, 0, -1):
        by_suffix = levels[0].groupBy((F.col("gram") % 256**length).alias("gram"))
        levels.insert(0, by_suffix.agg(F.sum("trained").alias("trained")))

    context_window = Window.partitionBy(F.shiftright("gram", 8))
    is_known = F.col("trained") > 0
    escape_count = F.count_if(is_known).over(context_window)
    excluded_weight = F.sum(F.when(is_known, F.col("weight"))).over(context_window)
    edges = None
    for length, level in enumerate(levels):
        if edges is None:
            level = level.withColumns({"weight": F.lit(1.0), "mass": F.lit(256.0)})
        else:
            lower_order = edges.select(F.col("gram").alias("suffix"), "weight", "mass")
            level = level.join(
                lower_order, F.col("gram") % 256**length == F.col("suffix")
            )
        escape_weight = F.try_divide(
            escape_count * F.col("weight"), F.col("mass") - excluded_weight
        )
        edges = level.withColumns(
            {
                "weight": F.when(is_known, F.col("trained"))
                .when(escape_count > 0, escape_weight)
                .otherwise(F.col("weight")),
                "mass": F.when(
                    escape_count > 0,
                    F.sum("trained").over(context_window) + escape_count,
                ).otherwise(F.col("mass")),
            }
        )
    return edges.select(
        F.col("gram").alias("key"),
        F.log10(F.col("weight") / F.col("mass")).alias("value"),
        "seen",
    )


class _FrequentKeyLookup:
    """Map-side ``key`` to ``value`` lookup holding up to ``limit`` rows with the highest ``seen`` counts."""

    def __init__(self, df: DataFrame, limit: int):
        frequency_bin = F.floor(4 * F.log2("seen")).alias("magnitude")
        histogram = sorted(df.groupBy(frequency_bin).count().collect(), reverse=True)
        top_bins = histogram[
            : np.searchsorted(
                np.cumsum([size for _, size in histogram]), limit, "right"
            )
        ]
        self._rows = (
            df.where(frequency_bin.isin([bin_id for bin_id, _ in top_bins]))
            .select("key", "value")
            .toArrow()
        )

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self._rows["key"].to_numpy()), np.append(
            self._rows["value"].to_numpy(), 0.0
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's value (0 if missing) and a mask of the missing keys."""
        index, values = self._index
        positions = index.get_indexer(keys)
        return values[positions], positions < 0


def _lookup_scores(
    docs: DataFrame,
    ngrams: DataFrame,
    words: DataFrame,
    order: int,
    max_broadcast_keys: int,
) -> DataFrame:
    """Replace ``text`` with its token and byte counts and lookup totals: ``score``, ``word_sum`` and ``n_known``."""
    short_words = words.where(F.length("key") <= _MAX_BROADCAST_WORD_LENGTH)
    lookups = _FrequentKeyLookup(ngrams, max_broadcast_keys), _FrequentKeyLookup(
        short_words, max_broadcast_keys
    )
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(lookups)
    schema = (
        "n_tokens long, n_bytes long, score double, word_sum double, n_known long, "
    )
    schema += "rare_grams array<long>, rare_words array<binary>"
    partial_scores = with_text_features(
        docs,
        lambda texts: _sum_frequent_scores(texts, order, *broadcast_lookups.value),
        schema,
    )
    # Materialize immediately so that every downstream read sees the same generated row IDs.
    partial_scores = materialize(
        partial_scores.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    def join_rare_keys(keys_col: str, lookup_df: DataFrame):
        return skew_aware_join(
            partial_scores.select("row", F.explode(keys_col).alias("key")),
            lookup_df,
            "key",
        ).groupBy("row")

    rare_ngram_sums = join_rare_keys("rare_grams", ngrams).agg(
        F.sum("value").alias("rare_score")
    )
    rare_word_sums = join_rare_keys("rare_words", words.where(F.col("value") > 0)).agg(
        F.sum(F.log10(F.col("value") + 1)).alias("rare_word_sum"),
        F.count("*").alias("rare_n_known"),
    )
    totals = {
        name: F.col(name) + F.zeroifnull(f"rare_{name}")
        for name in ("score", "word_sum", "n_known")
    }
    return (
        partial_scores.join(rare_ngram_sums, "row", "left")
        .join(rare_word_sums, "row", "left")
        .withColumns(totals)
    )


def _sum_frequent_scores(
    texts: Texts,
    order: int,
    frequent_ngrams: _FrequentKeyLookup,
    frequent_words: _FrequentKeyLookup,
) -> Columns:
    words = texts.lower().words()
    ngrams, bounds = _extract_ngrams(words, order)
    log_probs, is_rare_ngram = frequent_ngrams.look_up(ngrams)
    vocab = words.encoded.dictionary
    word_ids = words.encoded.indices.to_numpy()
    counts, is_rare_word = frequent_words.look_up(vocab.to_numpy(zero_copy_only=False))
    rare_ngram_indices = np.flatnonzero(is_rare_ngram)
    rare_word_indices = np.flatnonzero(is_rare_word[word_ids])
    return {
        "n_tokens": words.counts + 1,
        "n_bytes": np.diff(bounds),
        "score": group_sums(log_probs, bounds),
        "word_sum": group_sums(np.log10(counts + 1)[word_ids], words.bounds),
        "n_known": group_sums((counts > 0)[word_ids], words.bounds),
        "rare_grams": pa.LargeListArray.from_arrays(
            np.searchsorted(rare_ngram_indices, bounds), ngrams[rare_ngram_indices]
        ),
        "rare_words": pa.LargeListArray.from_arrays(
            np.searchsorted(rare_word_indices, words.bounds),
            vocab.take(word_ids[rare_word_indices]),
        ),
    }
