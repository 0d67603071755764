"""Quality filters based on tokenizer fertility: reject text whose tokenization is an outlier for its language.

- Few characters per token indicate all-caps text, symbol noise or a wrong encoding; very many indicate filler.
- Many byte-fallback tokens indicate out-of-vocabulary characters.
- Low token entropy indicates menus, tables and other repetitive content.

Metrics use public vocabularies. Baselines are computed from the corpus itself, per language and script.
"""

import base64
import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import PassthroughColumns
from tallyhouse.llm.tasks import Columns, with_text_features, resident
from tallyhouse.llm.texts import (
    Texts,
    Words,
    combine,
    ranges_to_mask,
    group_bounds,
    group_sums,
    concat_ranges,
    rolling_hashes,
)
from tallyhouse.llm.tokenizing import WordEncoder
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize

REPEAT_NGRAM_SIZE = 8
SYMBOLS = b"#*$%&|<>"

# A letter's UTF-8 lead byte identifies its script accurately enough to select a baseline group.
_SCRIPT_LEAD_BYTES = {
    "none": [],
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": range(0xCE, 0xD0),
    "cyrillic": range(0xD0, 0xD5),
    "armenian": range(0xD5, 0xD7),
    "hebrew": [0xD7],
    "arabic": range(0xD8, 0xDC),
    "brahmic": [0xE0],
    "han_kana": range(0xE3, 0xEA),
    "hangul": range(0xEA, 0xEE),
}

# Standard pre-tokenization pattern for byte-level BPE.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Entropy is computed over blocks of this many tokens so that long and short texts are comparable.
_ENTROPY_BLOCK_SIZE = 128

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_METRIC_COLUMNS = [
    "chars_per_token",
    "chars_per_byte_token",
    "fallback_share",
    "token_entropy",
]


@dataclass(frozen=True)
class Vocabularies:
    """Paths to the two tokenizer vocabularies used to compute the metrics."""

    pieces: str
    """A SentencePiece model with byte fallback."""
    byte_ranks: str
    """A ``tiktoken`` byte-level BPE rank file, preferably multilingual."""


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds, plus the width of the tolerance band around each group's median."""

    min_words: int = 20
    max_repeat_percent: int = 30
    spread: float = 3.0
    """Half-width of the band, in interquartile ranges."""
    least_reach: Mapping[str, float] = field(
        default_factory=lambda: dict(zip(_METRIC_COLUMNS, (0.25, 0.25, 0.05, 0.04)))
    )
    """Minimum half-width per metric, so that a low-variance group doesn't reject harmless differences."""
    short_text: float = 50.0
    """Word count at which the band width doubles, since metrics of short texts are noisy."""
    small_group: float = 5.0
    """Group size at which the band width doubles, since medians of small groups are noisy."""


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Vocabularies,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute quality metrics for each full ``text`` and compare them with the baseline for its ``lang`` and script.

    Words are split on ASCII whitespace and tokenized individually. Returns one row per input row, with the ``keep``
    columns and:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
      ``n_repeat_words`` (words covered by an 8-gram that occurs more than once);
    - ``script``, ``chars_per_token``, ``chars_per_byte_token``, ``fallback_share`` and ``token_entropy`` (normalized by
      the maximum entropy for that token count);
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``out_of_band``: the names of the metrics outside their tolerance band;
    - ``kept``: whether the text passes both checks.

    Bands are computed from the deduplicated texts that pass the fixed thresholds. Null texts and texts without words
    score 0 and fail those thresholds. A null language forms its own group, and the only text in a group is always in
    band. Duplicate rows each get a result. Empty input returns no rows.
    """
    passthrough = PassthroughColumns(keep)
    fields = [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in _METRIC_COLUMNS),
        "script string",
    ]
    metrics_fn = functools.partial(_compute_metrics, vocabularies)
    metrics_df = with_text_features(
        docs.select(*passthrough.hidden(), "lang", "text"),
        metrics_fn,
        ", ".join(fields),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    metrics_df = metrics_df.withColumns(
        {"group": F.struct("lang", "script"), "base_failed": base_failed}
    )
    metrics_df = materialize(metrics_df.drop("text"))

    # Rounding bounds the number of distinct values, so exact quartiles need little memory.
    quartiles = [
        F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(f"usual_{name}")
        for name in _METRIC_COLUMNS
    ]
    distinct_df = (
        metrics_df.filter(~F.col("base_failed"))
        .select("group", "word_chars", *_METRIC_COLUMNS)
        .distinct()
    )
    baselines_df = materialize(
        distinct_df.groupBy("group").agg(F.count("*").alias("texts"), *quartiles)
    )

    outlier_metrics = F.array_compact(
        F.array(*(F.when(_is_outlier(name, rules), name) for name in _METRIC_COLUMNS))
    )
    result_df = skew_aware_join(metrics_df, baselines_df, "group", "left").withColumn(
        "out_of_band", outlier_metrics
    )
    result_df = result_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_band") == 0)
    )
    return passthrough.restore(
        result_df,
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *_METRIC_COLUMNS,
        "out_of_band",
    )


def drop_low_quality(
    docs: DataFrame, vocabularies: Vocabularies, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with all their columns."""
    passthrough = PassthroughColumns(docs.columns)
    aliased_df = docs.select(*passthrough.hidden(), "lang", "text")
    return passthrough.restore(
        evaluate_quality(
            aliased_df, vocabularies, rules, keep=aliased_df.columns[:-2]
        ).filter("kept")
    )


def _is_outlier(metric: str, rules: QualityRules) -> Column:
    q1, median, q3 = (F.col(f"usual_{metric}")[quartile] for quartile in range(3))
    half_width = F.greatest(rules.spread * (q3 - q1), F.lit(rules.least_reach[metric]))
    noise_factor = (
        1
        + F.try_divide(F.lit(rules.short_text), "n_words")
        + rules.small_group / F.col("texts")
    )
    return F.abs(F.col(metric) - median) > half_width * noise_factor


def _compute_metrics(vocabularies: Vocabularies, texts: Texts) -> Columns:
    words = texts.words()
    sp_encoder, is_fallback, bpe_encoder = _encoders(vocabularies)
    ids, bounds = sp_encoder(words)
    n_tokens = np.maximum(np.diff(bounds), 1)
    n_byte_tokens = np.maximum(np.diff(bpe_encoder(words)[1]), 1)
    n_chars = group_sums(words.inside & (texts.codes & 0xC0 != 0x80), texts.bounds)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return {
        "n_words": words.counts,
        "word_chars": n_chars,
        "n_symbols": group_sums(texts.among(SYMBOLS), texts.bounds),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
        "chars_per_token": n_chars / n_tokens,
        "chars_per_byte_token": n_chars / n_byte_tokens,
        "fallback_share": group_sums(is_fallback[ids], bounds) / n_tokens,
        "token_entropy": _normalized_entropy(ids, bounds),
        "script": _detect_scripts(texts),
    }


@resident
def _encoders(
    vocabularies: Vocabularies,
) -> tuple[WordEncoder, np.ndarray, WordEncoder]:
    """Return the SentencePiece encoder, a mask of its byte-fallback token ids, and the byte-level BPE encoder."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabularies.pieces)
    with open(vocabularies.byte_ranks, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return (
        WordEncoder(functools.partial(model.encode, num_threads=1), capacity=300_000),
        np.array([model.is_byte(token_id) for token_id in range(len(model))]),
        WordEncoder(
            lambda words: [encoding.encode_ordinary(f" {word}") for word in words],
            capacity=300_000,
        ),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    word_hashes = combine(
        words.encoded.indices.to_numpy().astype(np.uint64),
        words.owners.astype(np.uint64),
    )
    starts = words.window_starts(REPEAT_NGRAM_SIZE)
    ngram_hashes = rolling_hashes(word_hashes, REPEAT_NGRAM_SIZE)[starts]
    order = np.argsort(ngram_hashes)
    ngram_counts = np.diff(group_bounds(ngram_hashes[order]))
    repeat_starts = starts[order[np.repeat(ngram_counts > 1, ngram_counts)]]
    return group_sums(
        ranges_to_mask(repeat_starts, repeat_starts + REPEAT_NGRAM_SIZE, len(words)),
        words.bounds,
    )


def _normalized_entropy(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's block-wise token entropy, divided by the entropy it would have with no repeated tokens."""
    block_counts = -(-np.diff(bounds) // _ENTROPY_BLOCK_SIZE)
    text_indices = np.repeat(np.arange(len(block_counts)), block_counts)
    block_starts = bounds[text_indices] + _ENTROPY_BLOCK_SIZE * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    block_sizes = np.diff(block_starts, append=len(ids))
    run_bounds = group_bounds(
        np.sort(np.repeat(np.arange(len(block_sizes)) << 32, block_sizes) | ids)
    )
    token_counts = np.diff(run_bounds)
    max_entropy = np.bincount(
        text_indices, block_sizes * np.log2(block_sizes), len(block_counts)
    )
    redundancy = group_sums(
        token_counts * np.log2(token_counts), np.searchsorted(run_bounds, bounds)
    )
    return (max_entropy - redundancy) / np.maximum(max_entropy, 1)


def _detect_scripts(texts: Texts) -> np.ndarray:
    """Return the dominant script of each text, by letter count."""
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    letter_counts = [
        histograms[:, list(lead_bytes)].sum(axis=1)
        for lead_bytes in _SCRIPT_LEAD_BYTES.values()
    ]
    return np.array(list(_SCRIPT_LEAD_BYTES))[np.argmax(letter_counts, axis=0)]
