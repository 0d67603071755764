"""Detect and redact PII using validated patterns and a skip-chain conditional random field (CRF).

The patterns find unambiguous matches. The CRF uses those as features, adds names, secrets and numbers identified by a
context cue, and propagates each label to the other mentions in the same document: after "Dear Ms. Okafor", a bare
"OKAFOR" pages later is also tagged as a name. Documents are tagged within their partition, without a shuffle.

A token is a PII candidate if it starts with an uppercase letter in any script, contains a digit or ``@``, or follows a
cue anywhere in its document. All other tokens are treated as non-PII and only serve as features of their neighbours.
"""

import random
import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import unique_column_name
from tallyhouse.llm.crf import TokenGraph, SkipChainCrf
from tallyhouse.llm.pii_examples import Example, get_cue_suffixes, make_example
from tallyhouse.llm.pii_patterns import KINDS, Span, find_validated_spans
from tallyhouse.llm.sampling import sample_passages
from tallyhouse.llm.tasks import Columns, with_text_features
from tallyhouse.llm.texts import (
    Texts,
    Words,
    combine,
    extract_ranges,
    group_bounds,
    group_sums,
    build_list_array,
    concat_ranges,
)

# Label 0 is non-PII; every other label is an index into KINDS plus one.
_NUM_LABELS = len(KINDS) + 1

_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_JOINERS = b"._%+-@"
_PASSAGE_CHARS = 400
_LONG_RUN_LENGTH = 5
_WHOLE_NUMBER_BYTES = 7


def fit_tagger(examples: Sequence[Example]) -> SkipChainCrf:
    """Train the CRF on annotated texts. With no examples, it detects nothing beyond the pattern matches."""
    texts = Texts.of(pa.array([text for text, _ in examples], pa.binary()))
    tokens = _Tokens(texts)
    return SkipChainCrf.fit(
        tokens.graph(),
        tokens.labels(_table(texts, [spans for _, spans in examples])),
        _NUM_LABELS,
    )


def fit_tagger_to_corpus(
    docs: DataFrame, num_passages: int = 2000, seed: int = 0
) -> SkipChainCrf:
    """Train the CRF on synthetic examples built from at most ``num_passages`` passages (up to 400 characters) of ``docs``."""
    rng = random.Random(seed)
    sample = (
        sample_passages(docs, num_passages, _PASSAGE_CHARS)
        .select(F.col("text").cast("binary"))
        .collect()
    )
    passages = [bytes(row.text) for row in sample] or [b""]
    return fit_tagger(
        [make_example(passages[i % len(passages)], rng) for i in range(num_passages)]
    )


def detect_pii(
    docs: DataFrame, tagger: SkipChainCrf, min_probability: float = 0.7
) -> DataFrame:
    """Add a ``spans`` column with the PII in each full ``text``, sorted by start and then by ``KINDS`` order.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``validated`` flag for pattern
    matches. Validated spans are always included, and may overlap if their kinds differ. The CRF adds any other token
    that it labels with at least ``min_probability``, along with all other mentions of that token in the text.

    Null and empty texts have no spans. Rows are tagged independently, so duplicate rows, null ids and other columns
    pass through; only an existing ``spans`` column is overwritten. Empty input returns no rows.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag_batch(texts: Texts) -> Columns:
        start, kind, end, validated = _detect_spans(
            texts, broadcast_tagger.value, min_probability
        ).T.copy()
        fields = [
            pa.array(KINDS).take(kind),
            texts.code_points(start),
            texts.code_points(end),
            validated > 0,
        ]
        spans = pa.StructArray.from_arrays(
            fields, ["kind", "start", "end", "validated"]
        )
        return {
            "spans": build_list_array(
                spans, np.searchsorted(texts.bounds, start, "right") - 1, len(texts)
            )
        }

    return with_text_features(
        docs,
        tag_batch,
        "spans array<struct<kind: string, start: long, end: long, validated: boolean>>",
    )


def redact_pii(
    docs: DataFrame, tagger: SkipChainCrf, min_probability: float = 0.7
) -> DataFrame:
    """Replace each span that :func:`detect_pii` finds in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. If redacting a span exposes an adjacent valid match, that is
    redacted too. A null text stays null, and all rows and other columns pass through.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    output_col = unique_column_name(docs, "redacted")

    def redact_batch(texts: Texts) -> Columns:
        spans = _detect_spans(texts, broadcast_tagger.value, min_probability)
        spans_per_text = np.split(
            spans, np.searchsorted(spans[:, 0], texts.bounds[1:-1])
        )
        relative_spans = (
            (text_spans - [offset, 0, offset, 0]).tolist()
            for text_spans, offset in zip(spans_per_text, texts.bounds)
        )
        return {
            output_col: pa.array(
                map(_redacted, texts, relative_spans), pa.binary()
            ).view(pa.string())
        }

    redacted_df = with_text_features(docs, redact_batch, f"{output_col} string")
    return redacted_df.withColumn(
        "text", F.when(F.col("text").isNotNull(), F.col(output_col))
    ).drop(output_col)


def _redacted(text: bytes, spans: Sequence[Span]) -> bytes:
    while spans:
        parts, cursor = [], 0
        for start, kind, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{KINDS[kind].upper()}]".encode()]
            cursor = max(cursor, end)
        text = b"".join(parts) + text[cursor:]
        spans = sorted(find_validated_spans(text))
    return text


def _detect_spans(
    texts: Texts, tagger: SkipChainCrf, min_probability: float
) -> np.ndarray:
    """Return all spans as sorted rows of :class:`Span` fields, with byte offsets into the batch buffer."""
    tokens = _Tokens(texts)
    labels = _predict_labels(tokens, tagger, min_probability) * (tokens.evidence == 0)
    bounds = group_bounds(labels, np.cumsum(~tokens.continues))
    first, last = bounds[:-1], bounds[1:] - 1
    crf_spans = np.stack(
        [
            tokens.starts[first],
            labels[first] - 1,
            tokens.ends[last],
            np.zeros_like(first),
        ],
        axis=1,
    )
    spans = np.concatenate([tokens.validated, crf_spans[labels[first] > 0]])
    return spans[np.lexsort([spans[:, 1], spans[:, 0]])]


def _predict_labels(
    tokens: "_Tokens", tagger: SkipChainCrf, min_probability: float
) -> np.ndarray:
    """Label each node from the most confident PII mention of the same entity, falling back to its own prediction.

    The CRF accumulates weak evidence from uncued mentions, so enough of them could override a cue or substitute for
    one. Each mention is therefore first scored in isolation. Repeats that score as non-PII in that pass contribute no
    evidence for a label, and the most confident mention from either pass propagates to all the others as if over a
    single skip edge.
    """
    unlinked_probs = tagger.marginals(tokens.graph(linked=False))
    graph = tokens.graph()
    _, (_, repeats) = graph.edges
    linked_probs = tagger.marginals(
        graph, passive=repeats[unlinked_probs.argmax(axis=0)[repeats] == 0]
    )
    node_labels = linked_probs.argmax(axis=0) * (
        linked_probs.max(axis=0) >= min_probability
    )

    pii_probs = np.maximum(
        *(
            probs[1:] * (probs[1:] > probs[0])
            for probs in (linked_probs, unlinked_probs)
        )
    )
    pii_labels = pii_probs.argmax(axis=0) + 1
    confidence = pii_probs.max(axis=0)
    entity_keys = tokens.things()
    order = np.lexsort([-confidence, entity_keys])
    best_mention = order[np.searchsorted(entity_keys[order], entity_keys)]

    _, skip_weights = tagger.edge_weights
    propagation_probs = 1 / (1 + np.exp(skip_weights[:, 0] - skip_weights.diagonal()))
    should_propagate = (confidence > 0) & (
        confidence * propagation_probs[pii_labels] >= min_probability
    )
    return np.where(
        should_propagate[best_mention], pii_labels[best_mention], node_labels
    )


def _table(texts: Texts, spans: Sequence[Sequence[Span]]) -> np.ndarray:
    """Flatten per-text spans into the rows of one array, with byte offsets into the batch buffer."""
    rows = [
        (offset + span.start, span.kind, offset + span.end, span.validated)
        for offset, text_spans in zip(texts.bounds.tolist(), spans)
        for span in text_spans
    ]
    return np.array(rows, np.int64).reshape(-1, len(Span._fields))


def _casefold(token: bytes) -> bytes:
    """Case-fold a token, treating the Turkish dotted and dotless i as the same letter."""
    uppercased = token.decode(errors="surrogateescape").upper().replace("İ", "I")
    return uppercased.casefold().encode(errors="surrogateescape")


class _Tokens:
    """The PII candidate tokens of a batch, which form the nodes of its CRF graph."""

    def __init__(self, texts: Texts):
        self._texts = texts
        codes = texts.codes
        is_token_byte = texts.among(_LETTERS_AND_DIGITS).copy()
        # Latin-1 symbols and Unicode punctuation (dashes, curly quotes, etc.) also delimit tokens, but the letters
        # U+2C00 to U+2DFF, which share the punctuation's lead byte, do not.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            symbol_starts = np.flatnonzero(codes == lead_byte)
            symbol_starts = symbol_starts[
                (lead_byte == 0xC2) | (codes[symbol_starts + 1] & 0xF8 != 0xB0)
            ]
            is_token_byte.put(
                symbol_starts[:, None] + np.arange(length), False, mode="clip"
            )
        is_token_byte[1:-1] |= (
            texts.among(_JOINERS)[1:-1] & is_token_byte[:-2] & is_token_byte[2:]
        )
        self._words = words = Words(texts, is_token_byte)

        self._octets = np.ndarray(
            len(codes), "<u8", texts.data.lower() + bytes(7), strides=(1,)
        )
        is_capitalized, is_caseless = self._initials()
        self._digits, self._at_signs = self._count(string.digits.encode()), self._count(
            b"@"
        )
        has_pii_shape = is_capitalized | (self._digits + self._at_signs > 0)
        self._nodes = np.flatnonzero(has_pii_shape | self._cued(~has_pii_shape))
        self._plain = ~(has_pii_shape | is_caseless)[self._nodes]
        self.starts, self.ends = words.starts[self._nodes], words.ends[self._nodes]

        scan_mask = group_sums(self._digits + self._at_signs, words.bounds) > 0
        self.validated = _table(
            texts,
            [
                find_validated_spans(text) if should_scan else ()
                for text, should_scan in zip(texts, scan_mask)
            ],
        )
        self.evidence = self.labels(self.validated)

        gaps = self._head(np.append(0, self.ends)[:-1], self.starts)
        self.continues = np.isin(
            gaps, [int.from_bytes(gap, "little") for gap in (b" ", b") ", b" (", b"'")]
        )
        self.continues[:1] = False
        self.continues[1:] &= self._plain[1:] == self._plain[:-1]

    def labels(self, spans: np.ndarray) -> np.ndarray:
        """Return, for each node, the label of a span that overlaps it, or 0 if there is none."""
        first = np.searchsorted(self.ends, spans[:, 0], "right")
        end = np.searchsorted(self.starts, spans[:, 2])
        labels = np.zeros(len(self.starts), np.int64)
        labels[concat_ranges(first, end - first)] = np.repeat(
            spans[:, 1] + 1, end - first
        )
        return labels

    def graph(self, linked: bool = True) -> TokenGraph:
        """Build the graph of node features, chain edges and, if ``linked`` is true, skip edges between mentions."""
        chain_targets = np.flatnonzero(self.continues)
        skip_edges = (
            self._skip_edges() if linked else (chain_targets[:0], chain_targets[:0])
        )
        return TokenGraph(
            self._features(*skip_edges),
            ((chain_targets - 1, chain_targets), skip_edges),
        )

    def things(self) -> np.ndarray:
        """Return a 64-bit key for each node that identifies the entity it mentions within its document.

        A short digit group is hashed together with the adjacent group, so that not every 1 matches "+1 555 0100".
        """
        keys = self._mentions.astype(np.uint64) + 1
        is_number = self._digits[self._nodes] > 0
        continues_number = self.continues & is_number & np.roll(is_number, 1)
        neighbour_keys = np.where(
            np.roll(continues_number, -1),
            np.roll(keys, -1),
            np.roll(keys, 1) * continues_number,
        )
        return combine(
            keys, neighbour_keys * (self.ends - self.starts < _WHOLE_NUMBER_BYTES)
        )

    def _initials(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: words that start with an uppercase letter, and words that start with a caseless letter."""
        starts = self._words.starts
        first_bytes = self._texts.codes[self._words.starts]
        is_capitalized = (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
        is_caseless = np.zeros(len(first_bytes), bool)
        non_ascii = np.flatnonzero(first_bytes >= 0x80)
        ends = np.minimum(starts[non_ascii] + 4, self._words.ends[non_ascii])
        prefixes = extract_ranges(
            self._texts.data, starts[non_ascii], ends
        ).dictionary_encode()
        letters = [
            prefix.decode(errors="replace")[0]
            for prefix in prefixes.dictionary.to_pylist()
        ]
        case_flags = [
            (letter.istitle(), letter.isalpha() and letter.title() == letter.lower())
            for letter in letters
        ]
        is_capitalized[non_ascii], is_caseless[non_ascii] = (
            np.array(case_flags, bool).reshape(-1, 2)[prefixes.indices.to_numpy()].T
        )
        return is_capitalized, is_caseless

    def _cued(self, is_eligible: np.ndarray) -> np.ndarray:
        """Flag words with the same prefix and length as an eligible word that follows a cue in the same document."""
        words = self._words
        prefixes = self._head(words.starts, words.ends)
        cued_indices = []
        for cue_suffix in get_cue_suffixes():
            *earlier, last = (
                int.from_bytes(word.encode()[:8], "little") for word in cue_suffix
            )
            matches = np.flatnonzero(prefixes[:-1] == last) + 1
            matches = matches[
                is_eligible[matches]
                & (matches - len(cue_suffix) >= words.bounds[words.owners[matches]])
            ]
            cued_indices.append(
                matches[prefixes[matches - 2] == earlier[0]] if earlier else matches
            )
        word_hashes = combine(
            prefixes, (words.owners << 32 | words.ends - words.starts).astype(np.uint64)
        )
        return pc.is_in(
            word_hashes, pa.array(word_hashes[np.concatenate(cued_indices)])
        ).to_numpy(zero_copy_only=False)

    def _count(self, byte_values: bytes) -> np.ndarray:
        positions = np.flatnonzero(self._texts.among(byte_values) & self._words.inside)
        return np.bincount(
            np.searchsorted(self._words.ends, positions, "right"),
            minlength=len(self._words),
        )

    def _head(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack up to the first eight lowercased bytes of each range into a uint64."""
        unused_bits = (64 - 8 * np.clip(ends - starts, 1, 8)).astype(np.uint64)
        return self._octets[starts] << unused_bits >> unused_bits

    def _features(self, prev_mentions: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        words, nodes = self._words, self._nodes
        position = nodes - words.bounds[words.owners[nodes]]

        def word_prefix(lag: int) -> np.ndarray:
            indices = np.maximum(nodes - lag, 0)
            return self._head(words.starts[indices], words.ends[indices]) * (
                position >= lag
            )

        gap = self._head(words.ends[nodes - 1], self.starts) * (position > 0)
        length = self.ends - self.starts
        digits = self._digits[nodes]
        shape_masks = [
            self._at_signs[nodes] > 0,
            4 * digits > 3 * length,
            (digits > 0) & (length >= 12),
            digits > 0,
        ]
        # Lowercase words get their own shape, so that "Dear friend" is not confused with "Dear Ana".
        shape_masks.append(self._plain)
        shape = np.select(shape_masks, range(1, len(shape_masks) + 1)).astype(np.uint64)
        pattern_labels = self.evidence.astype(np.uint64)
        prev_word = word_prefix(1)
        is_repeat, has_same_context = np.zeros((2, len(nodes)), np.uint64)
        is_repeat[repeats] = 1
        has_same_context[repeats] = (prev_word[repeats] == prev_word[prev_mentions]) & (
            gap[repeats] == gap[prev_mentions]
        )
        run_ids = np.cumsum(~self.continues)
        run_length = np.minimum(np.bincount(run_ids)[run_ids], _LONG_RUN_LENGTH).astype(
            np.uint64
        )
        templates = [
            # Lets the prior against an entity being PII apply to its first mention only.
            (shape, is_repeat, self.continues),
            (shape, pattern_labels),
            # These distinguish headings and repeated lines from names.
            (shape, has_same_context, run_length),
            (shape, is_repeat, np.minimum(length, 24).astype(np.uint64) * (shape > 0)),
            (shape, gap),
            (word_prefix(0),),
            (shape, prev_word),
            (shape, prev_word, gap),
            (shape, prev_word, word_prefix(2)),
        ]
        feature_hashes = np.zeros((len(templates), len(nodes)), np.uint64)
        for i, parts in enumerate(templates):
            for part in (i + 1, *parts):
                feature_hashes[i] = combine(feature_hashes[i], part)
        return feature_hashes

    @cached_property
    def _mentions(self) -> np.ndarray:
        """An integer key per node, shared by matching tokens within a document.

        Tokens match if they differ only in internal punctuation and in case after the first letter, or if they are
        numbers with the same last seven digits.
        """
        keys = extract_ranges(self._texts.data.lower(), self.starts, self.ends)
        keys = pc.replace_substring_regex(keys, "[._%+-]", "")
        keys = pc.replace_substring_regex(
            keys, "^[0-9]+([0-9]{7})$", r"\1"
        ).dictionary_encode()
        casefolded = pa.array(
            [
                key if key.isascii() else _casefold(key)
                for key in keys.dictionary.to_pylist()
            ],
            pa.binary(),
        )
        key_ids = casefolded.dictionary_encode().indices.take(keys.indices).to_numpy()
        return (self._words.owners[self._nodes] << 32 | key_ids) << 1 | self._plain

    def _skip_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Link each token to the next matching token in its document, so that n mentions need n - 1 edges."""
        order = np.argsort(self._mentions, kind="stable")
        matches = np.flatnonzero(
            (np.diff(self._mentions[order]) == 0) & (np.diff(self._nodes[order]) > 1)
        )
        return order[matches], order[matches + 1]
