"""Tokenization with public vocabularies. The vocabulary file must be available at the same path on every node."""

import functools
import itertools
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.tasks import with_text_features, resident
from tallyhouse.llm.texts import Texts, Words, counts_to_bounds, names_of, pack, unpack

ID_TYPE = np.dtype("<u4")
"""The dtype of the token ids packed in every ``ids`` column."""

_MAX_CACHED_WORDS = 640_000
_BYTES_PER_WORD = 80
_MAX_CACHED_WORD_LENGTH = 40

# ASCII and Latin-1 letters, for which lowercasing and Unicode normalization are context-independent.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(
    f"([{_PLAIN_LETTERS}]+)([{re.escape(string.punctuation)}]{{0,4}})"
)
_PROBE_WORDS = [
    "a",
    "The",
    "words,",
    "camelCased.",
    "Été,",
    "größer?!",
    "it'",
    _PLAIN_LETTERS,
]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class WordEncoder:
    """Encodes texts word by word and caches the token ids, so that the tokenizer only runs on cache misses.

    All words in a batch are looked up by hash at once, then verified by comparing bytes. When the cache exceeds
    ``capacity`` words or the corresponding byte budget, it evicts very long words and those that have not been used
    since the previous eviction.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        capacity: int = _MAX_CACHED_WORDS,
    ):
        self._encode, self._capacity = encode, capacity
        # Row 0 is a sentinel with the maximum hash, so that every binary search returns a valid position.
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._is_recent = np.zeros(1, bool)
        self._sorted_names = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._sorted_rows = np.zeros(1, np.int32)

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        rows = self._rows_of(words.encoded.dictionary)
        self._is_recent[rows] = True
        ids, bounds = unpack(
            self._ids.take(rows).take(words.encoded.indices), np.uint32
        )
        cache_bytes = self._words.nbytes + self._ids.nbytes
        if max(len(self._words) - 1, cache_bytes // _BYTES_PER_WORD) > self._capacity:
            self._forget()
        return ids, bounds[words.bounds]

    def _rows_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache row of each word, encoding and inserting any that are missing."""
        hashes = names_of(distinct_words)
        rows = np.empty(len(distinct_words), np.int32)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._sorted_names, hashes[order])
        rows[order] = self._sorted_rows[positions]
        is_new = pc.not_equal(self._words.take(rows), distinct_words).to_numpy(
            zero_copy_only=False
        )

        new_words = distinct_words.filter(is_new)
        rows[is_new] = len(self._words) + np.arange(len(new_words))
        decoded_words = (
            unpack(new_words, np.uint8)[0]
            .tobytes()
            .decode(errors="replace")
            .split(" ")[:-1]
        )
        self._ids = pa.concat_arrays(
            [self._ids, pack(*_flatten(self._encode(decoded_words)))]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._is_recent = np.pad(self._is_recent, (0, len(new_words)))
        positions = positions[is_new[order]]
        new_indices = order[is_new[order]]
        self._sorted_names = np.insert(
            self._sorted_names, positions, hashes[new_indices]
        )
        self._sorted_rows = np.insert(self._sorted_rows, positions, rows[new_indices])
        return rows

    def _forget(self) -> None:
        keep_mask = self._is_recent & (
            pc.binary_length(self._words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        keep_mask[0] = True
        sorted_mask = keep_mask[self._sorted_rows]
        row_mapping = np.cumsum(keep_mask, dtype=np.int32) - 1
        self._sorted_names, self._sorted_rows = (
            self._sorted_names[sorted_mask],
            row_mapping[self._sorted_rows[sorted_mask]],
        )
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._is_recent = np.zeros(len(self._words), bool)


@dataclass(frozen=True)
class TokenizerConfig:
    """Settings for tokenizing documents with a vocabulary file from the ``tokenizers`` library."""

    path: str
    end_id: int
    """The end-of-document token id, appended to every document."""
    drops_spacing: bool = False
    """Set only if whitespace merely separates words. Each distinct word is then encoded once, which is much faster."""

    def largest_id(self) -> int:
        """Return the largest token id that an encoded document can contain."""
        return max(self.end_id, *_load_tokenizer(self.path).get_vocab().values())

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, including end ids, and the bounds of each text."""
        if self.drops_spacing:
            ids, bounds = _word_encoder(self.path)(texts.words())
        else:
            ids, bounds = _flatten(
                _encode(
                    _get_cached_tokenizer(self.path),
                    [text.decode(errors="replace") for text in texts],
                )
            )
        return np.insert(ids, bounds[1:], self.end_id).astype(
            ID_TYPE, copy=False
        ), bounds + np.arange(len(bounds))


def with_token_ids(docs: DataFrame, tokenizer_config: TokenizerConfig) -> DataFrame:
    """Add ``ids``: each text's untruncated token ids plus the end id, as little-endian unsigned 32-bit integers.

    Null or empty text produces just the end id. An existing ``ids`` column is replaced.
    """
    return with_text_features(
        docs, lambda texts: {"ids": pack(*tokenizer_config.encode(texts))}, "ids binary"
    )


def _load_tokenizer(path: str) -> Tokenizer:
    # Spark already runs one task per core, so disable the tokenizer's own parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


_get_cached_tokenizer = resident(_load_tokenizer)


@resident
def _word_encoder(path: str) -> WordEncoder:
    """Build a word encoder with a fast path for plain words.

    Normalization and pre-tokenization take far longer than the subword lookup, so plain words are normalized with a
    per-character table and passed directly to the tokenizer's model. The fast path is only enabled if it produces the
    same ids as the full tokenizer for a few probe words.
    """
    tokenizer = _load_tokenizer(path)
    encode = functools.partial(_encode, tokenizer)
    tokenize = tokenizer.model.tokenize
    translation_table = {
        ord(letter): _preprocess_text(tokenizer, letter) for letter in _PLAIN_LETTERS
    }

    @functools.lru_cache(1024)
    def encode_punctuation(punctuation: str) -> list[int]:
        return encode([punctuation])[0]

    def encode_fast(words: list[str]) -> Iterator[list[int]]:
        matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_ids = iter(
            encode([word for word, match in zip(words, matches) if not match])
        )
        for match in matches:
            if match:
                yield [
                    token.id
                    for token in tokenize(match[1].translate(translation_table))
                ] + encode_punctuation(match[2])
            else:
                yield next(fallback_ids)

    fast_path_matches = list(encode_fast(_PROBE_WORDS)) == encode(_PROBE_WORDS)
    return WordEncoder(encode_fast if fast_path_matches else encode)


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


def _flatten(encoded: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token ids into one array and return it with the bounds of each list."""
    id_lists = list(encoded)
    return np.fromiter(
        itertools.chain.from_iterable(id_lists), np.uint32
    ), counts_to_bounds(list(map(len, id_lists)))


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
