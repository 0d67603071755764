"""Text batches stored in one byte buffer, so tasks can split and compare words without per-word Python objects."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

# Bounds a task's memory use, since intermediate arrays are tens of times larger than the text.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Each is terminated by a newline, so that no word spans two texts."""

    data: bytes
    bounds: np.ndarray
    """The start offset of each text, followed by the total length of the data."""

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string column, treating nulls as empty strings."""
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), newline, empty
        )
        data, bounds = unpack(terminated, np.uint8)
        return cls(data.tobytes(), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        bounds = self.bounds.tolist()
        return (self.data[start : end - 1] for start, end in zip(bounds, bounds[1:]))

    @property
    def codes(self) -> np.ndarray:
        """A ``uint8`` view of the data."""
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> "Texts":
        """Return the texts with A-Z lowercased. Offsets are unchanged."""
        return Texts(self.data.lower(), self.bounds)

    def among(self, values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``values``."""
        return np.frombuffer(
            self.data.translate(bytes(code in values for code in range(256))), bool
        )

    def words(self, separators: bytes = WHITE_SPACE) -> "Words":
        """Split the texts into non-empty words on the bytes in ``separators``, which must include the newline."""
        return Words(self, ~self.among(separators))

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the data to code point offsets from the start of the containing text."""
        if not offsets.size:
            return offsets
        continuations = np.flatnonzero(self.codes & 0xC0 == 0x80)
        text_starts = self.bounds[np.searchsorted(self.bounds, offsets, "right") - 1]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )


class Words:
    """The words in a batch of texts, indexed consecutively across the whole batch."""

    def __init__(self, texts: Texts, word_mask: np.ndarray):
        self.texts, self.inside = texts, word_mask
        self.starts, self.ends = find_true_runs(word_mask)
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spaced(self) -> bytes:
        """All words concatenated, each followed by a single space."""
        codes = self.texts.codes.copy()
        keep_mask = self.inside.copy()
        codes[self.ends], keep_mask[self.ends] = ord(" "), True
        return codes[keep_mask].tobytes()

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each word in :attr:`spaced`, followed by the total length."""
        return counts_to_bounds(self.ends - self.starts + 1)

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array. Dictionary values keep their trailing space."""
        return pack(
            np.frombuffer(self.spaced, np.uint8), self.offsets
        ).dictionary_encode()

    def names(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word (all by default). Hashes are stable across tasks."""
        encoded = extract_ranges(
            self.texts.data, self.starts[selection], self.ends[selection]
        ).dictionary_encode()
        return names_of(encoded.dictionary)[encoded.indices.to_numpy()]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def iter_slices(column: pa.Array) -> Iterator[slice]:
    """Split a column into consecutive row slices of about ``SLICE_BYTES`` each, keeping every text whole."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + 1
    bounds = group_bounds(counts_to_bounds(sizes)[:-1] // SLICE_BYTES).tolist()
    return map(slice, bounds, bounds[1:])


def extract_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract half-open byte ranges into a binary column. The ranges must be sorted and must not overlap."""
    cut_points = np.append(np.stack([starts, ends], axis=1), len(data))
    return pack(np.frombuffer(data, np.uint8), cut_points).take(
        np.arange(0, 2 * len(starts), 2)
    )


def names_of(column: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a binary column."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, column.to_numpy(zero_copy_only=False)), np.uint64
    )


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash, using the SplitMix64 mixing constants."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ mixed >> 31


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes, using prefix doubling."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = combine(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to bounds: the start offset of each group, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each group delimited by ``bounds``. Empty groups sum to 0."""
    sums = np.zeros(len(bounds) - 1, np.promote_types(values.dtype, np.int64))
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack fixed-width values into a binary column, with one row per group delimited by ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def unpack(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and row bounds. This is the inverse of :func:`pack`."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def build_list_array(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group values into a list column of ``num_rows`` rows. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
