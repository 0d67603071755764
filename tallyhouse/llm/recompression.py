"""Recompression (Jeż, 2015): a locally consistent parse that gives equal passages equal symbols, except near the ends.

Each level first replaces every run of a repeated symbol with a new symbol. It then partitions the alphabet into left
and right symbols, and replaces every left-right pair. A new symbol is identified by the hash of what it replaces, and
one bit of that hash determines its side. All tasks therefore hash and pair symbols consistently without sharing a
dictionary.

The context around a window of words can only affect the parse at the window's ends. Dropping the context-dependent end
symbols at each level leaves an *interior* determined by the window's own words. The longest symbol in the interior at
any level is the window's *anchor*, and equal windows have equal anchors.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.texts import combine

_MAX_DISTANCE = 1 << 30


@dataclass(frozen=True)
class _Parse:
    """A sequence of symbol hashes (``names``). The other arrays describe the boundaries around and between them."""

    names: np.ndarray
    at: np.ndarray
    """The word offset of the boundary."""
    latest_start: np.ndarray
    """A window's interior begins at or before the boundary if the window starts here or earlier."""
    earliest_end: np.ndarray
    """A window's interior ends at or after the boundary if the window ends here or later."""

    def merged(
        self,
        hashes: np.ndarray,
        boundaries: np.ndarray,
        stable_starts: np.ndarray,
        stable_ends: np.ndarray,
    ) -> "_Parse":
        """Return a new parse that retains only the given ``boundaries``.

        An interior keeps its first or last symbol only if the window's words guarantee that the symbol's outer
        boundary is retained. Otherwise it shrinks to the next retained boundary.
        """
        starts = self.latest_start
        ends = self.earliest_end
        starts = np.where(
            np.append(stable_starts, False),
            starts,
            np.insert(starts[:-1], 0, -_MAX_DISTANCE),
        )
        ends = np.where(
            np.insert(stable_ends, 0, False),
            ends,
            np.append(ends[1:], np.int32(_MAX_DISTANCE)),
        )
        return _Parse(hashes, self.at[boundaries], starts[boundaries], ends[boundaries])


def window_anchors(
    word_hashes: np.ndarray, window_size: int, shortest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the anchor of the window of ``window_size`` words starting at each position.

    Returns the index of each position's anchor occurrence (-1 if no interior symbol spans at least ``shortest`` words)
    and the hashes of those occurrences. Windows that share an occurrence contain it at different offsets, so they
    cannot be equal.
    """
    boundaries = np.arange(len(word_hashes) + 1, dtype=np.int32)
    parse, candidates = _Parse(word_hashes, boundaries, boundaries, boundaries), []

    def collect_candidates(new_indices: np.ndarray) -> None:
        """Record the hash, length and window range of each long enough new symbol that lies in any interior."""
        length = parse.at[new_indices + 1] - parse.at[new_indices]
        first = np.maximum(parse.earliest_end[new_indices + 1] - window_size, 0)
        last = parse.latest_start[new_indices]
        is_candidate = (length >= shortest) & (first <= last)
        candidates.append(
            (
                parse.names[new_indices[is_candidate]],
                length[is_candidate],
                first[is_candidate],
                last[is_candidate],
            )
        )

    # Each level shortens the parse by about a quarter, so almost all interiors are empty after this many levels.
    for level in range(2 * window_size.bit_length()):
        parse, new_indices = _compress_runs(parse, word_hashes, level)
        collect_candidates(new_indices)
        parse, new_indices = _compress_pairs(parse, level)
        collect_candidates(new_indices)

    hashes, length, first, last = map(np.concatenate, zip(*candidates))
    # Break ties by hash, then by level and position, which have the same order wherever a window occurs.
    rank = (
        length.astype(np.int64) << 48
        | (hashes >> 48).astype(np.int64) << 32
        | np.arange(len(hashes))
    )
    best_rank = _range_maximum(first, last, rank, len(word_hashes))
    return np.where(best_rank > 0, best_rank & 0xFFFFFFFF, -1), hashes


def _compress_runs(
    parse: _Parse, word_hashes: np.ndarray, level: int
) -> tuple[_Parse, np.ndarray]:
    boundaries = np.flatnonzero(
        np.concatenate([[True], parse.names[1:] != parse.names[:-1], [True]])
    )
    hashes = parse.names[boundaries[:-1]]
    run_lengths = np.diff(boundaries)
    new_indices = np.flatnonzero(run_lengths > 1)
    hashes[new_indices] = combine(
        hashes[new_indices], run_lengths[new_indices].astype(np.uint64)
    )
    # Above level 0, the word next to an interior is inside the window and can prove that the adjacent symbol differs.
    start, end = parse.at[:-1], parse.at[1:]
    stable_starts = (
        word_hashes.take(start - 1, mode="clip") != word_hashes[end - 1]
    ) & (level > 0)
    stable_ends = (word_hashes.take(end, mode="clip") != word_hashes[start]) & (
        level > 0
    )
    return parse.merged(hashes, boundaries, stable_starts, stable_ends), new_indices


def _compress_pairs(parse: _Parse, level: int) -> tuple[_Parse, np.ndarray]:
    is_left = parse.names & np.uint64(1 << level) > 0
    boundaries = np.flatnonzero(
        np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
    )
    hashes = parse.names[boundaries[:-1]]
    new_indices = np.flatnonzero(np.diff(boundaries) > 1)
    hashes[new_indices] = combine(
        hashes[new_indices], parse.names[boundaries[new_indices] + 1]
    )
    return parse.merged(hashes, boundaries, is_left, ~is_left), new_indices


def _range_maximum(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """For each position, return the largest value whose inclusive range contains it, or 0 if there is none.

    Uses a reverse sparse table: two power-of-two blocks cover each range, and each block propagates its value to its
    two halves.
    """
    powers = np.frexp(last - first + 1)[1] - 1
    maxima = np.zeros(size, np.int64)
    for power in range(powers.max(initial=0), -1, -1):
        block_size = 1 << power
        indices = np.flatnonzero(powers == power)
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, first[indices], values[indices])
        np.maximum.at(maxima, last[indices] - block_size + 1, values[indices])
    return maxima
