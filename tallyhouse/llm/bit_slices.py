"""Bit-sliced Hamming distance search, comparing a fingerprint with 64 others at a time.

Each block of 64 fingerprints is transposed into bit planes: plane b holds bit b of every fingerprint, one per lane. The
distance counters are also bit-sliced, so a few word operations advance 64 comparisons. The counters are initialized to
overflow exactly when a distance exceeds the radius, and a block is pruned once all its lanes have overflowed.
"""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.texts import counts_to_bounds, group_bounds, concat_ranges

LANES = 64

_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_BLOCKS_PER_BATCH = 1 << 16


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit integers. This is the inverse of :func:`unpack_bits`."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )[..., 0]


def find_hamming_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j`` in the same bucket of ``bounds`` with Hamming distance at most ``radius``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = pack_bits(unpack_bits(padded).reshape(-1, LANES, 64).transpose(2, 0, 1))
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    probes = np.flatnonzero(np.arange(len(bucket_ends)) + 1 < bucket_ends)
    first_blocks = (probes + 1) // LANES
    block_counts = (bucket_ends[probes] - 1) // LANES - first_blocks + 1

    batch_bounds = group_bounds(
        counts_to_bounds(block_counts)[:-1] // _BLOCKS_PER_BATCH
    )
    for batch in map(slice, batch_bounds, batch_bounds[1:]):
        probe = np.repeat(probes[batch], block_counts[batch])
        block = concat_ranges(first_blocks[batch], block_counts[batch])
        lanes_before = np.maximum(probe + 1 - block * LANES, 0).astype(np.uint64)
        lanes_after = np.maximum((block + 1) * LANES - bucket_ends[probe], 0).astype(
            np.uint64
        )
        candidate_masks = (_ALL_LANES_MASK << lanes_before) & (
            _ALL_LANES_MASK >> lanes_after
        )
        match_indices, match_masks = _match_lanes(
            fingerprints[probe], planes, block, candidate_masks, radius
        )
        row, lane = np.nonzero(unpack_bits(match_masks))
        yield probe[match_indices[row]], block[match_indices[row]] * LANES + lane


def _match_lanes(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block selected by ``lane_masks``.

    Returns the indices of the probes that have matches, and a bitmask of the matching lanes for each.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES_MASK * (initial_count >> position & 1))
        for position in range(counter_bits)
    ]
    indices = np.arange(len(probes))
    for bit in range(32):
        # Adjacent bits are often constant within a bucket, so each step takes one plane from each half.
        low_diff, high_diff = (
            planes[plane][blocks] ^ _ALL_LANES_MASK * (probes >> plane & 1)
            for plane in (bit, bit + 32)
        )
        # A carry-save adder adds both planes to the lowest counter bit, producing a single carry.
        partial_sum = counters[0] ^ low_diff
        counters[0], carry = (
            partial_sum ^ high_diff,
            counters[0] & low_diff | partial_sum & high_diff,
        )
        for position in range(1, counter_bits):
            counters[position], carry = (
                counters[position] ^ carry,
                counters[position] & carry,
            )
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks, *counters = (
                arr[active] for arr in (indices, probes, blocks, lane_masks, *counters)
            )
    return indices, lane_masks
