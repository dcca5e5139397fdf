"""Hamming-distance search over 64-bit fingerprints that are stored as vertical bit planes."""

from collections.abc import Iterator

import numpy as np

BITS = LANES = 64
_ALL_ONES = np.uint64(2**64 - 1)
_ONE = np.uint64(1)
# Number of bit planes to accumulate between checks for blocks that can be pruned.
_PLANES_PER_CHECK = 8


def label_components(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component of near pairs.

    Fingerprint ``i`` is compared with every ``j`` where ``i < j < ends[i]``. Pairs are merged as
    they are found, so a dense cluster never has all its pairs in memory.
    """
    roots = np.arange(len(fingerprints))
    for left, right in find_near_pairs(fingerprints, ends, radius):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    return roots


def find_near_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` within Hamming distance ``radius``.

    Each iteration compares every fingerprint with its next block of 64 candidates.
    """
    planes = to_bit_planes(fingerprints)
    queries = np.arange(len(fingerprints))
    cursors = queries + 1
    while (active := cursors < ends[queries]).any():
        queries = queries[active]
        cursors = cursors[active]
        blocks, first_lane = np.divmod(cursors, LANES)
        cursors = (blocks + 1) * LANES
        unused_lanes = np.maximum(cursors - ends[queries], 0)
        lanes = (_ALL_ONES << first_lane.astype(np.uint64)) & (
            _ALL_ONES >> unused_lanes.astype(np.uint64)
        )

        matches, lanes = _within_radius(
            planes, fingerprints[queries], blocks, lanes, radius
        )
        hit, lane = np.nonzero(_bits(lanes))
        yield queries[matches[hit]], blocks[matches[hit]] * LANES + lane


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so ``planes[bit, block]`` holds that bit of the block's 64 values."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of queries with a match within ``radius``, and their matching lane masks.

    Each query is compared only with the ``lanes`` selected in its block. ``counters[d]`` holds
    binary digit ``d`` of 64 distances at once. The counters are biased so that a lane overflows
    exactly when its distance exceeds the radius.
    """
    n_digits = max(radius.bit_length(), 1)
    bias = (1 << n_digits) - 1 - radius
    counters = [
        np.full(len(queries), _ALL_ONES * np.uint64(bias >> d & 1))
        for d in range(n_digits)
    ]
    indices = np.arange(len(queries))

    def compute_diff_mask(bit: int) -> np.ndarray:
        return planes[bit, blocks] ^ (queries >> np.uint64(bit) & _ONE) * _ALL_ONES

    for first_bit in range(0, BITS, _PLANES_PER_CHECK):
        for bit in range(first_bit, first_bit + _PLANES_PER_CHECK, 2):
            # Carry-save adder: add two planes and propagate a single carry to the higher digits.
            a = compute_diff_mask(bit)
            b = compute_diff_mask(bit + 1)
            carry = (a & b) | ((a ^ b) & counters[0])
            counters[0] ^= a ^ b
            for digit in range(1, n_digits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        indices, queries, blocks, lanes, *counters = (
            values[active] for values in (indices, queries, blocks, lanes, *counters)
        )
        if not len(active):
            break
    return indices, lanes


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
