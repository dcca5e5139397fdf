"""Bit-parallel longest common subsequence (LCS) algorithms that use linear memory."""

from collections.abc import Hashable, Sequence
from itertools import accumulate

# Number of symbols processed per pass. This bounds the size of the match mask table.
_STRIP = 4096


def lcs_length(first: Sequence[Hashable], second: Sequence[Hashable]) -> int:
    """Return the length of a longest common subsequence."""
    return _lcs_increment_mask(first, second).bit_count()


def lcs_positions(first: Sequence[Hashable], second: Sequence[Hashable]) -> list[int]:
    """Return the indices in ``first`` of a longest common subsequence."""
    shared = set(first) & set(second)
    positions = [i for i, symbol in enumerate(first) if symbol in shared]
    aligned = _align([first[i] for i in positions], [s for s in second if s in shared])
    return [positions[i] for i in aligned]


def _align(first: list, second: list) -> list[int]:
    """Align with Hirschberg's algorithm: halve ``second`` and split ``first`` optimally."""
    if first == second:
        return list(range(len(first)))
    if not first or len(second) < 2:
        return [first.index(symbol) for symbol in second if symbol in first]
    head = second[: len(second) // 2]
    tail = second[len(second) // 2 :]
    forward = _lcs_prefix_lengths(first, head)
    backward = _lcs_prefix_lengths(first[::-1], tail[::-1])
    split = max(range(len(forward)), key=lambda i: forward[i] + backward[-1 - i])
    return _align(first[:split], head) + [
        split + i for i in _align(first[split:], tail)
    ]


def _lcs_prefix_lengths(first: list, second: list) -> list[int]:
    bits = format(_lcs_increment_mask(first, second), f"0{len(first)}b")
    return list(accumulate(map(int, reversed(bits)), initial=0))


def _lcs_increment_mask(first: Sequence[Hashable], second: Sequence[Hashable]) -> int:
    """Return a mask with bit ``i`` set if appending ``first[i]`` to ``first[:i]`` extends its LCS
    with ``second`` (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004)."""
    increments, carries = 0, [0] * len(second)
    for start in range(0, len(first), _STRIP):
        block = first[start : start + _STRIP]
        masks = dict.fromkeys(block, 0)
        for i, symbol in enumerate(block):
            masks[symbol] |= 1 << i
        row = all_ones = (1 << len(block)) - 1
        for i, symbol in enumerate(second):
            matches = row & masks.get(symbol, 0)
            total = row + matches + carries[i]
            carries[i] = total >> len(block)
            row = (total | (row - matches)) & all_ones
        increments |= (row ^ all_ones) << start
    return increments
