"""A byte-level automaton that tracks which tokens are suffixes of the input read so far."""

from collections.abc import Callable, Mapping

import numpy as np

_SLOT_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CACHE_ENTRIES = 200_000


class SuffixAutomaton:
    """Tracks the longest input suffix that is a token prefix. State 0 is the empty suffix.

    To list the tokens ending at a state, start at ``longest[state]`` and follow the
    ``shorter[token]`` links. Every single byte must be a token.
    """

    def __init__(self, ids: Mapping[bytes, int]):
        self._prefixes = sorted(
            {token[:end] for token in ids for end in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self.longest = np.array(
            [_longest_suffix_id(ids, prefix) for prefix in self._prefixes]
        )
        self.shorter = np.full(max(ids.values()) + 1, -1)
        self.shorter[list(ids.values())] = [
            _longest_suffix_id(ids, token[1:]) for token in ids
        ]

    def step(self, state: int, byte: int) -> int:
        """Return the next state after consuming ``byte``."""
        return _longest_suffix_id(self._states, self._prefixes[state] + bytes([byte]))


class PairwiseCache(dict):
    """A bounded cache for a function of two small integers, with scalar and vectorised lookups."""

    def __init__(self, function: Callable[[int, int], int]):
        self._function = function
        self._keys = np.full(1 << _SLOT_BITS, -1)
        self._results = np.zeros(1 << _SLOT_BITS, np.int32)

    def __missing__(self, pair: tuple[int, int]) -> int:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        return self.setdefault(pair, self._function(*pair))

    def of_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the result for each pair. A cache miss evicts the entry in its hash slot."""
        keys = left.astype(np.int64) << 32 | right
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        results = self._results[slots]
        if len(misses := np.flatnonzero(self._keys[slots] != keys)):
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            indices = misses[first_indices]
            computed = np.array(
                list(
                    map(self._function, left[indices].tolist(), right[indices].tolist())
                )
            )
            results[misses] = computed[inverse]
            target_slots, selected = np.unique(slots[indices], return_index=True)
            self._keys[target_slots], self._results[target_slots] = (
                new_keys[selected],
                computed[selected],
            )
        return results


def _longest_suffix_id(ids: Mapping[bytes, int], data: bytes) -> int:
    while data and data not in ids:
        data = data[1:]
    return ids.get(data, -1)
