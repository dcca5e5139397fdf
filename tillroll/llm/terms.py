"""Vectorised character encoding and term hashing for batches of texts, using flat arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# An odd base for polynomial hashes modulo 2**64, and its modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
# Number of powers of each to cache across batches. This is enough for all but very large texts.
_POWER_CACHE_SIZE = 1 << 19


class RaggedArray(NamedTuple):
    """One variable-length row per text. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, index: int) -> np.ndarray:
        """Return the values for the text at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def histograms(self, n_bins: int) -> np.ndarray:
        """Return per-text counts of each value from 0 to ``n_bins - 1``."""
        n_texts = len(self.lengths)
        flat_indices = (
            np.repeat(np.arange(n_texts) * n_bins, self.lengths) + self.values
        )
        return np.bincount(flat_indices, minlength=n_texts * n_bins).reshape(
            n_texts, n_bins
        )


def encode_texts(
    texts: pa.Array, encoder: Callable[[str], int], dtype: type
) -> RaggedArray:
    """Append a newline to each text and encode every character with ``encoder``."""
    lines = [text + "\n" for text in texts.to_pylist()]
    return RaggedArray(
        encode_characters("".join(lines), encoder, dtype),
        np.cumsum([0, *map(len, lines)]),
    )


def encode_characters(
    text: str, encoder: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Encode every character, calling ``encoder`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    lookup = np.zeros(code_points.max(initial=0) + 1, dtype)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = np.array(
        [encoder(chr(code_point)) for code_point in distinct], dtype
    )
    return lookup.take(code_points)


def hash_terms(texts: pa.Array) -> RaggedArray:
    """Return a signed 64-bit hash of every term, in order.

    A term is a case-insensitive run of letters, digits and marks. In scripts written without
    spaces, each wide character is a separate term.
    """
    return next(hash_terms_and_stems(texts, ()))


def hash_terms_and_stems(
    texts: pa.Array, stem_lengths: Sequence[int]
) -> Iterator[RaggedArray]:
    """Yield the ``hash_terms`` result, then the term prefix hashes for each stem length.

    Terms shorter than the stem length are skipped. Stem hashes are salted so they differ from the
    hash of a full term with the same letters.
    """
    codes, offsets = encode_texts(texts, _hash_character, np.uint64)
    is_term_char = codes != 0
    is_joinable = (codes.astype(np.uint8) & 1).view(bool)
    term_starts = np.flatnonzero(
        is_term_char & ~(is_joinable & np.roll(is_joinable, 1))
    )
    codes *= _compute_powers(_HASH_BASE, len(codes))
    inverse_powers = _compute_powers(_HASH_BASE_INVERSE, len(codes))

    def finalise_hashes(sums: np.ndarray, starts: np.ndarray, salt: int) -> RaggedArray:
        hashes = sums * inverse_powers.take(starts) + np.uint64(salt)
        hashes ^= hashes >> np.uint64(32)
        return RaggedArray(hashes.view(np.int64), np.searchsorted(starts, offsets))

    yield finalise_hashes(np.add.reduceat(codes, term_starts), term_starts, 0)

    term_lengths = np.add.reduceat(is_term_char, term_starts)
    prefix_sums = np.cumsum(codes) - codes
    for length in stem_lengths:
        stem_starts = term_starts[term_lengths >= length]
        yield finalise_hashes(
            prefix_sums[stem_starts + length] - prefix_sums[stem_starts],
            stem_starts,
            length,
        )


@cache
def _hash_character(character: str) -> int:
    """Hash a character, or return 0 for a separator. Odd hashes can form multi-character terms."""
    if unicodedata.category(character)[0] not in "LNM":
        return 0
    normalised = unicodedata.normalize("NFKC", character).casefold()
    is_joinable = unicodedata.east_asian_width(character) != "W"
    return xxh64_intdigest(normalised.encode()) & ~1 | is_joinable


def _compute_powers(base: int, count: int) -> np.ndarray:
    cached = _cached_powers(base)
    if count <= len(cached):
        return cached[:count]
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


@cache
def _cached_powers(base: int) -> np.ndarray:
    powers = np.cumprod(np.broadcast_to(np.uint64(base), _POWER_CACHE_SIZE))
    powers.flags.writeable = False
    return powers
