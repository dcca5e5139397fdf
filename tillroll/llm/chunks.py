r"""Pre-tokenization: split text into chunks whose boundaries no byte-level token crosses.

The splits match the standard byte-level pre-tokenizer pattern, but are vectorized over a batch::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from collections.abc import Container, Sequence

import numpy as np
import pyarrow as pa
import regex

from tillroll.llm.terms import encode_characters

_SIGN, _LETTER, _NUMBER, _WHITE = range(4)
_CHAR_CLASS_PATTERN = regex.compile(r"(\p{L})|(\p{N})|(\s)")
_CONTRACTION = regex.compile(r"'(?:s|t|re|ve|m|ll|d)")
# Letters and numbers assigned after Unicode 16.0. The ``tokenizers`` library treats them as symbols.
_NEWER_UNICODE_PATTERN = regex.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F]"
)


def pretokenize(texts: Sequence[str], never_split: Container[str] = ()) -> pa.ListArray:
    """Split each text into UTF-8 chunks. A text in ``never_split`` is kept as a single chunk."""
    joined = "".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(joined.encode(), np.uint8)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    is_boundary = _run_starts(
        encode_characters(joined, _classify_character, np.uint8),
        data[char_starts] == ord(" "),
        offsets,
    )

    for text, offset in zip(texts, offsets.tolist()):
        text_mask = is_boundary[offset:]
        for contraction in _CONTRACTION.finditer(text):
            start, end = contraction.span()
            if text_mask[start]:
                text_mask[start + 1], text_mask[end] = False, True
        if text in never_split:
            text_mask[1 : len(text)] = False

    boundaries = np.flatnonzero(is_boundary)
    byte_offsets = np.append(char_starts, len(data))[boundaries]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), chunks)


def _run_starts(
    classes: np.ndarray, is_space: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of chunk boundaries, including the end position and ignoring contractions.

    The last whitespace character before non-whitespace is split from its run. If it is a space, it
    becomes part of the next chunk.
    """
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[offsets] = True
    ends_whitespace = (
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= (classes[:-1] != classes[1:]) & ~(
        ends_whitespace & is_space[:-1]
    )
    is_boundary[:-2] |= ends_whitespace
    return is_boundary


def _classify_character(character: str) -> int:
    match = _CHAR_CLASS_PATTERN.match(character)
    return (
        match.lastindex
        if match and not _NEWER_UNICODE_PATTERN.match(character)
        else _SIGN
    )
