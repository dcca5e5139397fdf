"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is a text's BPE encoding if and only if every adjacent pair is compatible, meaning
BPE would encode the pair's text as the same two tokens (Berglund and van der Merwe, "Formalizing
BPE tokenization", 2023). Of all tokens that end a prefix, exactly one is therefore compatible with
the last token of the preceding text, and no merges need to be replayed.
"""

from __future__ import annotations

import json
import math
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import apply_batch_udf, sanitize_text
from tillroll.llm.chunks import pretokenize
from tillroll.llm.suffixes import PairwiseCache, SuffixAutomaton

DEFAULT_FILE = "byte_bpe_50k.json"

# Encoding is vectorized across chunks, one byte per step. This many of a batch's longest chunks are
# encoded individually instead, so that a few outliers cannot cause many nearly empty steps.
_LONGEST_ALONE = 64


class Tokenizer:
    """A byte-level BPE tokenizer. Tokens are bytes, and ``added_tokens`` are matched as text."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        added_tokens: dict[str, int],
    ):
        self._added = added_tokens
        self._spellings = [b""] * (max([*ids.values(), *added_tokens.values()]) + 1)
        for token_bytes, token in [
            *ids.items(),
            *((s.encode(), t) for s, t in added_tokens.items()),
        ]:
            self._spellings[token] = token_bytes
        self._lengths = np.array(list(map(len, self._spellings)))
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }

        # Map each token that BPE can produce to the (rank, left, right) of the merge creating it.
        self._origins = {ids[bytes([byte])]: (-1, None, None) for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            parts = ids[left], ids[right]
            if all(part in self._origins for part in parts) and self._stay_apart(
                *parts, rank
            ):
                self._origins[ids[left + right]] = (rank, *parts)
        self._suffixes = SuffixAutomaton(
            {self._spellings[token]: token for token in self._origins}
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a byte-level BPE tokenizer from a ``tokenizers`` JSON file.

        Defaults to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory. Truncation, padding and
        post-processing are not applied; other settings that change ids raise ``ValueError``.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_standard_byte_level_bpe(config):
            raise ValueError(f"{file} does not describe plain byte-level BPE")
        model = config["model"]
        alphabet = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token["content"]: token["id"] for token in config["added_tokens"]},
        )

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling, so each task builds its own caches."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text."""
        return self.encode_batch(pa.array([text])).flatten().to_numpy()

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct chunk in the batch once."""
        sections = [self._added_pattern.split(text) for text in texts.to_pylist()]
        chunks = pretokenize(
            [section for text_sections in sections for section in text_sections],
            self._added,
        )
        distinct = chunks.values.dictionary_encode()
        encoded = self._encode_chunks(distinct.dictionary).take(distinct.indices)
        first_chunks = chunks.offsets.take(np.cumsum([0, *map(len, sections)]))
        return pa.ListArray.from_arrays(
            encoded.offsets.take(first_chunks), encoded.values
        )

    def decode_batch(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of ids. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings)
        token_bytes = self._spelling_table.take(
            np.where((ids >= 0) & (ids < unk_id), ids, unk_id)
        )
        offsets = id_lists.offsets.to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], token_bytes), b""
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk by finding the last token of every prefix, then backtracking."""
        sizes = pc.binary_length(chunks).to_numpy()
        offsets = np.append(0, np.cumsum(sizes))
        data = np.frombuffer(chunks.buffers()[2], np.uint8, offsets[-1])
        # The id of the token that ends at each byte, or -1.
        end_tokens = np.full(len(data), -1, np.int32)

        added_indices = pc.index_in(chunks, pa.array(list(self._added), chunks.type))
        is_added = added_indices.is_valid().to_numpy(zero_copy_only=False)
        added_ids = np.fromiter(self._added.values(), np.int32)
        end_tokens[offsets[1:][is_added] - 1] = added_ids[
            added_indices.drop_null().to_numpy()
        ]

        longest_first = np.argsort(-sizes)
        unbatched, batched = np.split(
            longest_first[~is_added[longest_first]], [_LONGEST_ALONE]
        )
        for start, end in zip(offsets[unbatched], offsets[unbatched + 1]):
            self._mark_one(data[start:end].tobytes(), end_tokens[start:end])
        self._mark_many(data, offsets[batched], sizes[batched], end_tokens)
        ends = np.flatnonzero(end_tokens >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, offsets), end_tokens[ends]
        )

    def _mark_one(self, chunk: bytes, end_tokens: np.ndarray) -> None:
        """Encode one chunk, writing each token id to ``end_tokens`` at the token's last byte."""
        tables = self._lengths, self._suffixes.longest, self._suffixes.shorter
        lengths, longest, shorter = map(memoryview, tables)
        transitions = self._steps
        compatible = self._compatible
        last_tokens = []
        state = 0
        for pos, byte in enumerate(chunk):
            state = transitions[state, byte]
            token = longest[state]
            while (
                lengths[token] <= pos
                and not compatible[last_tokens[pos - lengths[token]], token]
            ):
                token = shorter[token]
            last_tokens.append(token)
        pos = len(chunk) - 1
        while pos >= 0:
            end_tokens[pos] = last_tokens[pos]
            pos -= lengths[last_tokens[pos]]

    def _mark_many(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        end_tokens: np.ndarray,
    ) -> None:
        """Vectorized ``_mark_one`` over chunks of ``data``, which must be sorted longest first."""
        lengths = self._lengths
        last_tokens = np.empty_like(end_tokens)
        states = np.zeros_like(starts)
        for depth in range(sizes.max(initial=0)):
            pos = starts[: np.count_nonzero(sizes[: len(states)] > depth)] + depth
            states = self._steps.of_all(states[: len(pos)], data[pos])
            tokens = self._suffixes.longest[states]
            while len(pos):
                last_tokens[pos] = tokens
                has_left = lengths[tokens] <= depth
                pos, tokens = pos[has_left], tokens[has_left]
                incompatible = (
                    self._compatible.of_all(last_tokens[pos - lengths[tokens]], tokens)
                    == 0
                )
                pos = pos[incompatible]
                tokens = self._suffixes.shorter[tokens[incompatible]]
        pos = starts + sizes - 1
        while len(pos):
            end_tokens[pos] = last_tokens[pos]
            pos = pos - lengths[last_tokens[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary of two tokens.

        Their merges are undone in reverse order. At each step, the pair at the boundary must not
        have a merge that precedes the one just undone. Merges of equal rank apply left to right.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_head is not None:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    @cached_property
    def _steps(self) -> PairwiseCache:
        return PairwiseCache(self._suffixes.step)

    @cached_property
    def _compatible(self) -> PairwiseCache:
        return PairwiseCache(self._stay_apart)

    @cached_property
    def _added_pattern(self) -> regex.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _spelling_table(self) -> pa.Array:
        return pa.array([*self._spellings, b""], pa.binary())


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``, matching the ``tokenizers`` library.

    No special tokens are inserted, but an added token that appears in a text gets its own id. Null
    and empty texts have no ids. Rows are encoded independently without a shuffle, so duplicate rows
    and empty tables need no special handling. Other columns are preserved; an existing
    ``token_ids`` column is replaced.
    """
    return docs.withColumn(
        "token_ids",
        apply_batch_udf(tokenizer.encode_batch, sanitize_text(), "array<int>"),
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded``: the text of ``token_ids``, special tokens included.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD.
    """
    ids = F.coalesce(F.col("token_ids"), F.array()).try_cast("array<int>")
    return encoded.withColumn(
        "decoded", apply_batch_udf(tokenizer.decode_batch, ids, "string")
    )


def _is_standard_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 back to the space and non-printable bytes they represent.

    Vocabulary files store all other bytes as themselves.
    """
    remapped_bytes = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(enumerate(remapped_bytes, start=256))
