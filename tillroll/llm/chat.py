"""Render conversations of typed content parts as training text with a loss mask.

    <s>[SYS]Be brief.[/SYS][INST]What is this?[IMAGE][/INST][ASSISTANT]A kettle.</s>

Control strings inside a text are escaped with a backslash after their first character, as are any
that already look escaped. This prevents a text from injecting a turn or an attachment.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    map_rows,
    apply_scalar_udf,
    sanitize_text,
    with_struct_fields,
)
from tillroll.llm.bpe import Tokenizer
from tillroll.operators.joins import skew_safe_join
from tillroll.operators.ordering import with_position
from tillroll.workspace import materialise

# A part's kind is text, image, audio or document. Only the fields relevant to that kind are set.
PARTS_TYPE = (
    "array<struct<kind: string, text: string, uri: string, width: int, height: int,"
    " seconds: double, pages: int>>"
)

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASSISTANT]", "</s>"),
}
# For any other role, the role name is written between the first two delimiters.
OTHER_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
LOSS_ROLE = "assistant"

_TURN_DELIMITERS = (
    BOS_TOKEN,
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    *OTHER_ROLE_DELIMITERS,
)
CONTROL_STRINGS = (*_TURN_DELIMITERS, *PLACEHOLDERS.values())

_CONTROL_SUFFIXES = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_TO_ESCAPE = re.compile(rf"[<\[](?=\\*+(?:{_CONTROL_SUFFIXES}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIXES}))")
_TURN_DELIMITER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _TURN_DELIMITERS))})")
_RENDERED_TYPE = (
    "formatted string, loss_spans array<struct<start: int, end: int>>,"
    " attachments array<struct<kind: string, uri: string, start: int, tokens: bigint>>,"
    " attachment_tokens bigint, n_tokens bigint"
)
_DIGEST_COLUMNS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)


class TokenCosts(NamedTuple):
    """A model's attachment token costs. Each attachment costs at least one patch, token or page."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256


def escape(text: str) -> str:
    """Escape every control string in ``text``."""
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Remove the escaping added by ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each rendered turn, leaving attachments as placeholders."""
    roles = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}
    role_prefix, text_prefix, _ = OTHER_ROLE_DELIMITERS
    sections = _TURN_DELIMITER_PATTERN.split(formatted)
    for delimiter, content in zip(sections[1::2], sections[2::2]):
        if delimiter == role_prefix:
            roles[text_prefix] = unescape(content)
        elif delimiter in roles:
            yield roles[delimiter], unescape(content)


def format_conversations(
    turns: DataFrame,
    costs: TokenCosts = TokenCosts(),
    tokenizer: Tokenizer | None = None,
    turns_per_piece: int = 1000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and either typed ``parts`` or plain ``text``.

    Returns one row per conversation with ``conv_id``, ``formatted``, ``loss_spans`` (assistant text
    ranges in code points), ``attachments`` (in placeholder order), ``attachment_tokens`` (their
    total token cost) and, given a tokenizer, the total ``n_tokens``, counting one per delimiter.
    Conversations with more than ``turns_per_piece`` turns are flagged ``is_split`` and span several
    rows, to be concatenated in ``piece`` order, so no task has to hold one entirely in memory.

    Turns are sorted by number, nulls last, then by role and content; duplicates are all rendered.
    Null roles, texts and parts are treated as empty, a missing kind as text, and an unknown kind as
    a document. Null ids form one conversation. Other columns are ignored, including a ``parts``
    column that does not match ``PARTS_TYPE``. Empty input produces empty output.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "parts")
    grouped = (
        _split_long_conversations(_with_parts(turns), turns_per_piece)
        .groupBy("conv_id", "is_split", "piece")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    render = partial(_render, costs=costs, tokenizer=tokenizer)
    rendered = apply_scalar_udf(render, F.struct("piece", "turns"), _RENDERED_TYPE)
    return with_struct_fields(grouped, rendered).drop("turns")


def compute_audit_digests(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` into digests, to audit it against its source.

    Each ``conv_id`` gets ``n_turns``, ``turns_sha256`` over every newline-terminated role and text,
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask, and
    ``formatted_chars``. Only split conversations are shuffled, and their pieces are streamed.
    """
    columns = ["conv_id", "formatted", "loss_spans"]
    unsplit_df = formatted.filter(~F.col("is_split"))
    split_df = formatted.filter("is_split").repartition("conv_id")
    unsplit_digests, split_digests = (
        map_rows(df.select(columns), _digest_conversations, _DIGEST_COLUMNS)
        for df in (unsplit_df, split_df.sortWithinPartitions("conv_id", "piece"))
    )
    return unsplit_digests.union(split_digests)


class _Flattener:
    """A visitor that renders the parts of successive turns into a single string."""

    def __init__(self, costs: TokenCosts, tokenizer: Tokenizer | None):
        self._costs, self._tokenizer = costs, tokenizer
        self._output = []
        self._pending = []
        self._loss_spans = []
        self._attachments = []
        self._length = self._mark_tokens = 0
        self._learning = False

    def visit_turn(self, role: str, parts: list[dict | None]) -> None:
        if role in ROLE_DELIMITERS:
            opening, closing = ROLE_DELIMITERS[role]
        else:
            role_prefix, opening, closing = OTHER_ROLE_DELIMITERS
            self.mark(role_prefix)
            self._pending.append(role)
        self.mark(opening)
        self._learning = role == LOSS_ROLE
        handlers = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
        }
        for part in filter(None, parts):
            handlers.get(part["kind"] or "text", self.visit_document)(part)
        self.mark(closing)
        self._learning = False

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, as a control string may span them.
        self._pending.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        patch = self._costs.patch_pixels
        self._attach(
            "image",
            part,
            _count_units(part["width"], patch) * _count_units(part["height"], patch),
        )

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio",
            part,
            _count_units((part["seconds"] or 0) * self._costs.tokens_per_second),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, _count_units(part["pages"]) * self._costs.tokens_per_page
        )

    def mark(self, control: str, n_tokens: int = 1) -> None:
        """Escape and flush the buffered text, then append the control string."""
        text = escape("".join(self._pending))
        self._pending.clear()
        if text and self._learning:
            self._loss_spans.append((self._length, self._length + len(text)))
        self._output += [text, control]
        self._length += len(text) + len(control)
        self._mark_tokens += n_tokens

    def result(self) -> tuple:
        attachment_tokens = sum(n_tokens for *_, n_tokens in self._attachments)
        total_tokens = None
        if self._tokenizer:
            texts = pa.array(self._output[::2], pa.string())
            total_tokens = self._mark_tokens + len(
                self._tokenizer.encode_batch(texts).flatten()
            )
        return (
            "".join(self._output),
            self._loss_spans,
            self._attachments,
            attachment_tokens,
            total_tokens,
        )

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        self.mark(PLACEHOLDERS[kind], n_tokens)
        start = self._length - len(PLACEHOLDERS[kind])
        self._attachments.append((kind, part["uri"], start, n_tokens))


def _count_units(amount: float | None, unit: float = 1) -> int:
    """Return ``ceil(amount / unit)``, or 1 if the amount is missing or out of range."""
    return math.ceil(amount / unit) if amount and 0 < amount < 2**31 else 1


def _render(piece: dict, costs: TokenCosts, tokenizer: Tokenizer | None) -> tuple:
    flattener = _Flattener(costs, tokenizer)
    if piece["piece"] == 0:
        flattener.mark(BOS_TOKEN)
    for turn in piece["turns"]:
        flattener.visit_turn(turn["role"], turn["parts"] or [])
    return flattener.result()


def _digest_conversations(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_pieces in groupby(pieces, key=lambda piece: piece[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, loss_spans in conv_pieces:
            for role, text in parse_turns(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(formatted[s["start"] : s["end"]]) for s in loss_spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _with_parts(turns: DataFrame) -> DataFrame:
    if dict(turns.dtypes).get("parts") == PARTS_TYPE.replace(" ", ""):
        parts = F.col("parts")
    else:
        parts = F.array(
            F.struct(F.lit("text"), sanitize_text(), *[F.lit(None)] * 5)
        ).cast(PARTS_TYPE)
    return turns.select(
        "conv_id", "turn", sanitize_text("role").alias("role"), parts.alias("parts")
    )


def _split_long_conversations(turns: DataFrame, turns_per_piece: int) -> DataFrame:
    """Add ``is_split`` and ``piece``. Only turns in long conversations need row numbers."""
    long_ids = materialise(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_piece)
        .drop("count")
    )
    unsplit_columns = {"is_split": F.lit(False), "piece": F.lit(0).cast("bigint")}
    if long_ids.isEmpty():
        return turns.withColumns(unsplit_columns)
    long_df = skew_safe_join(turns, long_ids, ["conv_id"], "left_semi")
    long_df = materialise(long_df.withColumn("serial", F.monotonically_increasing_id()))
    sort_keys = [F.asc_nulls_last("turn"), "role", "parts", "serial"]
    split_df = with_position(long_df, ["conv_id"], sort_keys).withColumns(
        {
            "is_split": F.lit(True),
            "piece": F.expr(f"(position - 1) div {turns_per_piece}"),
        }
    )
    unsplit_df = skew_safe_join(turns, long_ids, ["conv_id"], "left_anti").withColumns(
        unsplit_columns
    )
    return unsplit_df.unionByName(split_df.drop("serial", "position"))
