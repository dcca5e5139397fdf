"""Detect and redact PII in text using anchor-based matching.

A single Aho-Corasick pass finds anchors such as at-signs, plus signs, digits, URL schemes and
keywords. Parsers run only at these anchors to find the bounds of a value, which is then validated.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import chain
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import apply_scalar_udf, sanitize_text

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

Bounds = tuple[int, int] | None
# Arguments: the text, the anchor's start and end, and the minimum start offset of the value.
Parser = Callable[[str, int, int, int], Bounds]

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")
_LABEL = r"[A-Za-z0-9-]++"
# Separators between a keyword and its value, as in "account no.: 123" or 'token = "abc"'.
_NUMBER_LEAD = r"(?i: ?(?:number|num|no|nr|id)\b)?(?i: is)?[ .:#=]{1,4}"
_ASSIGNMENT = r"""["']? {0,3}[:=] {0,3}["']?"""
_HOUSE_AND_STREET = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?,? (?:[A-Z][\w'-]{0,19} ){1,3}\Z"
)
_IBAN = re.compile(
    r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
)
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)")
# Standard card number formats: ungrouped, in groups of 4, or grouped 4-6-5.
_PRINTED_CARD = re.compile(
    r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
)
# Documented AWS, GitHub, Slack and Stripe key prefixes, mapped to the pattern that follows each.
_KEY_FORMATS = {
    "AKIA": r"[A-Z0-9]{16}",
    "ghp_": r"[A-Za-z0-9]{36}",
    "xoxb-": r"[A-Za-z0-9-]{20,100}",
    "sk_live_": r"[A-Za-z0-9]{20,250}",
}
_ACCESS_KEY = "|".join(
    rf"\b{prefix}{suffix}\b" for prefix, suffix in _KEY_FORMATS.items()
)


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Rule(NamedTuple):
    """A detection rule for one kind of PII: lowercase anchors, a parser and a validator."""

    kind: str
    anchors: Iterable[str]
    parse: Parser
    is_valid: Callable[[str], bool] = bool


def _make_anchored_parser(pattern: str) -> Parser:
    """Build a parser for values that start with their anchor."""
    regex = re.compile(pattern)
    return (
        lambda text, start, end, floor: (match := regex.match(text, start))
        and match.span()
    )


def _make_keyword_parser(separator: str, pattern: str) -> Parser:
    """Build a parser for values after an anchor, ignoring anchors that start mid-word."""
    regex = re.compile(f"{separator}({pattern})")

    def parse(text: str, start: int, end: int, floor: int) -> Bounds:
        inside_word = text[start].isalpha() and text[start - 1 : start].isalpha()
        match = None if inside_word else regex.match(text, end)
        return match and match.span(1)

    return parse


def _make_email_parser(dot_pattern: str) -> Parser:
    """Build a parser that matches a local part before the anchor and a dotted domain after it."""
    domain_regex = re.compile(f"{_LABEL}(?:{dot_pattern}{_LABEL})+")

    def parse(text: str, start: int, end: int, floor: int) -> Bounds:
        local_start = _run_start(text, start, floor, _MAILBOX_CHARACTERS)
        match = domain_regex.match(text, end) if local_start < start else None
        return match and (local_start, match.end())

    return parse


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Bounds:
    match = _IPV6.match(
        text, _run_start(text, start, max(floor, start - 4), _IPV6_CHARACTERS)
    )
    return match and match.span()


def _parse_iban(text: str, start: int, end: int, floor: int) -> Bounds:
    match = _IBAN.match(text, max(floor, start - 2))
    return match and match.span()


def _parse_printed_card(text: str, start: int, end: int, floor: int) -> Bounds:
    """Match and validate a card in one step, so a failure does not skip the next digit group."""
    match = _PRINTED_CARD.match(text, start)
    return match.span() if match and _is_card(match[0]) else None


def _parse_street(text: str, start: int, end: int, floor: int) -> Bounds:
    if text[end : end + 1].isalnum() or not text[start].isupper():
        return None
    match = _HOUSE_AND_STREET.search(text, max(floor, start - 72), start)
    return match and (match.start(), end)


def _run_start(text: str, end: int, floor: int, allowed_chars: frozenset[str]) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= sum(map(str.isdigit, value)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    """Check for an IPv6 address with at least three groups, since ``a::b`` is usually code."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_card(value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_secret(value: str) -> bool:
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


RULES = (
    Rule("email", "@", _make_email_parser(r"\.")),
    Rule(
        "ip", string.digits, _make_anchored_parser(r"[0-9]++(?:\.[0-9]++){3}"), _is_ipv4
    ),
    Rule(
        "card", string.digits, _make_anchored_parser(r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    Rule(
        "phone",
        "+",
        _make_anchored_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(9, 15),
    ),
    Rule(
        "spelled_email",
        ["[at]", "(at)", " [at] ", " (at) "],
        _make_email_parser(r"(?:\.| ?[\[(](?i:dot)[\])] ?)"),
    ),
    Rule("ipv6", ":", _parse_ipv6, _is_ipv6),
    Rule(
        "local_phone",
        ["tel", "sms", "fax", "phone", "telephone", "mobile"],
        _make_keyword_parser(_NUMBER_LEAD, r"\(?[0-9][ ().0-9-]{5,24}[0-9](?![0-9])"),
        _make_digit_count_validator(7, 15),
    ),
    Rule(
        "street_address",
        ["street", "road", "avenue", "boulevard", "lane", "drive"],
        _parse_street,
    ),
    Rule("iban", string.digits, _parse_iban, _is_iban),
    Rule(
        "account",
        [
            "account",
            "acct",
            "routing",
            "sort code",
            "ssn",
            "social security",
            "passport",
        ],
        _make_keyword_parser(
            _NUMBER_LEAD, r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19}(?!\w)"
        ),
    ),
    Rule(
        "url_login", ["://"], _make_keyword_parser("", r"[^\s/?#@]{1,256}(?=@[\w\[])")
    ),
    Rule(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "apikey",
            "api key",
            "access_key",
        ],
        _make_keyword_parser(_ASSIGNMENT, r"""[^\s"',;]{8,}+"""),
        _is_secret,
    ),
    Rule(
        "access_key",
        [prefix.lower() for prefix in _KEY_FORMATS],
        _make_anchored_parser(_ACCESS_KEY),
    ),
    # Adjacent digits make the greedy card and phone matches invalid, so also match by format.
    Rule("adjoining_card", string.digits, _parse_printed_card),
    Rule(
        "adjoining_phone",
        "+",
        _make_anchored_parser(r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?![0-9])"),
    ),
)
KINDS = tuple(rule.kind for rule in RULES)
# PII kinds that have a fixed syntax and need no context keyword.
BASE_KINDS = ("email", "ip", "card", "phone")


class Scanner:
    """A reusable PII scanner for the given ``rules``."""

    def __init__(self, rules: Iterable[Rule] = RULES):
        self._rules = tuple(rules)
        rule_ids_by_anchor = defaultdict(list)
        for rule_id, rule in enumerate(self._rules):
            for anchor in rule.anchors:
                rule_ids_by_anchor[anchor].append(rule_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, rule_ids in rule_ids_by_anchor.items():
            self._anchors.add_word(anchor, (anchor, rule_ids))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return all matches, ordered by rule and then by position.

        Each rule matches left to right without overlap. A candidate that fails validation is
        skipped entirely, so the same rule never retries part of a long number. If several rules
        match an identical span, the first rule determines its kind.
        """
        spans_by_rule = [[] for _ in self._rules]
        min_starts = [0] * len(self._rules)
        # Lowercasing bytes only affects A-Z, which preserves character offsets.
        for last_index, (anchor, rule_ids) in self._anchors.iter(
            text.encode().lower().decode()
        ):
            start = last_index + 1 - len(anchor)
            if anchor.isdigit() and start and text[start - 1] in string.digits:
                continue
            for rule_id in rule_ids:
                rule = self._rules[rule_id]
                floor = min_starts[rule_id]
                if start >= floor and (
                    bounds := rule.parse(text, start, last_index + 1, floor)
                ):
                    min_starts[rule_id] = bounds[1]
                    if rule.is_valid(text[slice(*bounds)]):
                        spans_by_rule[rule_id].append(Span(rule.kind, *bounds))
        unique_spans = {}
        for span in chain.from_iterable(spans_by_rule):
            unique_spans.setdefault((span.start, span.end), span)
        return list(unique_spans.values())

    def redact(self, text: str) -> str:
        """Replace each match with ``[KIND]``. Overlapping matches share the first placeholder."""
        parts, position = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span.start, -span.end)
        ):
            if start >= position:
                parts += [text[position:start], f"[{kind.upper()}]"]
            position = max(position, end)
        return "".join([*parts, text[position:]])


def find_personal_data(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Add or replace ``spans`` with the ``(kind, start, end)`` of every PII match in ``text``.

    Null and empty texts have no matches. Each text is scanned in full, independently, in linear
    time and without a shuffle, so duplicate rows and empty inputs need no special handling. Other
    columns are preserved.
    """
    return docs.withColumn(
        "spans", apply_scalar_udf(Scanner(rules).spans, sanitize_text(), SPANS_TYPE)
    )


def redact_personal_data(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Replace every PII match in ``text`` with ``[KIND]``, preserving all rows and null texts."""
    redacted = apply_scalar_udf(Scanner(rules).redact, sanitize_text(), "string")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))
