"""Test anchor-based PII detection against full regex scans. All PII and secrets are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_columns_preserved,
    document,
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import data_dir, in_any_order
from tillroll.llm import pii
from tillroll.llm.queries import personal_data

SCANNER = pii.Scanner()
FRAGMENTS = [
    *"@@..+ -()aZéİ😀0129:\n",
    *(
        "4111111111111111",
        "4111 1111 ",
        "1.2.3.4",
        "256",
        "000",
        "+44 20 ",
        "7946",
        "b.c",
    ),
]


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_spans_match_full_text_scan(text):
    assert [
        span for span in SCANNER.spans(text) if span.kind in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("😀 mailto:ann.lee@mail.example.com.", "😀 mailto:[EMAIL]."),
        ("a@b.example@c.example", "[EMAIL]@c.example"),
        (
            "ann [at] example [dot] org or bob(AT)example.org",
            "[SPELLED_EMAIL] or [SPELLED_EMAIL]",
        ),
        ("from 192.0.2.7 and 2001:db8::8a2e:7334.", "from [IP] and [IPV6]."),
        ("pay 4111-1111-1111-1111, call +1 (555) 555-0100", "pay [CARD], call [PHONE]"),
        (
            "tel:555-0100, Phone no. (020) 7946 0000",
            "tel:[LOCAL_PHONE], Phone no. [LOCAL_PHONE]",
        ),
        ("at 12b Old Quill Street, upstairs", "at [STREET_ADDRESS], upstairs"),
        ("to GB82 WEST 1234 5698 7654 32 today", "to [IBAN] today"),
        (
            "Account number: 00123456; SSN 000-12-3456",
            "Account number: [ACCOUNT]; SSN [ACCOUNT]",
        ),
        ("ftp://ann:pass!@[::1]/", "ftp://[URL_LOGIN]@[::1]/"),
        ("ftp://ann:pw@example.com/", "ftp://[URL_LOGIN]/"),
        ('API_KEY = "0a1b2c3d4e5f"', 'API_KEY = "[SECRET]"'),
    ],
)
def test_redacts_pii_at_span_boundaries(text, redacted):
    assert SCANNER.redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0 came out at 12:30:45 on 2023-06-14, for 1,200 people @ 5 each.",
        "4111111111111112 and 1.2.3.256 and +1 555 and GB83 WEST 1234 5698 7654 32",
        "See https://example.com/a@b, std::vector, or the token: something; hotel 12345678.",
        "On account of 20 delays, 3 main roads and 4 Big Streets were shut.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "@", "a@", "9", "1.", "+1 ", ":", "token=", "Road ", "://"]
)
def test_adversarial_input_does_not_take_quadratic_time(unit):
    assert SCANNER.spans(unit * 30_000 + " x ann@example.com")[0].kind == "email"


def test_sample_counts_and_digests_match_reference(spark):
    expected = []
    for row in load_sample_rows("documents"):
        spans = reference_spans(row["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    actual = sorted(personal_data(spark, data_dir("sf0.01")).collect())
    for row, expected_row in zip(actual, sorted(expected), strict=True):
        assert row[:-1] == expected_row[:-1] and row.spans.startswith(expected_row[-1])


def test_handles_edge_case_documents(spark):
    long_text = generate_text(1, 150_000)
    rows = [*make_edge_case_documents(), document(7, f"{long_text} ann@example.com")]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = pii.find_personal_data(docs).collect()
    assert len(actual) == len(rows) and [row.doc_id for row in actual if row.spans] == [
        7
    ]
    assert_columns_preserved(actual[0], ["spans"])
    expected_texts = [(row[1],) for row in make_edge_case_documents()] + [
        (f"{long_text} [EMAIL]",)
    ]
    redacted = pii.redact_personal_data(docs).select("text").collect()
    assert in_any_order(redacted) == in_any_order(expected_texts)
    assert pii.find_personal_data(documents(spark, [])).collect() == []


# These numbers and access keys are synthetic test values.
@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("+1 (202) 555-0143 4111111111111111.", "[ADJOINING_PHONE] [ADJOINING_CARD]."),
        ("in 2023 4111 1111 1111 1111 12 26", "in 2023 [ADJOINING_CARD] 12 26"),
        ("in 2019 2020 2021 2022 2024", "in 2019 2020 2021 2022 2024"),
        (
            f"use AKIA{'X7' * 8}, or ghp_{'x7' * 18}",
            "use [ACCESS_KEY], or [ACCESS_KEY]",
        ),
        (f"SLOVAKIA{'X7' * 8} akia{'x7' * 8}", f"SLOVAKIA{'X7' * 8} akia{'x7' * 8}"),
    ],
)
def test_redacts_pii_without_context_keyword_or_clear_boundary(text, redacted):
    assert SCANNER.redact(text) == redacted
