"""Generators for small synthetic datasets with many nulls, ties and edge-case values."""

import math
import random
from datetime import datetime, timedelta

from tests.support import line

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "MUG",
    "mug",
    " MUG ",
    '7" FRAME, RED',
    "a\\",
    "two\r\nlines",
]
EDGE_CASE_TEXTS += [
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
]
# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_CODES = [
    None,
    "",
    "a",
    "A ",
    *"AAABBCCD",
    "\N{FULLWIDTH POUND SIGN}",
    "\N{WRAPPED PRESENT}",
]
EDGE_CASE_PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.005,
    0.001,
    0.415,
    1.005,
    2.675,
    1e5,
]
EDGE_CASE_QUANTITIES = [None, 0, -1, -1, -2, -3, 2**31 - 1, -(2**31)]


def make_edge_case_lines(count: int = 2500, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    choice = rng.choice
    # Use few distinct timestamps to force ties. Include a months-long gap and New York's DST gap.
    days = [
        datetime(2022, 11, 1) + timedelta(days=rng.randrange(150)) for _ in range(25)
    ]
    days += [datetime(2023, 3, 12), datetime(2023, 3, 13), datetime(2024, 2, 29)]
    timestamps = [None] * 4 + [
        day + timedelta(hours=hour) for day in days for hour in (0, 2.5, 23.75)
    ]
    invoice_numbers = [
        None,
        "",
        "c7",
        " C7",
        "A1",
        *(f"C{n}" for n in range(20)),
        *map(str, range(150)),
    ]
    rows = [
        line(
            invoice_no=choice(invoice_numbers),
            stock_code=choice(EDGE_CASE_CODES),
            description=choice(EDGE_CASE_TEXTS),
            quantity=choice(EDGE_CASE_QUANTITIES + [1, 2, 3] * 6),
            invoice_ts=choice(timestamps),
            unit_price=choice(EDGE_CASE_PRICES + [1.0, 2.5] * 12),
            customer_id=choice(
                [None, "", " ", " 1", "1.0", *"1111111", *map(str, range(2, 14))]
            ),
            country=choice(
                [None, "", "united kingdom", *["United Kingdom"] * 4, *"PQRST"]
            ),
        )
        for _ in range(count)
    ]
    tied_rows = [
        line(customer_id=f"t{n}", country="Tied", quantity=1 + n // 6) for n in range(8)
    ]
    singleton_rows = [
        line(
            country="Blank",
            customer_id="b",
            invoice_no=None,
            stock_code=None,
            invoice_ts=None,
        ),
        line(
            country="Free",
            customer_id="f",
            stock_code="F",
            description=None,
            unit_price=0.001,
        ),
    ]
    return rows + rows[::9] + tied_rows + singleton_rows


def make_feed_messages(lines: list[dict], seed: int = 2) -> list[dict]:
    """Add IDs and posting times independent of the invoice dates, and duplicate some messages."""
    rng = random.Random(seed)
    start = datetime(2023, 3, 1)
    messages = [
        {
            "line_id": line_id,
            "posted_at": start + timedelta(hours=rng.randrange(900)),
            **row,
        }
        for line_id, row in enumerate(lines)
    ]
    messages += messages[::5]
    rng.shuffle(messages)
    return messages


def make_corrections(lines: list[dict], seed: int = 4) -> list[dict]:
    """Generate out-of-order corrections with a hot key, unmatched line IDs and invalid actions."""
    rng = random.Random(seed)
    corrections = [
        {
            "correction_id": index - 5,
            "line_id": rng.choice([7, *rng.sample(range(-50, len(lines) // 4), 4)]),
            "posted_at": datetime(2023, 2, 20) + timedelta(hours=rng.randrange(1500)),
            "action": rng.choice(["replace"] * 6 + ["void"] * 3 + ["VOID", "", None]),
            **row,
        }
        for index, row in enumerate(lines[::4])
    ]
    return corrections + corrections[::7]


def make_edge_case_sheet_rows(count: int = 400, seed: int = 3) -> list[dict]:
    choice = random.Random(seed).choice
    raw_numbers = [
        None,
        "",
        "6",
        " 12 ",
        "+3",
        "007",
        "-0",
        "2.5",
        "5.",
        ".85",
        "1e-3",
        "1e999",
        "1d",
    ]
    raw_numbers += [
        "1,200",
        "six",
        "NaN",
        "Infinity",
        "2147483648",
        "6\n",
        "\t6",
        "0x1p3",
        "٣",
        ".",
    ]
    raw_timestamps = [
        None,
        "",
        "2023-06-14",
        " 2023-06-14 09:05:00",
        "2023-03-12T02:30:00",
        "6/4/2023 9:05",
    ]
    raw_timestamps += [
        "03/12/2023 02:30",
        "14/6/2023 9:05",
        "2023-02-29",
        "2023-06-14 25:00:00",
    ]
    raw_timestamps += ["2023", "now"]
    return [
        {
            "row_id": row_id,
            "invoice_no": choice(EDGE_CASE_TEXTS),
            "stock_code": choice(["007", "NULL", "#1", *EDGE_CASE_TEXTS]),
            "description": choice(EDGE_CASE_TEXTS),
            "quantity": choice(raw_numbers),
            "invoice_date": choice(raw_timestamps),
            "unit_price": choice(raw_numbers),
            "customer_id": choice(EDGE_CASE_TEXTS),
            "country": choice(EDGE_CASE_TEXTS),
        }
        for row_id in range(count)
    ]
