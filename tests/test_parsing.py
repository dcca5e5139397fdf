"""Tests that numeric and timestamp parsing is strict and independent of session settings."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tests.support import settings
from tillroll.operators.cleaning import select_lines
from tillroll.schema import TEXT_COLUMNS, TEXT_SCHEMA

VALID_VALUES = {
    "quantity": {
        " 12 ": 12,
        "+3": 3,
        "007": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    },
    "unit_price": {
        ".85": 0.85,
        "5.": 5.0,
        "1e-3": 0.001,
        " -4.25": -4.25,
        "+1E+2": 100.0,
    },
    "invoice_ts": {
        "6/14/2023 9:05": datetime(2023, 6, 14, 9, 5),
        "03/12/2023 02:30": datetime(2023, 3, 12, 2, 30),
        "2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30),
        " 2024-02-29 ": datetime(2024, 2, 29),
        "1582-10-10 00:00:59": datetime(1582, 10, 10, 0, 0, 59),
    },
}
INVALID_VALUES = {
    "quantity": [
        "",
        "2.5",
        "1,200",
        "six",
        "2147483648",
        "6\n",
        "\t6",
        "1e2",
        "+",
        "1 2",
    ],
    "unit_price": [
        *["", ".", "NaN", "Infinity", "1e999", "2,50", "£2.50"],
        *["1d", "0x1p3", "1e", "1\n"],
    ],
    "invoice_ts": [
        *[
            "",
            "now",
            "2023",
            "2023-6-14",
            "2023-02-29",
            "0000-01-01",
            "2023-06-14 24:00:00",
        ],
        *[
            "2023-06-14 23:59:60",
            "14/6/2023 9:05",
            "6/14/2023 24:00",
            "6/14/23 9:05",
            "6/14/2023",
        ],
    ],
}


@pytest.mark.parametrize("column", VALID_VALUES)
@pytest.mark.parametrize(
    "ansi, zone", [("true", "America/New_York"), ("false", "Asia/Tokyo")]
)
def test_parses_valid_values_and_nulls_invalid_values(spark, column, ansi, zone):
    expected = {**VALID_VALUES[column], **dict.fromkeys(INVALID_VALUES[column])}
    text_df = spark.createDataFrame(
        [[text] * len(TEXT_COLUMNS) for text in expected], TEXT_SCHEMA
    )
    with settings(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone}
    ):
        assert {
            row.description: row[column] for row in select_lines(text_df).collect()
        } == expected


def test_missing_column_raises_analysis_exception(spark):
    with pytest.raises(AnalysisException, match="country"):
        select_lines(spark.createDataFrame([], TEXT_SCHEMA).drop("country"))
