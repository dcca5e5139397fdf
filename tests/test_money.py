"""Tests for rounding to pence and exact revenue aggregation."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import in_any_order, line, make_lines_df, collect_rows, make_sales_df
from tillroll.functions.money import line_pence, rounded_ratio
from tillroll.jobs.reports import build_reports
from tillroll.operators import customers, metrics, rankings, rollups, trends


def reference_pence(quantity: int, price: float) -> int:
    return int((Decimal(repr(quantity * price)) * 100).to_integral_value(ROUND_HALF_UP))


def assert_matches_decimal_rounding(spark, pairs):
    lines_df = make_lines_df(spark, [line(quantity=q, unit_price=p) for q, p in pairs])
    for quantity, price, pence in collect_rows(
        lines_df.select("quantity", "unit_price", line_pence())
    ):
        assert pence == reference_pence(quantity, price), (quantity, price)


def test_three_decimal_prices_match_decimal_rounding(spark):
    prices = [thousandths / 1000 for thousandths in range(6000)]
    assert_matches_decimal_rounding(
        spark, [(q, p) for q in (1, 3, -7, 80_001) for p in prices]
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(2**31), 2**31 - 1), st.floats(-1e5, 1e5)),
        min_size=100,
        max_size=200,
    )
)
def test_arbitrary_amounts_match_decimal_rounding(spark, pairs):
    assert_matches_decimal_rounding(spark, pairs)


def test_invalid_or_out_of_range_amounts_are_null(spark):
    prices = [None, math.nan, math.inf, 1e16, 1e300]
    lines_df = make_lines_df(spark, [line(unit_price=price) for price in prices])
    assert collect_rows(lines_df.select(line_pence())) == [(None,)] * 5


def test_revenue_is_exact_when_pence_total_exceeds_int64(spark):
    sales_df = make_sales_df(
        spark, [line(unit_price=9e15)] * 30 + [line(unit_price=0.01)]
    )
    assert collect_rows(metrics.total_revenue(sales_df)) == [
        (Decimal("270000000000000000.01"),)
    ]


@pytest.mark.parametrize(
    "total, count, expected",
    [(100, 32, "3.13"), (49_997, 10_000_000, "0.00"), (1, 200, "0.01"), (5, 0, None)],
)
def test_ratios_round_half_up_without_double_rounding(spark, total, count, expected):
    (ratio,) = (
        spark.range(1)
        .select(rounded_ratio(F.lit(total), F.lit(count).cast("long")))
        .first()
    )
    assert ratio == (expected and Decimal(expected))


def test_reports_ignore_existing_revenue_column(spark):
    base_df = make_sales_df(spark, [line(quantity=2, unit_price=2.5)]).coalesce(1)
    report_funcs = [
        metrics.total_revenue,
        metrics.average_ticket,
        rankings.top_customers,
        rankings.top_export_countries,
        rankings.best_months,
        rankings.top_customers_by_country,
        rollups.invoices_with_profile,
        rollups.country_month_scorecard,
        trends.monthly_growth,
        customers.customer_movements,
    ]

    def collect_reports(sales_df):
        reports = [func(sales_df) for func in report_funcs] + [
            build_reports(sales_df).summary
        ]
        return [in_any_order(report_df.collect()) for report_df in reports]

    actual = collect_reports(base_df.withColumn("revenue", F.lit(999)))
    assert actual == collect_reports(base_df) and actual[0] == [(5,)]
