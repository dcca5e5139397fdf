"""Property-based tests for invariants across reports."""

from collections import Counter
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import EDGE_CASE_PRICES, EDGE_CASE_QUANTITIES
from tests.support import line, make_lines_df
from tillroll.operators import cleaning, metrics, quality, rankings, rollups

KEYS = st.sampled_from(["1", "2", "C1", " ", "", None])
LINES = st.builds(
    line,
    invoice_no=KEYS,
    stock_code=KEYS,
    quantity=st.integers(1, 9) | st.sampled_from(EDGE_CASE_QUANTITIES),
    invoice_ts=st.datetimes(datetime(2022, 11, 1), datetime(2024, 2, 1)) | st.none(),
    unit_price=st.floats(0.001, 50) | st.sampled_from(EDGE_CASE_PRICES),
    customer_id=KEYS,
    country=KEYS,
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(LINES, min_size=30, max_size=60))
def test_totals_reconcile_across_reports(spark, lines):
    raw_df = make_lines_df(spark, lines)
    sales_df = cleaning.clean_sales(raw_df)
    assert sales_df.count() + cleaning.rejected_lines(raw_df).count() == len(lines)

    total_revenue = sum(row.line_total for row in sales_df.collect())
    assert (metrics.kpi_summary(raw_df).first().revenue or 0) == total_revenue
    assert (
        sum(row.revenue for row in rankings.best_months(sales_df).collect())
        == total_revenue
    )
    assert (
        sum(row.gross_revenue for row in quality.revenue_bridge(raw_df).collect())
        == total_revenue
    )

    invoices = rollups.invoices_with_profile(sales_df).collect()
    revenue_by_customer = Counter()
    for row in invoices:
        revenue_by_customer[row.customer_id] += row.invoice_total
    assert all(
        row.customer_revenue == revenue_by_customer[row.customer_id] for row in invoices
    )
    assert revenue_by_customer.total() == total_revenue
