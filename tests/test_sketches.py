"""Tests that sketch estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.awkward import make_edge_case_lines
from tests.support import data_dir, line, run_sql, make_sales_df, settings, write_table
from tillroll.operators import sketches
from tillroll.plans import sketches as plans
from tillroll.plans.common import WITH_LINES_SQL, read_sales


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return data_dir("sf0.1")
    lines = make_edge_case_lines() if request.param == "awkward" else []
    return write_table(tmp_path_factory.mktemp("lines"), "invoice_lines", lines)


def exact(query: str, folder: str) -> list[tuple]:
    return list(zip(*run_sql(f"{WITH_LINES_SQL} {query}", folder).to_pydict().values()))


def roughly(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_country_reach(spark, folder):
    query = """SELECT country, sum(pence) / 100, count(DISTINCT customer_id),
        count(DISTINCT invoice_no), count(DISTINCT stock_code) FROM sales GROUP BY 1"""
    expected = {
        country: (pytest.approx(revenue, rel=1e-15), *map(roughly, counts))
        for country, revenue, *counts in exact(query, folder)
    }
    rows = plans.approx_country_reach(spark, folder).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == expected


def test_rolling_customers(spark, folder):
    query = """SELECT sale_date, count(*), list(DISTINCT customer_id) FROM sales
        WHERE sale_date IS NOT NULL GROUP BY 1"""
    daily_rows = exact(query, folder)
    customers_by_day = {day: customers for day, _, customers in daily_rows}

    def count_active(day, window_days):
        return len(
            {
                c
                for lag in range(window_days)
                for c in customers_by_day.get(day - timedelta(lag), [])
            }
        )

    expected = {
        day: (n, roughly(count_active(day, 7)), roughly(count_active(day, 30)))
        for day, n, _ in daily_rows
    }
    rows = plans.approx_rolling_customers(spark, folder).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == expected

    daily_df = sketches.daily_customer_sketches(read_sales(spark, folder))
    annual_df = sketches.approx_customers_between(
        daily_df, date(2023, 1, 1), date(2023, 12, 31)
    )
    assert annual_df.first().customers == roughly(count_active(date(2023, 12, 31), 365))


def test_ticket_quantiles(spark, folder):
    tickets = defaultdict(list)
    query = """SELECT country, (sum(pence)::DECIMAL(30, 0) * 0.01)::VARCHAR FROM sales
        GROUP BY country, invoice_no ORDER BY sum(pence)"""
    for country, ticket in exact(query, folder):
        tickets[country].append(float(ticket))
    rows = plans.approx_ticket_quantiles(spark, folder).collect()
    assert {row.country: row.tickets for row in rows} == {
        c: len(t) for c, t in tickets.items()
    }
    for country, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(tickets[country], estimate) + 1
            max_rank = bisect_right(tickets[country], estimate)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def assert_best_sellers(rows, exact_units: Counter, min_share: float, max_error: float):
    total = exact_units.total()
    assert {code for code, n in exact_units.items() if n >= min_share * total} <= {
        row[0] for row in rows
    }
    for code, estimate, total_units in rows:
        assert total_units == total
        assert exact_units[code] >= (min_share - max_error) * total
        assert 0 <= exact_units[code] - estimate <= max_error * total


def test_best_sellers(spark, folder):
    query = """SELECT stock_code, sum(quantity)::BIGINT FROM sales WHERE stock_code IS NOT NULL
        GROUP BY 1"""
    rows = plans.approx_best_sellers(spark, folder).collect()
    assert_best_sellers(rows, Counter(dict(exact(query, folder))), 0.002, 0.001)


def test_best_sellers_stay_within_error_bound_with_few_counters_and_many_batches(spark):
    rng, exact_units = random.Random(9), Counter()
    lines = [
        line(stock_code=str(int(rng.paretovariate(0.3))), quantity=rng.randrange(1, 50))
        for _ in range(6000)
    ]
    for row in lines:
        exact_units[row["stock_code"]] += row["quantity"]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        rows = sketches.approx_best_sellers(
            make_sales_df(spark, lines), 0.08, 0.04
        ).collect()
    assert any(row.units < exact_units[row.stock_code] for row in rows)
    assert_best_sellers(rows, exact_units, 0.08, 0.04)
