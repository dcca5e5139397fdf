"""Tests that sales adjusted for returns match a sequential replay and the reported totals."""

from collections import Counter

import pyarrow.parquet as pq

from tests.awkward import make_edge_case_lines
from tests.support import (
    LARGE_DATA_CONF,
    in_any_order,
    make_lines_df,
    collect_rows,
    run_sql,
    settings,
    write_table,
)
from tillroll.jobs.reports import publish_net_top_lists
from tillroll.operators.returns import excess_returns, sales_net_of_returns
from tillroll.plans.common import LINE_COLUMNS_SQL, WITH_LINES_SQL


def test_net_sales_match_lifo_replay_and_reconcile_with_balances(spark, tmp_path):
    lines = make_edge_case_lines(1200)
    lifo_sql = f"""{WITH_LINES_SQL} SELECT {LINE_COLUMNS_SQL}, quantity AS kept FROM movements
        WHERE quantity <> 0
        ORDER BY invoice_ts DESC, invoice_no DESC, unit_price DESC, quantity DESC,
                 description DESC, country DESC"""
    movements = run_sql(
        lifo_sql, write_table(tmp_path, "invoice_lines", lines)
    ).to_pylist()
    matchable_rows = [
        row for row in movements if None not in (row["stock_code"], row["invoice_ts"])
    ]
    for return_row in (row for row in reversed(matchable_rows) if row["quantity"] < 0):
        for sale in matchable_rows:
            keys_match = all(
                sale[key] == return_row[key] for key in ("customer_id", "stock_code")
            )
            if (
                keys_match
                and sale["kept"] > 0
                and sale["invoice_ts"] <= return_row["invoice_ts"]
            ):
                matched_units = min(sale["kept"], -return_row["kept"])
                sale["kept"], return_row["kept"] = (
                    sale["kept"] - matched_units,
                    return_row["kept"] + matched_units,
                )

    with settings(spark, LARGE_DATA_CONF):
        net_sales = sales_net_of_returns(make_lines_df(spark, lines)).collect()
    expected = [row.values() for row in movements if row["quantity"] > 0]
    assert in_any_order(
        (*row[:8], row.units_kept) for row in net_sales
    ) == in_any_order(expected)

    net_units = Counter()
    for row in net_sales:
        net_units[row.customer_id, row.stock_code] += (
            row.units_kept if row.invoice_ts else 0
        )
    for balance in excess_returns(make_lines_df(spark, lines)).collect():
        assert net_units[balance.customer_id, balance.stock_code] == balance.units_kept
