"""Queries on return invoices and returned lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import money_as_double
from tillroll.jobs.reports import publish_net_top_lists
from tillroll.operators import returns
from tillroll.plans.common import LINE_COLUMNS_SQL, WITH_LINES_SQL, round_half_up_sql
from tillroll.sources.tables import invoice_lines
from tillroll.workspace import scratch_path


def distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct invoice numbers in the raw lines."""
    return returns.distinct_invoices(invoice_lines(spark, data_dir))


DISTINCT_INVOICES_SQL = "SELECT DISTINCT invoice_no FROM invoice_lines"


def flag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each distinct invoice number with 1 if it is a return and 0 otherwise."""
    return returns.flag_returns(distinct_invoices(spark, data_dir))


FLAG_RETURNS_SQL = """
SELECT DISTINCT invoice_no, CASE WHEN invoice_no LIKE 'C%' THEN 1 ELSE 0 END AS is_return
FROM invoice_lines"""


def returned_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct invoice numbers of returns."""
    return returns.returned_invoices(invoice_lines(spark, data_dir))


RETURNED_INVOICES_SQL = f"{DISTINCT_INVOICES_SQL} WHERE invoice_no LIKE 'C%'"


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all invoices that are returns."""
    return money_as_double(returns.return_rate(invoice_lines(spark, data_dir)))


RETURN_AGGREGATES_SQL = f"""
count(*) AS raw_invoices, count(*) FILTER (invoice_no LIKE 'C%') AS returned_invoices,
{round_half_up_sql("10000 * returned_invoices", "raw_invoices")} AS return_pct"""

RETURN_RATE_SQL = f"SELECT {RETURN_AGGREGATES_SQL} FROM ({DISTINCT_INVOICES_SQL})"


def return_rate_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invoice return rate per country and calendar month."""
    return money_as_double(
        returns.return_rate_by_market(invoice_lines(spark, data_dir))
    )


RETURN_RATE_BY_MARKET_SQL = f"""{WITH_LINES_SQL}
SELECT country, month_start, {RETURN_AGGREGATES_SQL}
FROM (SELECT DISTINCT country, month_start, invoice_no FROM lines) GROUP BY country, month_start"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, units returned and the return rate per stock code."""
    return returns.product_return_rates(invoice_lines(spark, data_dir))


PRODUCT_RETURN_RATES_SQL = f"""{WITH_LINES_SQL}
SELECT stock_code,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       units_sold - units_returned AS net_units,
       units_returned / nullif(units_sold, 0) AS return_share
FROM movements WHERE quantity <> 0 AND stock_code IS NOT NULL GROUP BY stock_code"""


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each returned line to the customer's latest prior purchase of the product."""
    return returns.returns_matched_to_sales(invoice_lines(spark, data_dir))


RETURNS_MATCHED_TO_SALES_SQL = f"""{WITH_LINES_SQL}
SELECT r.invoice_no AS return_invoice_no, r.customer_id, r.stock_code, r.invoice_ts AS return_ts,
       -r.quantity::BIGINT AS units_returned, s.invoice_no AS sale_invoice_no,
       s.invoice_ts AS sale_ts, (r.sale_date - s.sale_date)::INT AS days_to_return
FROM returned r
ASOF LEFT JOIN (SELECT customer_id, stock_code, invoice_ts, sale_date, max(invoice_no) AS invoice_no
                FROM sales GROUP BY ALL) s
    ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code
   AND s.invoice_ts <= r.invoice_ts"""


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units refunded beyond prior purchases, per customer and product with a return."""
    return returns.excess_returns(invoice_lines(spark, data_dir))


EXCESS_RETURNS_SQL = f"""{WITH_LINES_SQL},
replayed AS (
    SELECT customer_id, stock_code,
           coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_bought,
           -(sum(quantity) FILTER (quantity < 0))::BIGINT AS units_returned,
           list_reduce([0] || list(quantity::BIGINT ORDER BY invoice_ts, quantity DESC),
                       lambda held, units: greatest(held + units, 0)) AS units_kept
    FROM movements WHERE quantity <> 0 AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL
    GROUP BY customer_id, stock_code HAVING min(quantity) < 0)
SELECT customer_id, stock_code, units_bought, units_returned,
       units_kept - units_bought + units_returned AS excess_units, units_kept
FROM replayed"""


def sales_net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale net of later returns, and write the net top-N reports."""
    raw_lines = invoice_lines(spark, data_dir)
    return money_as_double(
        publish_net_top_lists(raw_lines, scratch_path(spark, "net-reports"))
    )


SALES_NET_OF_RETURNS_SQL = f"""{WITH_LINES_SQL},
balances AS (
    SELECT *, row_number() OVER in_time AS step, sum(quantity) OVER in_time AS balance
    FROM movements WHERE quantity <> 0 AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL
    WINDOW in_time AS (
        PARTITION BY customer_id, stock_code
        ORDER BY invoice_ts, quantity < 0, invoice_no NULLS FIRST, unit_price, quantity,
                 description NULLS FIRST, country NULLS FIRST
        ROWS UNBOUNDED PRECEDING)),
netted AS (
    SELECT {LINE_COLUMNS_SQL}, greatest(quantity - balance + min(balance) OVER (
               PARTITION BY customer_id, stock_code ORDER BY step DESC), 0)::BIGINT AS units_kept
    FROM balances QUALIFY quantity > 0
    UNION ALL
    SELECT {LINE_COLUMNS_SQL}, quantity FROM sales WHERE stock_code IS NULL OR invoice_ts IS NULL)
SELECT {LINE_COLUMNS_SQL}, quantity - units_kept AS units_returned, units_kept,
       TRY_CAST((units_kept * unit_price)::VARCHAR AS DECIMAL(24, 2))::DOUBLE AS net_total
FROM netted"""
