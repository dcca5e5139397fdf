"""Shared sales reader used by most queries, and the equivalent SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_sales
from tillroll.sources.tables import invoice_lines


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines in ``data_dir`` and return the cleaned sales."""
    return clean_sales(invoice_lines(spark, data_dir))


LINE_COLUMNS_SQL = "invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country"


def with_lines_sql(source: str) -> str:
    """Build a WITH clause defining ``lines``, ``sales`` and ``returned`` CTEs over ``source``."""
    return f"""
WITH RECURSIVE lines AS (
    SELECT *,
           (TRY_CAST((quantity * unit_price)::VARCHAR AS DECIMAL(24, 2)) * 100)::HUGEINT AS pence,
           invoice_ts::DATE AS sale_date,
           date_trunc('month', invoice_ts)::DATE AS month_start,
           month(invoice_ts)::INT AS invoice_month
    FROM {source}),
movements AS (
    SELECT * FROM lines WHERE unit_price > 0 AND isfinite(unit_price) AND customer_id <> ''),
sales AS (SELECT * FROM movements WHERE quantity > 0),
returned AS (SELECT * FROM movements WHERE quantity < 0)"""


WITH_LINES_SQL = with_lines_sql("invoice_lines")
WITH_FEED_SQL = with_lines_sql("(SELECT DISTINCT * FROM line_feed)")


def round_half_up_sql(hundredths: str, count: str) -> str:
    """Build SQL that rounds ``hundredths / 100 / count`` half up to two decimal places.

    The rounding uses integer arithmetic.
    """
    return f"((2 * {hundredths} + {count}) // nullif(2 * {count}, 0) / 100)"
