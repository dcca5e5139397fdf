"""Sales aggregates by product, invoice, customer, country and month."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import money_as_double
from tillroll.operators import rollups
from tillroll.plans.common import WITH_LINES_SQL, round_half_up_sql, read_sales


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per stock code and description."""
    return rollups.product_units(read_sales(spark, data_dir))


PRODUCT_UNITS_SQL = f"""{WITH_LINES_SQL}
SELECT stock_code, description, sum(quantity)::BIGINT AS units FROM sales GROUP BY ALL"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and product line count per invoice."""
    return money_as_double(rollups.invoice_totals(read_sales(spark, data_dir)))


INVOICE_TOTALS_SQL = f"""{WITH_LINES_SQL}
SELECT invoice_no, sum(pence) / 100 AS revenue, count(stock_code) AS product_lines
FROM sales GROUP BY ALL"""


def invoice_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product lines per invoice."""
    return rollups.invoice_line_counts(read_sales(spark, data_dir))


INVOICE_LINE_COUNTS_SQL = f"""{WITH_LINES_SQL}
SELECT invoice_no, count(stock_code) AS product_lines FROM sales GROUP BY ALL"""


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per invoice number, customer and country."""
    return money_as_double(rollups.invoice_summary(read_sales(spark, data_dir)))


INVOICE_SUMMARY_SQL = f"""{WITH_LINES_SQL}
SELECT invoice_no, customer_id, country, sum(pence) / 100 AS invoice_total
FROM sales GROUP BY ALL"""


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime spend and invoice count per customer."""
    return money_as_double(rollups.customer_profile(read_sales(spark, data_dir)))


CUSTOMER_PROFILE_SQL = f"""{WITH_LINES_SQL}
SELECT customer_id, sum(pence) / 100 AS revenue, count(DISTINCT invoice_no) AS invoices
FROM sales GROUP BY ALL"""


def customer_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per customer and country."""
    return money_as_double(rollups.customer_country_sales(read_sales(spark, data_dir)))


CUSTOMER_COUNTRY_SALES_SQL = f"""{WITH_LINES_SQL}
SELECT customer_id, country, sum(pence) / 100 AS revenue FROM sales GROUP BY ALL"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and invoice count per month of the year."""
    return money_as_double(rollups.monthly_sales(read_sales(spark, data_dir)))


MONTHLY_SALES_SQL = f"""{WITH_LINES_SQL}
SELECT invoice_month, sum(pence) / 100 AS revenue, count(DISTINCT invoice_no) AS invoices
FROM sales GROUP BY ALL"""


def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, customer count and invoice count per country."""
    return money_as_double(rollups.country_sales(read_sales(spark, data_dir)))


COUNTRY_SALES_SQL = f"""{WITH_LINES_SQL}
SELECT country, sum(pence) / 100 AS revenue, count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_no) AS invoices
FROM sales GROUP BY ALL"""


def invoices_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each invoice with its customer's lifetime spend and invoice count."""
    return money_as_double(rollups.invoices_with_profile(read_sales(spark, data_dir)))


INVOICES_WITH_PROFILE_SQL = f"""
SELECT customer_id, invoice_no, country, invoice_total,
       revenue AS customer_revenue, invoices AS customer_invoices
FROM ({INVOICE_SUMMARY_SQL}) JOIN ({CUSTOMER_PROFILE_SQL}) USING (customer_id)
ORDER BY customer_revenue DESC, customer_id, invoice_no NULLS FIRST, country NULLS FIRST"""


def country_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per country and calendar month, with subtotals and a grand total."""
    return money_as_double(rollups.country_month_scorecard(read_sales(spark, data_dir)))


COUNTRY_MONTH_SCORECARD_SQL = f"""{WITH_LINES_SQL},
graded AS (
    SELECT 'country_month' AS grain, country, month_start, customer_id, invoice_no, pence FROM sales
    UNION ALL SELECT 'country', country, NULL, customer_id, invoice_no, pence FROM sales
    UNION ALL SELECT 'month', NULL, month_start, customer_id, invoice_no, pence FROM sales
    UNION ALL SELECT 'all', NULL, NULL, customer_id, invoice_no, pence FROM sales)
SELECT grain, country, month_start, sum(pence) / 100 AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices,
       {round_half_up_sql("sum(pence)", "count(DISTINCT [invoice_no])")} AS average_ticket
FROM graded GROUP BY grain, country, month_start"""
