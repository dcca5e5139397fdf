"""Single-row summary metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import money_as_double
from tillroll.operators import metrics
from tillroll.plans.common import WITH_LINES_SQL, round_half_up_sql, read_sales
from tillroll.plans.returns import RETURN_RATE_SQL
from tillroll.sources.tables import invoice_lines


def invoice_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoices with at least one sale."""
    return metrics.invoice_count(read_sales(spark, data_dir))


INVOICE_COUNT_SQL = f"""{WITH_LINES_SQL}
SELECT count(*) AS invoices FROM (SELECT DISTINCT invoice_no FROM sales)"""


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers with at least one purchase."""
    return metrics.customer_count(read_sales(spark, data_dir))


CUSTOMER_COUNT_SQL = (
    f"{WITH_LINES_SQL} SELECT count(DISTINCT customer_id) AS customers FROM sales"
)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue from identified customers."""
    return money_as_double(metrics.total_revenue(read_sales(spark, data_dir)))


TOTAL_REVENUE_SQL = f"{WITH_LINES_SQL} SELECT sum(pence) / 100 AS revenue FROM sales"


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean revenue per invoice."""
    return money_as_double(metrics.average_ticket(read_sales(spark, data_dir)))


AVERAGE_TICKET_SQL = f"""{WITH_LINES_SQL}
SELECT {round_half_up_sql("sum(pence)", "count(*)")} AS average_ticket
FROM (SELECT sum(pence) AS pence FROM sales GROUP BY invoice_no)"""


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean number of product lines per invoice."""
    return money_as_double(metrics.basket_stats(read_sales(spark, data_dir)))


BASKET_STATS_SQL = f"""{WITH_LINES_SQL}
SELECT min(n) AS min_lines, max(n) AS max_lines,
       {round_half_up_sql("100 * sum(n)", "count(*)")} AS avg_lines
FROM (SELECT count(stock_code) AS n FROM sales GROUP BY invoice_no)"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise invoices, customers, revenue, average ticket, basket size and return rate."""
    return money_as_double(metrics.kpi_summary(invoice_lines(spark, data_dir)))


KPI_SUMMARY_SQL = f"""
SELECT ({INVOICE_COUNT_SQL}) AS invoices, ({CUSTOMER_COUNT_SQL}) AS customers,
       ({TOTAL_REVENUE_SQL}) AS revenue, ({AVERAGE_TICKET_SQL}) AS average_ticket,
       min_lines, max_lines, avg_lines,
       (SELECT return_pct FROM ({RETURN_RATE_SQL})) AS return_pct
FROM ({BASKET_STATS_SQL})"""
