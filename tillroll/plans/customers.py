"""Queries on customer behaviour over time."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import money_as_double
from tillroll.operators import customers
from tillroll.plans.common import WITH_LINES_SQL, read_sales


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return money_as_double(customers.customer_rfm(read_sales(spark, data_dir)))


CUSTOMER_RFM_SQL = f"""{WITH_LINES_SQL},
activity AS (
    SELECT customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
           count(DISTINCT invoice_no) AS invoices, sum(pence) / 100 AS revenue,
           count(*) OVER () AS n
    FROM sales WHERE sale_date IS NOT NULL GROUP BY customer_id)
SELECT customer_id, recency_days, invoices, revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INT AS monetary_score
FROM activity"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue per monthly cohort, by months since first purchase."""
    return money_as_double(customers.cohort_retention(read_sales(spark, data_dir)))


COHORT_RETENTION_SQL = f"""{WITH_LINES_SQL},
cohorts AS (
    SELECT customer_id, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM sales GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(pence) / 100 AS revenue
FROM sales JOIN cohorts USING (customer_id) WHERE month_start IS NOT NULL GROUP BY 1, 2, 3"""


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's purchase interval statistics and days since their last purchase."""
    return customers.repeat_purchase_gaps(read_sales(spark, data_dir))


REPEAT_PURCHASE_GAPS_SQL = f"""{WITH_LINES_SQL},
gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM (SELECT DISTINCT customer_id, sale_date FROM sales WHERE sale_date IS NOT NULL))
SELECT customer_id, count(*) AS purchase_days, median(gap)::DOUBLE AS median_gap,
       max(gap)::INT AS max_gap, (max(max(sale_date)) OVER () - max(sale_date))::INT AS silent_days
FROM gaps GROUP BY customer_id"""


def customer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly customer counts and revenue by new, retained and won-back customers."""
    return money_as_double(customers.customer_movements(read_sales(spark, data_dir)))


CUSTOMER_MOVEMENTS_SQL = f"""{WITH_LINES_SQL},
months AS (
    SELECT customer_id, month_start, sum(pence) AS pence FROM sales
    WHERE month_start IS NOT NULL GROUP BY ALL)
SELECT own.month_start,
       CASE WHEN last.month_start IS NULL THEN 'new'
            WHEN date_diff('month', last.month_start, own.month_start) = 1 THEN 'retained'
            ELSE 'won_back' END AS movement,
       count(*) AS customers, sum(own.pence) / 100 AS revenue
FROM months own
ASOF LEFT JOIN months last
    ON own.customer_id = last.customer_id AND own.month_start > last.month_start
GROUP BY ALL"""
