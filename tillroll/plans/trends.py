"""Queries on revenue trends over time."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import money_as_double
from tillroll.operators import trends
from tillroll.plans.common import WITH_LINES_SQL, read_sales


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per calendar month with month-over-month and year-over-year ratios."""
    return money_as_double(trends.monthly_growth(read_sales(spark, data_dir)))


MONTHLY_GROWTH_SQL = f"""{WITH_LINES_SQL},
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM sales),
months AS (
    SELECT month_start, coalesce(sum(pence), 0) / 100 AS revenue
    FROM calendar LEFT JOIN sales USING (month_start) GROUP BY month_start)
SELECT month_start, revenue,
       revenue / nullif(lag(revenue) OVER (ORDER BY month_start), 0) AS month_ratio,
       revenue / nullif(lag(revenue, 12) OVER (ORDER BY month_start), 0) AS year_ratio
FROM months"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per country, with 7-day, 28-day and running totals."""
    return money_as_double(trends.daily_revenue_trend(read_sales(spark, data_dir)))


DAILY_REVENUE_TREND_SQL = f"""{WITH_LINES_SQL},
calendar AS (
    SELECT country,
           unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
               AS sale_date
    FROM sales GROUP BY country),
days AS (
    SELECT c.country, c.sale_date, coalesce(sum(pence), 0) AS pence
    FROM calendar c
    LEFT JOIN sales s ON s.country IS NOT DISTINCT FROM c.country AND s.sale_date = c.sale_date
    GROUP BY c.country, c.sale_date)
SELECT country, sale_date, pence / 100 AS revenue,
       sum(pence) OVER (by_date ROWS 6 PRECEDING) / 100 AS revenue_7d,
       sum(pence) OVER (by_date ROWS 27 PRECEDING) / 100 AS revenue_28d,
       sum(pence) OVER by_date / 100 AS running_revenue
FROM days WINDOW by_date AS (PARTITION BY country ORDER BY sale_date)"""


def price_volume_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly year-over-year revenue change into volume, price, new and lost products."""
    return money_as_double(trends.price_volume_effects(read_sales(spark, data_dir)))


PRICE_VOLUME_EFFECTS_SQL = f"""{WITH_LINES_SQL},
own AS (
    SELECT [stock_code] AS code, month_start, sum(quantity) AS u1, sum(pence) AS r1
    FROM sales WHERE month_start IS NOT NULL GROUP BY ALL),
earlier AS (
    SELECT code, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, u1 AS u0, r1 AS r0 FROM own),
codes AS (
    SELECT *, round(r0::DOUBLE * (u1 - u0) / u0)::HUGEINT AS volume
    FROM own FULL JOIN earlier USING (code, month_start))
SELECT month_start, sum(r0) / 100 AS earlier_revenue,
       coalesce(sum(volume), 0) / 100 AS volume_effect,
       coalesce(sum(r1 - r0 - volume), 0) / 100 AS price_effect,
       sum(if(u0 IS NULL, r1, 0)) / 100 AS new_products,
       sum(if(u1 IS NULL, -r0, 0)) / 100 AS lost_products, sum(r1) / 100 AS revenue
FROM codes GROUP BY month_start HAVING count(u0) > 0 AND count(u1) > 0"""
