"""Segmentation, forecasts, recommendations and outlier detection. Forecasts are backtests."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import money_as_double
from tillroll.models import demand, outliers, purchases, recommendations, segments
from tillroll.plans.common import WITH_LINES_SQL, read_sales
from tillroll.sources.tables import invoice_lines


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, invoice count and spend."""
    return money_as_double(segments.customer_segments(read_sales(spark, data_dir)))


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the last 90 days."""
    return purchases.repeat_purchase_scores(read_sales(spark, data_dir))


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual spend per customer for the last 90 days."""
    return money_as_double(
        purchases.customer_spend_forecast(read_sales(spark, data_dir))
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the last 90 days from training."""
    return recommendations.product_recommendations(read_sales(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual units sold per stock code for the last four full weeks."""
    return demand.product_demand_forecast(read_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly demand for each stock code."""
    return demand.price_elasticity(read_sales(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""{WITH_LINES_SQL},
weeks AS (
    SELECT stock_code, sum(pence) / 100 AS revenue, sum(quantity) AS units FROM sales
    WHERE stock_code IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY stock_code, date_trunc('week', sale_date) HAVING sum(pence) > 0)
SELECT stock_code, count(*) AS selling_weeks, round(regr_slope(y, x), 9) AS elasticity,
       round(regr_intercept(y, x), 9) AS intercept
FROM (SELECT stock_code, ln(revenue / units) AS x, ln(units) AS y FROM weeks)
GROUP BY stock_code HAVING count(*) >= 10 AND stddev_pop(x) > 0.01"""


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sales and refunds that are outliers for their products or their customer."""
    return money_as_double(outliers.unusual_invoices(invoice_lines(spark, data_dir)))
