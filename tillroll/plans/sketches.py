"""Approximate aggregations with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import money_as_double
from tillroll.jobs.loading import store_daily_sketches
from tillroll.operators import sketches
from tillroll.plans.common import read_sales
from tillroll.workspace import scratch_path


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, invoices and products per country, with exact revenue."""
    return money_as_double(sketches.approx_country_reach(read_sales(spark, data_dir)))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate rolling 7-day and 30-day active customers."""
    daily = store_daily_sketches(
        read_sales(spark, data_dir), scratch_path(spark, "sketches")
    )
    return sketches.approx_rolling_customers(daily)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of invoice value per country."""
    return sketches.approx_ticket_quantiles(read_sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes with about 0.2% or more of all units sold (heavy hitters)."""
    return sketches.approx_best_sellers(read_sales(spark, data_dir))
