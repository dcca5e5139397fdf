"""Top-N queries and rankings. Every sort includes tie-breakers, so results are deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import Revenue, line_pence, line_revenue, pence_to_pounds
from tillroll.operators import rollups
from tillroll.operators.cleaning import exclude_country
from tillroll.operators.joins import skew_safe_join
from tillroll.operators.ordering import top_ranked, with_position
from tillroll.schema import HOME_COUNTRY


def _customer_revenue_order() -> list[Column]:
    return [F.desc("revenue"), F.asc("customer_id")]


def products_by_units(sales: DataFrame) -> DataFrame:
    """Return all products in descending order of units sold."""
    return rollups.product_units(sales).orderBy(
        F.desc("units"), "stock_code", "description"
    )


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by units sold."""
    return products_by_units(sales).limit(n)


def top_customers(
    sales: DataFrame, n: int = 10, revenue: Revenue = line_revenue
) -> DataFrame:
    """Return the top ``n`` customers by revenue."""
    return (
        rollups.customer_profile(sales, revenue)
        .orderBy(*_customer_revenue_order())
        .limit(n)
    )


def top_export_countries(
    sales: DataFrame,
    home: str = HOME_COUNTRY,
    n: int = 5,
    revenue: Revenue = line_revenue,
) -> DataFrame:
    """Return the top ``n`` countries by revenue, excluding ``home``."""
    countries = rollups.country_sales(exclude_country(sales, home), revenue)
    return countries.orderBy(F.desc("revenue"), "country").limit(n)


def top_lines(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` invoice lines by value, keeping duplicates."""
    columns = ["invoice_no", "description", "quantity", "unit_price"]
    return (
        sales.select(*columns, line_pence().alias("pence"))
        .orderBy(F.desc("pence"), *columns)
        .limit(n)
        .select(*columns, pence_to_pounds(F.col("pence")).alias("line_total"))
    )


def best_months(sales: DataFrame, revenue: Revenue = line_revenue) -> DataFrame:
    """Return the months of the year in descending order of revenue."""
    return rollups.monthly_sales(sales, revenue).orderBy(
        F.desc("revenue"), "invoice_month"
    )


def with_country_position(spend: DataFrame) -> DataFrame:
    """Add a 1-based row number per country, ordered by descending revenue, then customer ID.

    ``spend`` is the output of ``rollups.customer_country_sales``. It is heavily skewed towards the
    home market, so the row numbering is distributed across tasks.
    """
    numbered = with_position(spend, ["country"], _customer_revenue_order())
    return numbered.select(
        *spend.columns, F.col("position").cast("int").alias("country_position")
    )


def with_country_rank(spend: DataFrame) -> DataFrame:
    """Add ``country_rank`` (ties share a rank and leave gaps) and ``country_position``."""
    numbered = with_country_position(spend)
    rank_keys = ["country", "revenue"]
    ranks = numbered.groupBy(*rank_keys).agg(
        F.min("country_position").alias("country_rank")
    )
    return skew_safe_join(numbered, ranks, rank_keys).select(
        *spend.columns, "country_rank", "country_position"
    )


def customer_country_ranks(sales: DataFrame) -> DataFrame:
    """Return each customer's rank and position in every country where they made a purchase."""
    return with_country_rank(rollups.customer_country_sales(sales))


def country_leaders(spend: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``spend`` rows ranked in their country's top ``n``, with rank and position."""
    ranked = top_ranked(spend, ["country"], [F.desc("revenue")], n, "country_rank")
    country_window = Window.partitionBy("country").orderBy(*_customer_revenue_order())
    return ranked.withColumn("country_position", F.row_number().over(country_window))


def top_customers_by_country(
    sales: DataFrame, n: int = 3, revenue: Revenue = line_revenue
) -> DataFrame:
    """Return the top ``n`` customers by revenue per country, keeping ties."""
    ranked = country_leaders(rollups.customer_country_sales(sales, revenue), n)
    return ranked.orderBy("country", "country_position")


def top_products_by_market(sales: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by units sold per country and calendar month, keeping ties."""
    units = sales.groupBy("country", month_start(), "stock_code", "description").agg(
        F.sum("quantity").alias("units")
    )
    return top_ranked(
        units, ["country", "month_start"], [F.desc("units")], n, "product_rank"
    )
