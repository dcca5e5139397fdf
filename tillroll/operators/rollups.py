"""Sales aggregations by product, invoice, customer, country and month.

Sums use map-side partial aggregation, and distinct counts include the counted value in their first
shuffle key, so a skewed customer or country is distributed across all tasks.

Roll-ups with a ``revenue`` parameter also accept the output of ``preaggregate_invoices`` when
passed ``rollup_revenue``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import (
    Revenue,
    line_pence,
    line_revenue,
    rollup_revenue,
    rounded_ratio,
    sum_in_pounds,
)
from tillroll.functions.rules import is_sale
from tillroll.operators.joins import skew_safe_join


def _invoice_count() -> Column:
    return F.count_distinct("invoice_no").alias("invoices")


def _customer_count() -> Column:
    return F.count_distinct("customer_id").alias("customers")


def _product_line_count() -> Column:
    return F.count("stock_code").alias("product_lines")


def product_units(sales: DataFrame) -> DataFrame:
    """Sum units per product, identified by stock code and description."""
    return sales.groupBy("stock_code", "description").agg(
        F.sum("quantity").alias("units")
    )


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and product lines per invoice; null invoice numbers form one group."""
    return sales.groupBy("invoice_no").agg(line_revenue(), _product_line_count())


def invoice_line_counts(sales: DataFrame) -> DataFrame:
    """Count lines with a stock code per invoice (not distinct products or units)."""
    return sales.groupBy("invoice_no").agg(_product_line_count())


def invoice_summary(sales: DataFrame, revenue: Revenue = line_revenue) -> DataFrame:
    """Compute ``invoice_total`` per invoice number, customer and country."""
    return sales.groupBy("invoice_no", "customer_id", "country").agg(
        revenue().alias("invoice_total")
    )


def customer_profile(sales: DataFrame, revenue: Revenue = line_revenue) -> DataFrame:
    """Compute lifetime revenue and the count of distinct non-null invoice numbers per customer."""
    return sales.groupBy("customer_id").agg(revenue(), _invoice_count())


def customer_country_sales(
    sales: DataFrame, revenue: Revenue = line_revenue
) -> DataFrame:
    """Sum revenue per customer and country, using the country recorded on each line."""
    return sales.groupBy("customer_id", "country").agg(revenue())


def monthly_sales(sales: DataFrame, revenue: Revenue = line_revenue) -> DataFrame:
    """Compute revenue and invoice count per month of the year, combining all years."""
    return sales.groupBy("invoice_month").agg(revenue(), _invoice_count())


def sales_by(sales: DataFrame, key: str, revenue: Revenue = line_revenue) -> DataFrame:
    """Sum revenue and count distinct customers and non-null invoice numbers per ``key``.

    Two distinct counts make Spark expand each input row into three, so lines are first
    pre-aggregated to invoices.
    """
    invoices = sales.groupBy(key, "customer_id", "invoice_no").agg(revenue())
    return invoices.groupBy(key).agg(
        rollup_revenue(), _customer_count(), _invoice_count()
    )


def country_sales(sales: DataFrame, revenue: Revenue = line_revenue) -> DataFrame:
    """Compute revenue, customer count and invoice count per country."""
    return sales_by(sales, "country", revenue)


def invoices_with_profile(
    sales: DataFrame, revenue: Revenue = line_revenue
) -> DataFrame:
    """Join each invoice to its customer's lifetime metrics, highest customer revenue first.

    The profiles are aggregated from the invoices, so both sides of the join share one scan.
    """
    invoices = invoice_summary(sales, revenue)
    profiles = invoices.groupBy("customer_id").agg(
        F.sum("invoice_total").alias("customer_revenue"),
        _invoice_count().alias("customer_invoices"),
    )
    columns = ["customer_id", "invoice_no", "country"]
    return (
        skew_safe_join(invoices, profiles, ["customer_id"])
        .select(*columns, "invoice_total", "customer_revenue", "customer_invoices")
        .orderBy(F.desc("customer_revenue"), *columns)
    )


def country_month_scorecard(sales: DataFrame) -> DataFrame:
    """Compute KPIs per country and calendar month, per country, per month and overall.

    ``grain`` distinguishes subtotal rows from groups with a null country or date.
    """
    invoices = sales.groupBy("country", month_start(), "customer_id", "invoice_no").agg(
        line_revenue()
    )
    grains = F.lit(["country_month", "country", "month", "all"])
    has_null_invoice = F.max(F.col("invoice_no").isNull().cast("int"))
    return (
        invoices.cube("country", "month_start")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            rollup_revenue(),
            _customer_count(),
            _invoice_count(),
            has_null_invoice.alias("unnumbered"),
        )
        .select(
            "grain",
            "country",
            "month_start",
            "revenue",
            "customers",
            "invoices",
            rounded_ratio(
                F.col("revenue"), F.col("invoices") + F.col("unnumbered")
            ).alias("average_ticket"),
        )
    )


def preaggregate_invoices(raw: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate raw lines to one row per invoice number, customer and ``also_by`` columns.

    ``raw_rows`` counts all lines; ``clean_rows``, ``product_lines`` and ``revenue`` cover only
    sales. Rows containing a sale can replace ``sales`` in any revenue roll-up by these columns,
    which lets multiple reports share one scan of the lines.
    """
    flagged = raw.withColumn("sale", is_sale())
    sale_flag = F.col("sale")
    return flagged.groupBy("invoice_no", "customer_id", *also_by).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(sale_flag).alias("clean_rows"),
        F.count_if(sale_flag & F.col("stock_code").isNotNull()).alias("product_lines"),
        sum_in_pounds(F.when(sale_flag, line_pence())).alias("revenue"),
    )
