"""Single-row summary metrics. On empty input, counts are 0 and all other metrics are null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue, rollup_revenue, rounded_ratio
from tillroll.operators import rollups
from tillroll.operators.returns import return_aggregates
from tillroll.schema import RETURN_PREFIX

AUDIT_COLUMNS = ["raw_rows", "clean_rows", "removed_rows"]
KPI_COLUMNS = [
    "invoices",
    "customers",
    "revenue",
    "average_ticket",
    "min_lines",
    "max_lines",
    "avg_lines",
    "return_pct",
]


def _basket_size_aggregates(size: Column) -> list[Column]:
    return [
        F.min(size).alias("min_lines"),
        F.max(size).alias("max_lines"),
        rounded_ratio(F.sum(size), F.count(size)).alias("avg_lines"),
    ]


def invoice_count(sales: DataFrame) -> DataFrame:
    """Count distinct invoice numbers, treating null as one value."""
    return sales.select("invoice_no").distinct().agg(F.count("*").alias("invoices"))


def customer_count(sales: DataFrame) -> DataFrame:
    """Count distinct customers."""
    return sales.agg(F.count_distinct("customer_id").alias("customers"))


def total_revenue(sales: DataFrame) -> DataFrame:
    """Compute gross revenue; returns are not subtracted."""
    return sales.agg(line_revenue())


def average_ticket(sales: DataFrame) -> DataFrame:
    """Compute mean revenue per invoice."""
    mean = rounded_ratio(F.sum("revenue"), F.count("*"))
    return rollups.invoice_totals(sales).agg(mean.alias("average_ticket"))


def basket_stats(sales: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and mean number of product lines per invoice."""
    return rollups.invoice_line_counts(sales).agg(
        *_basket_size_aggregates(F.col("product_lines"))
    )


def compute_headline_metrics(
    preaggregated: DataFrame, prefix: str = RETURN_PREFIX
) -> DataFrame:
    """Compute the audit counts and all KPIs from the output of ``rollups.preaggregate_invoices``.

    Grouping sets aggregate by invoice and by customer in a single shuffle; each metric then uses
    only the rows of the relevant grouping set.
    """
    keys = ["invoice_no", "customer_id"]
    grouped = preaggregated.groupingSets([[key] for key in keys], *keys).agg(
        (F.grouping("invoice_no") == 0).alias("is_invoice"),
        *(
            F.sum(name).alias(name)
            for name in ("raw_rows", "clean_rows", "product_lines")
        ),
        rollup_revenue(),
    )
    is_invoice = F.col("is_invoice")
    has_sale = F.col("clean_rows") > 0

    def sum_invoices(name: str) -> Column:
        return F.sum(F.when(is_invoice, F.col(name)))

    n_raw = F.zeroifnull(sum_invoices("raw_rows"))
    n_clean = F.zeroifnull(sum_invoices("clean_rows"))
    n_invoices = F.count_if(is_invoice & has_sale)
    return grouped.agg(
        n_raw.alias("raw_rows"),
        n_clean.alias("clean_rows"),
        (n_raw - n_clean).alias("removed_rows"),
        n_invoices.alias("invoices"),
        F.count_if(~is_invoice & has_sale).alias("customers"),
        sum_invoices("revenue").alias("revenue"),
        rounded_ratio(sum_invoices("revenue"), n_invoices).alias("average_ticket"),
        *_basket_size_aggregates(F.when(is_invoice & has_sale, F.col("product_lines"))),
        *return_aggregates(prefix, counted=is_invoice),
    )


def kpi_summary(raw: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Compute the end-of-run KPI summary in a single scan of the invoice lines."""
    return compute_headline_metrics(rollups.preaggregate_invoices(raw), prefix).select(
        *KPI_COLUMNS
    )
