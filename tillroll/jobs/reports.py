"""Publish the thirteen standard reports from typed lines or directly from zipped workbooks."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import rollup_revenue
from tillroll.jobs.staging import read_staged_lines, stage_archives
from tillroll.operators import rankings, rollups
from tillroll.operators.cleaning import clean_sales, with_invoice_month
from tillroll.operators.metrics import (
    AUDIT_COLUMNS,
    KPI_COLUMNS,
    compute_headline_metrics,
)
from tillroll.operators.returns import to_sales_lines, sales_net_of_returns
from tillroll.schema import HOME_COUNTRY, RETURN_PREFIX
from tillroll.sinks.csv import csv_report_sink, read_written_csv
from tillroll.workspace import materialise

# Output layout: maps each report's folder name to its header columns.
REPORT_COLUMNS = {
    "invoice_count": ["invoices"],
    "customer_count": ["customers"],
    "total_revenue": ["revenue"],
    "top_products": ["stock_code", "description", "units"],
    "top_customers": ["customer_id", "revenue", "invoices"],
    "top_export_countries": ["country", "revenue", "customers", "invoices"],
    "average_ticket": ["average_ticket"],
    "basket_stats": ["min_lines", "max_lines", "avg_lines"],
    "best_months": ["invoice_month", "revenue", "invoices"],
    "return_rate": ["raw_invoices", "returned_invoices", "return_pct"],
    "top_lines": ["invoice_no", "description", "quantity", "unit_price", "line_total"],
    "invoices_with_profile": [
        "customer_id",
        "invoice_no",
        "country",
        "invoice_total",
        "customer_revenue",
        "customer_invoices",
    ],
    "top_customers_by_country": [
        "customer_id",
        "country",
        "revenue",
        "country_rank",
        "country_position",
    ],
}
# These reports grow with the number of invoices, so they are written as multiple part files.
MULTI_PART_REPORTS = {"invoices_with_profile"}


class ReportSet(NamedTuple):
    """Report DataFrames keyed by name, plus a single-row run summary."""

    reports: dict[str, DataFrame]
    summary: DataFrame


def build_reports(
    raw_df: DataFrame,
    home_country: str = HOME_COUNTRY,
    return_prefix: str = RETURN_PREFIX,
) -> ReportSet:
    """Build all reports. Eleven share one invoice pre-aggregation; two rescan a few columns."""
    rollup_df = materialise(
        rollups.preaggregate_invoices(
            with_invoice_month(raw_df), also_by=["country", "invoice_month"]
        )
    )
    metrics_df = materialise(compute_headline_metrics(rollup_df, return_prefix))
    invoices_df = rollup_df.filter(F.col("clean_rows") > 0)
    revenue_agg = rollup_revenue
    sales_df = clean_sales(raw_df)
    reports = {
        "invoice_count": metrics_df.select("invoices"),
        "customer_count": metrics_df.select("customers"),
        "total_revenue": metrics_df.select("revenue"),
        "top_products": rankings.top_products(sales_df),
        "top_customers": rankings.top_customers(invoices_df, revenue=revenue_agg),
        "top_export_countries": rankings.top_export_countries(
            invoices_df, home_country, revenue=revenue_agg
        ),
        "average_ticket": metrics_df.select("average_ticket"),
        "basket_stats": metrics_df.select("min_lines", "max_lines", "avg_lines"),
        "best_months": rankings.best_months(invoices_df, revenue_agg),
        "return_rate": metrics_df.select(
            "raw_invoices", "returned_invoices", "return_pct"
        ),
        "top_lines": rankings.top_lines(sales_df),
        "invoices_with_profile": rollups.invoices_with_profile(
            invoices_df, revenue_agg
        ),
        "top_customers_by_country": rankings.top_customers_by_country(
            invoices_df, revenue=revenue_agg
        ),
    }
    return ReportSet(reports, metrics_df.select(*AUDIT_COLUMNS, *KPI_COLUMNS))


def write_reports(
    spark: SparkSession, reports: dict[str, DataFrame], out_dir: str
) -> None:
    """Overwrite one CSV folder per report. Monetary values are written with two decimal places."""

    @inheritable_thread_target(spark)
    def write_report(name: str) -> None:
        csv_report_sink(
            reports[name], f"{out_dir}/{name}", name not in MULTI_PART_REPORTS
        )

    # Most reports end in a single task, so write them concurrently to improve cluster utilisation.
    with ThreadPoolExecutor(len(reports)) as pool:
        list(pool.map(write_report, reports))


def publish_reports(
    raw_df: DataFrame,
    out_dir: str,
    home_country: str = HOME_COUNTRY,
    return_prefix: str = RETURN_PREFIX,
) -> DataFrame:
    """Write all reports and return a manifest with the row count of each written report."""
    spark = raw_df.sparkSession
    reports = build_reports(raw_df, home_country, return_prefix).reports
    write_reports(spark, reports, out_dir)
    manifest_entries = [
        read_written_csv(spark, f"{out_dir}/{name}", report_df.schema).select(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )
        for name, report_df in reports.items()
    ]
    return reduce(DataFrame.unionByName, manifest_entries)


def publish_net_top_lists(raw_df: DataFrame, out_dir: str) -> DataFrame:
    """Write the top products, customers and lines net of returns, and return the net sales."""
    net_sales_df = materialise(sales_net_of_returns(raw_df))
    net_lines_df = to_sales_lines(net_sales_df)
    top_lists = {
        "top_products": rankings.top_products(net_lines_df),
        "top_customers": rankings.top_customers(net_lines_df),
        "top_lines": rankings.top_lines(net_lines_df),
    }
    write_reports(raw_df.sparkSession, top_lists, out_dir)
    return net_sales_df


def archives_to_reports(
    spark: SparkSession,
    archives_dir: str,
    out_dir: str,
    home_country: str = HOME_COUNTRY,
    return_prefix: str = RETURN_PREFIX,
) -> DataFrame:
    """Run the full pipeline: stage new archives, parse and clean all rows, and publish reports.

    Writes staged data to ``out_dir/staging`` and reports to ``out_dir/reports``, and returns the
    run summary. The job is idempotent: repeated or resumed runs reuse completed staging batches.
    """
    staging_dir = f"{out_dir}/staging"
    stage_archives(spark, archives_dir, staging_dir, typed=True)
    reports, summary_df = build_reports(
        read_staged_lines(spark, staging_dir), home_country, return_prefix
    )
    write_reports(spark, reports, f"{out_dir}/reports")
    return summary_df
