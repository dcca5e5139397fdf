"""Queries that read source files, stage rows and write reports.

These queries write to a new scratch path in the shared directory. Call the jobs and sinks
directly to choose the output paths.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import loading, reports
from tillroll.plans import metrics, rankings, returns, rollups
from tillroll.schema import TEXT_COLUMNS
from tillroll.sinks import csv as csv_sinks
from tillroll.sources import csv as csv_sources
from tillroll.sources import tables
from tillroll.workspace import scratch_path


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, size and SHA-256 digest of each archive's workbook, or an error status."""
    archives = tables.archive_files(spark, data_dir)
    return loading.unpack_archives(archives, scratch_path(spark, "unusable")).select(
        F.col("file_id").alias("archive_id"),
        "status",
        "member_name",
        F.octet_length("content").cast("long").alias("member_size"),
        F.sha2("content", 256).alias("member_sha256"),
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of each workbook's first sheet as strings."""
    workbooks = tables.workbook_files(spark, data_dir)
    rows = loading.load_workbooks(workbooks, scratch_path(spark, "unusable"))
    return rows.withColumnRenamed("file_id", "workbook_id")


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV export."""
    return csv_sources.csv_column_types(tables.csv_files(spark, data_dir))


def stage_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sheet rows as CSV and read them back."""
    return csv_sinks.stage_once(
        tables.sheet_rows(spark, data_dir), scratch_path(spark, "staging")
    )


STAGE_ONCE_SQL = f"""
SELECT row_id, {", ".join(f"nullif({name}, '') AS {name}" for name in TEXT_COLUMNS)}
FROM sheet_rows"""


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the thirteen reports and return the row count of each."""
    raw_lines = tables.invoice_lines(spark, data_dir)
    return reports.publish_reports(raw_lines, scratch_path(spark, "reports"))


REPORTS_SQL = {
    "invoice_count": metrics.INVOICE_COUNT_SQL,
    "customer_count": metrics.CUSTOMER_COUNT_SQL,
    "total_revenue": metrics.TOTAL_REVENUE_SQL,
    "top_products": rankings.TOP_PRODUCTS_SQL,
    "top_customers": rankings.TOP_CUSTOMERS_SQL,
    "top_export_countries": rankings.TOP_EXPORT_COUNTRIES_SQL,
    "average_ticket": metrics.AVERAGE_TICKET_SQL,
    "basket_stats": metrics.BASKET_STATS_SQL,
    "best_months": rankings.BEST_MONTHS_SQL,
    "return_rate": returns.RETURN_RATE_SQL,
    "top_lines": rankings.TOP_LINES_SQL,
    "invoices_with_profile": rollups.INVOICES_WITH_PROFILE_SQL,
    "top_customers_by_country": rankings.TOP_CUSTOMERS_BY_COUNTRY_SQL,
}

PUBLISH_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in REPORTS_SQL.items()
)
