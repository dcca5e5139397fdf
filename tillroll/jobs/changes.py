"""Diff two published versions of the reports to show the effect of late or corrected lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.jobs.corrections import current_lines
from tillroll.jobs.reports import REPORT_COLUMNS, build_reports, write_reports
from tillroll.sinks.csv import read_written_csv
from tillroll.workspace import materialise

# Key columns that identify a report row. All other columns are metrics.
KEY_TYPES = {
    "customer_id": "string",
    "invoice_no": "string",
    "country": "string",
    "stock_code": "string",
    "description": "string",
    "invoice_month": "int",
    "occurrence": "int",
}


def diff_reports(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Return a row for each report metric (``figure``) whose old and new values differ.

    ``row_change`` marks the report row as ``added``, ``removed`` or ``changed``. Rows are joined
    on their report's key columns with null-safe equality. Top lines with the same invoice and
    description are matched by their ``occurrence`` in the list.
    """
    old_df, new_df = (
        _read_published_reports(spark, folder).withColumnRenamed("figures", version)
        for version, folder in (("old", old_dir), ("new", new_dir))
    )
    row_change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    metric_pairs = F.arrays_zip(
        *(F.coalesce(version, F.array()).alias(version) for version in ("old", "new"))
    )
    return (
        old_df.join(new_df, "row", "full")
        .select("row", row_change.alias("row_change"), F.inline(metric_pairs))
        .filter(~F.col("old.text").eqNullSafe(F.col("new.text")))
        .select(
            "row.*",
            F.coalesce("old.figure", "new.figure").alias("figure"),
            "row_change",
            F.col("old.text").cast("double").alias("old_value"),
            F.col("new.text").cast("double").alias("new_value"),
        )
    )


def publish_and_compare(messages_df: DataFrame, out_dir: str) -> DataFrame:
    """Publish the original and current reports and return their ``diff_reports`` result.

    ``out_dir/old`` covers feed lines that are undated or were posted on or before their invoice
    date. ``out_dir/new`` covers all current lines, including late-arriving and corrected ones.
    """
    spark = messages_df.sparkSession
    posted_date = F.col("posted_at").cast("date")
    is_on_time = F.isnull("invoice_ts") | (
        posted_date <= F.col("invoice_ts").cast("date")
    )
    snapshots = {
        "old": messages_df.filter(F.isnull("correction_id") & is_on_time),
        "new": messages_df,
    }
    reports = {
        f"{version}/{name}": report_df
        for version, snapshot_df in snapshots.items()
        for name, report_df in build_reports(
            materialise(current_lines(snapshot_df))
        ).reports.items()
    }
    write_reports(spark, reports, out_dir)
    return diff_reports(spark, f"{out_dir}/old", f"{out_dir}/new")


def _read_published_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reduce(
        DataFrame.union, (_read_report(spark, folder, name) for name in REPORT_COLUMNS)
    )


def _read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a report as a ``row`` join key and ``figures``, kept as strings to avoid rounding."""
    columns = REPORT_COLUMNS[name]
    schema = StructType([StructField(column, StringType()) for column in columns])
    report_df = read_written_csv(
        spark, f"{folder}/{name}", schema, keep_empty_text=True
    )
    if name == "top_lines":
        occurrence_window = Window.partitionBy("invoice_no", "description").orderBy(
            "place"
        )
        indexed_df = report_df.withColumn("place", F.monotonically_increasing_id())
        report_df = indexed_df.withColumn(
            "occurrence", F.row_number().over(occurrence_window)
        )
    key_cols = [
        F.expr(
            f"CAST({key if key in report_df.columns else 'NULL'} AS {sql_type}) AS {key}"
        )
        for key, sql_type in KEY_TYPES.items()
    ]
    metric_cols = [
        F.struct(
            F.lit(column).alias("figure"),
            F.nullif(F.col(column), F.lit("")).alias("text"),
        )
        for column in columns
        if column not in KEY_TYPES
    ]
    join_key = F.struct(F.lit(name).alias("report"), *key_cols)
    return report_df.select(
        join_key.alias("row"), F.array(*metric_cols).alias("figures")
    )
