"""Stream CSV exports from a directory, append cleaned sales, and write one audit row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import line_revenue
from tillroll.operators.cleaning import clean_sales, select_lines
from tillroll.schema import LINE_SCHEMA
from tillroll.sinks.batches import BatchTable
from tillroll.sources.csv import csv_line_scan, csv_scan, is_read_whole
from tillroll.sources.files import (
    OK,
    data_rows,
    file_statuses,
    list_batch,
    watch_folder,
)
from tillroll.streaming.control import BYTES_PER_BATCH, checkpoint_dir, start

LOADED = "loaded"


def _sales_table(spark: SparkSession, out_dir: str) -> BatchTable:
    schema = f"file_id string, {LINE_SCHEMA.toDDL()}, line_total decimal(18,2), invoice_month int"
    return BatchTable(spark, f"{out_dir}/sales", schema)


def _audit_table(spark: SparkSession, out_dir: str) -> BatchTable:
    schema = """file_id string, status string, raw_rows bigint, clean_rows bigint,
        revenue decimal(24,2)"""
    return BatchTable(spark, f"{out_dir}/audit", schema)


def start_csv_intake(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str,
    trigger_interval: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Start a query that ingests each export once, skipping already loaded files on restart.

    Exports must appear atomically: write each under a name that starts with ``_``, then rename it.
    """
    sales_table = _sales_table(spark, out_dir)
    audit_table = _audit_table(spark, out_dir)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        whole_file_scan_df = csv_scan(files_df).persist()
        try:
            all_files_df = list_batch(
                spark, exports_dir, checkpoint_dir(out_dir), batch_id
            )
            unread_df = all_files_df.join(
                file_statuses(whole_file_scan_df), "file_id", "left_anti"
            )
            scan_df = whole_file_scan_df
            if not unread_df.isEmpty():
                scan_df = scan_df.unionByName(csv_line_scan(unread_df, exports_dir))
            sales_table.write(
                clean_sales(select_lines(data_rows(scan_df), keep=["file_id"])),
                batch_id,
            )
            audit_table.write(
                _build_audit_rows(scan_df, sales_table.read_batches([batch_id])),
                batch_id,
            )
        finally:
            whole_file_scan_df.unpersist()

    stream_df = watch_folder(spark, exports_dir, bytes_per_batch).filter(
        is_read_whole()
    )
    return start(
        spark,
        stream_df.writeStream.foreachBatch(process_batch),
        out_dir,
        trigger_interval,
    )


def _build_audit_rows(scan_df: DataFrame, stored_sales_df: DataFrame) -> DataFrame:
    raw_counts_df = scan_df.groupBy("file_id", "status").agg(
        F.count_if(F.col("row_no") > 1).alias("raw_rows")
    )
    sales_totals_df = stored_sales_df.groupBy("file_id").agg(
        F.count("*").alias("clean_rows"), line_revenue()
    )
    return (
        raw_counts_df.join(sales_totals_df, "file_id", "left")
        .replace(OK, LOADED, "status")
        .fillna(0)
    )


def read_intake_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the sales ingested so far; ``file_id`` is each row's source file name."""
    return _sales_table(spark, out_dir).read()


def read_intake_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row per processed export with its status, raw and clean row counts and revenue."""
    return _audit_table(spark, out_dir).read()
