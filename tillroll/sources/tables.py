"""Readers for a data directory's Parquet tables. Explicit schemas avoid a schema inference job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.schema import CORRECTION_SCHEMA, FEED_SCHEMA, LINE_SCHEMA, TEXT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines, typed but not cleaned."""
    return _read_table(spark, data_dir, "invoice_lines", LINE_SCHEMA)


def line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order system's invoice line feed, including redelivered duplicates."""
    return _read_table(spark, data_dir, "line_feed", FEED_SCHEMA)


def line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections that replace or void feed lines, including redelivered duplicates."""
    return _read_table(spark, data_dir, "line_corrections", CORRECTION_SCHEMA)


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sheet rows as unparsed strings, each with a ``row_id``."""
    schema = StructType([StructField("row_id", LongType()), *TEXT_SCHEMA])
    return _read_table(spark, data_dir, "sheet_rows", schema)


def _read_files(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a table with one whole file per row, using the columns described in ``sources.files``.

    Decoding a file costs far more than shuffling it, so a table that is too small to split across
    all cores is repartitioned to one partition per core.
    """
    files = _read_table(spark, data_dir, name, schema).toDF(
        "file_id", "file_name", "content"
    )
    cores = spark.sparkContext.defaultParallelism
    return (
        files.repartition(cores, "file_id")
        if files.rdd.getNumPartitions() <= cores
        else files
    )


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV exports, one file per row."""
    return _read_files(
        spark,
        data_dir,
        "csv_files",
        "file_id bigint, file_name string, file_text string",
    )


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source XLSX workbooks, one file per row."""
    return _read_files(
        spark,
        data_dir,
        "workbook_files",
        "workbook_id bigint, file_name string, file_bytes binary",
    )


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source ZIP archives, one file per row."""
    return _read_files(
        spark,
        data_dir,
        "archive_files",
        "archive_id bigint, file_name string, file_bytes binary",
    )
