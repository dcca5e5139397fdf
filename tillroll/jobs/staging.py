"""Incrementally stage zipped workbooks into one CSV dataset, ingesting each archive once.

A staging folder contains ``rows`` (the CSV), optionally ``lines`` (the same rows as typed Parquet),
``ledger`` (one row per processed archive) and ``unusable`` (names of archives that yielded no
data). Each run that finds new archives appends one batch to each of the first three. Rows are
committed only once their ledger batch is complete, so the next run rebuilds any partial output
from an interrupted run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tillroll.filesystem import exists
from tillroll.operators.cleaning import select_lines
from tillroll.schema import FILE_COLUMNS, LINE_SCHEMA, TEXT_COLUMNS
from tillroll.sinks.batches import BatchTable, batch_path
from tillroll.sinks.csv import read_written_csv, report_unusable_files, write_csv
from tillroll.sources.files import (
    OK,
    data_rows,
    file_statuses,
    list_folder,
    read_folder,
)
from tillroll.sources.workbooks import zipped_workbook_scan
from tillroll.workspace import materialise

STAGED = "staged"

_LEDGER_SCHEMA = (
    "file_name string, status string, member_name string, staged_rows bigint"
)
# The first two columns record lineage: the source archive and worksheet row number.
_CSV_SCHEMA = StructType(
    [
        StructField("Archive", StringType()),
        StructField("Row", IntegerType()),
        *(StructField(header, StringType()) for header in FILE_COLUMNS),
    ]
)


def stage_archives(
    spark: SparkSession, archives_dir: str, staging_dir: str, typed: bool = False
) -> DataFrame:
    """Stage archives not yet recorded in the ledger and return the full ledger.

    Archives are identified by their path in ``archives_dir``, so a corrected one needs a new name.
    Once a run sets ``typed``, it and all later runs also maintain the typed Parquet table used by
    ``read_staged_lines``.
    """
    ledger_table = _ledger_table(spark, staging_dir)
    lines_table = _lines_table(spark, staging_dir)
    typed = typed or exists(spark, lines_table.folder)
    if typed:
        for batch_id in range(lines_table.next_batch(), ledger_table.next_batch()):
            _stage_typed_lines(spark, staging_dir, batch_id)
    pending_df = _find_pending_archives(spark, archives_dir, ledger_table.read())
    if pending_df is not None:
        _stage_batch(pending_df, staging_dir, ledger_table, typed)
    ledger_df = ledger_table.read()
    report_unusable_files(ledger_df, f"{staging_dir}/unusable", usable=STAGED)
    return ledger_df


def read_staged_rows(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read all staged text rows with their source ``file_name`` and ``row_no``."""
    return _read_rows(spark, staging_dir, _ledger_table(spark, staging_dir).finished())


def read_staged_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read all staged rows as typed lines with their source ``file_name``."""
    return _lines_table(spark, staging_dir).read_batches(
        _ledger_table(spark, staging_dir).finished()
    )


def _lines_table(spark: SparkSession, staging_dir: str) -> BatchTable:
    return BatchTable(
        spark, f"{staging_dir}/lines", f"file_name string, {LINE_SCHEMA.toDDL()}"
    )


def _ledger_table(spark: SparkSession, staging_dir: str) -> BatchTable:
    return BatchTable(spark, f"{staging_dir}/ledger", _LEDGER_SCHEMA)


def _rows_path(staging_dir: str, batch_id: int) -> str:
    return batch_path(f"{staging_dir}/rows", batch_id)


def _read_rows(
    spark: SparkSession, staging_dir: str, batch_ids: list[int]
) -> DataFrame:
    paths = [_rows_path(staging_dir, batch_id) for batch_id in batch_ids]
    return read_written_csv(spark, paths, _CSV_SCHEMA).toDF(
        "file_name", "row_no", *TEXT_COLUMNS
    )


def _stage_typed_lines(
    spark: SparkSession, staging_dir: str, batch_id: int
) -> DataFrame:
    lines_table = _lines_table(spark, staging_dir)
    lines_table.write(
        select_lines(_read_rows(spark, staging_dir, [batch_id]), keep=["file_name"]),
        batch_id,
    )
    return lines_table.read_batches([batch_id])


def _find_pending_archives(
    spark: SparkSession, archives_dir: str, ledger_df: DataFrame
) -> DataFrame | None:
    """Return the archives missing from ``ledger_df``, or None if there are none.

    Files older than the oldest pending archive are never opened.
    """
    pending_df = materialise(
        list_folder(spark, archives_dir).join(ledger_df, "file_name", "left_anti")
    )
    min_mtime_expr = F.zeroifnull(F.unix_micros(F.min("modified_at")))
    pending_count, min_mtime = pending_df.agg(F.count("*"), min_mtime_expr).first()
    if not pending_count:
        return None
    is_recent = F.col("modified_at") >= F.timestamp_micros(F.lit(min_mtime))
    non_empty_df = (
        read_folder(spark, archives_dir)
        .filter(is_recent)
        .join(ledger_df, "file_name", "left_anti")
    )
    return non_empty_df.unionByName(pending_df.filter(F.col("size") == 0)).drop(
        "size", "modified_at"
    )


def _stage_batch(
    archives_df: DataFrame, staging_dir: str, ledger_table: BatchTable, typed: bool
) -> None:
    spark = archives_df.sparkSession
    batch_id = ledger_table.next_batch()
    scan_df = zipped_workbook_scan(archives_df)
    rows_df = data_rows(scan_df).toDF(*_CSV_SCHEMA.fieldNames())
    write_csv(rows_df, _rows_path(staging_dir, batch_id))
    # Count the rows read back from storage, rather than the input rows, to verify the write.
    if typed:
        written_df = _stage_typed_lines(spark, staging_dir, batch_id)
    else:
        written_df = _read_rows(spark, staging_dir, [batch_id])
    counts_df = written_df.groupBy("file_name").agg(F.count("*").alias("staged_rows"))
    entries_df = (
        file_statuses(scan_df)
        .replace(OK, STAGED, "status")
        .join(counts_df, "file_name", "left")
    )
    ledger_table.write(entries_df.fillna({"staged_rows": 0}), batch_id)
