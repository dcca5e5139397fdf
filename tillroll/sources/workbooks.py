"""Read XLSX workbooks, standalone or in ZIP archives, into one DataFrame with cells as strings."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from xml.etree.ElementTree import ParseError

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from tillroll.schema import FILE_COLUMNS, TEXT_COLUMNS, TEXT_SCHEMA
from tillroll.session import fixed_partitions
from tillroll.sources import xlsx
from tillroll.sources.archives import ZIP_ERRORS, archive_scan
from tillroll.sources.files import MISSING_COLUMN, OK, decode_files
from tillroll.workspace import materialise

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

BAD_WORKBOOK = "bad_workbook"

# Strings that spreadsheets and data tools write for a missing value.
MISSING_VALUE_TEXTS = [
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Maximum number of rows per sheet in the XLSX format.
SHEET_ROW_LIMIT = 1_048_576
# Larger workbooks are split across tasks. Each unzips the file, which is cheap, and parses one part.
BYTES_PER_PART = 2**20
MAX_PARTS = 8

# Indexed by a part's ``fault`` code; a workbook takes the most severe status among its parts.
_STATUSES = [OK, MISSING_COLUMN, BAD_WORKBOOK]
# Each part ends with a summary record (``row_no`` 1) holding its ``fault`` code, last non-empty row
# and last emitted row. For a large workbook, it holds the ``deferred`` file content instead.
_DECODED_ROW_SCHEMA = StructType(
    [
        StructField("row_no", IntegerType()),
        *TEXT_SCHEMA,
        *(
            StructField(name, IntegerType())
            for name in ("fault", "last_filled", "last_given")
        ),
        StructField("deferred", BinaryType()),
    ]
)


def _decode_workbooks(workbooks_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Decode small workbooks without a shuffle; repartition large ones to decode in parallel."""
    null_values = [None] * len(headers)
    max_unsplit_bytes = BYTES_PER_PART

    def decode_part(content: bytes, part_index: int, num_parts: int) -> Iterator[tuple]:
        column_numbers = None
        last_non_empty_row = 1
        last_emitted_row = 1
        try:
            for row_no, cells in xlsx.first_sheet_rows(content, part_index, num_parts):
                if not 1 <= row_no <= SHEET_ROW_LIMIT:
                    raise ValueError(f"A sheet has no row {row_no}")
                if row_no == 1 and set(cells.values()) >= set(headers):
                    column_by_header = {
                        name: column for column, name in reversed(cells.items())
                    }
                    column_numbers = [column_by_header[name] for name in headers]
                elif column_numbers and row_no > 1:
                    yield row_no, *map(
                        cells.get, column_numbers
                    ), None, None, None, None
                    last_emitted_row = max(last_emitted_row, row_no)
                    last_non_empty_row = (
                        last_emitted_row if cells else last_non_empty_row
                    )
            status = OK if column_numbers else MISSING_COLUMN
        except (*ZIP_ERRORS, LookupError, ParseError):
            status = BAD_WORKBOOK
        yield 1, *null_values, _STATUSES.index(
            status
        ), last_non_empty_row, last_emitted_row, None

    def decode_if_small(content: bytes | None) -> Iterable[tuple]:
        if content and len(content) > max_unsplit_bytes:
            return [(1, *null_values, 0, 1, 1, content)]
        return decode_part(content or b"", 0, 1)

    first_pass_df = materialise(
        decode_files(workbooks_df, decode_if_small, _DECODED_ROW_SCHEMA)
    )
    large_df = first_pass_df.filter(F.col("deferred").isNotNull()).withColumnRenamed(
        "deferred", "content"
    )
    if large_df.isEmpty():
        return first_pass_df
    target_parts = F.ceil(F.octet_length("content") / BYTES_PER_PART)
    parts_df = (
        large_df.select(
            *workbooks_df.columns,
            F.least(target_parts, F.lit(MAX_PARTS)).alias("parts"),
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .repartition(fixed_partitions(workbooks_df.sparkSession))
    )
    second_pass_df = decode_files(
        parts_df, decode_part, _DECODED_ROW_SCHEMA, ["content", "part", "parts"]
    )
    return first_pass_df.unionByName(materialise(second_pass_df))


def workbook_scan(
    workbooks_df: DataFrame, columns: Mapping[str, str] = FILE_COLUMNS
) -> DataFrame:
    """Scan each workbook's first sheet, matching the eight ``columns`` to the headers in row 1.

    Rows are read through the last non-empty one, including blank rows. Cells are read as strings so
    that a code such as 12345 never becomes 12345.0; dates use ``yyyy-MM-dd HH:mm:ss``. A workbook
    with any corruption or a missing column yields its status and no data rows. This call decodes
    the workbooks once, eagerly, and their rows stay in the files written by the decoding tasks.
    """
    metadata_cols = [name for name in workbooks_df.columns if name != "content"]
    header_by_column = {name: header for header, name in columns.items()}
    decoded_df = _decode_workbooks(
        workbooks_df, [header_by_column[name] for name in TEXT_COLUMNS]
    )
    max_fault = F.max("fault")
    row_no = F.col("row_no")
    status_df = (
        decoded_df.filter(row_no == 1)
        .groupBy(*metadata_cols, "row_no")
        .agg(
            F.lit(_STATUSES)[max_fault].alias("status"),
            F.when(max_fault == 0, F.max("last_filled"))
            .otherwise(1)
            .alias("last_valid"),
            F.max("last_given").alias("last_given"),
        )
    )
    # Few workbooks need rows dropped: those corrupt partway through or with trailing blank rows.
    files_to_trim_df = status_df.filter(F.col("last_given") > F.col("last_valid"))
    cutoffs_df = materialise(
        files_to_trim_df.select(F.col("file_id").alias("cut_file"), "last_valid")
    )
    is_past_cutoff = [
        F.col("file_id") == F.col("cut_file"),
        row_no > F.col("last_valid"),
    ]
    text_cols = [
        F.when(~F.col(c).isin(MISSING_VALUE_TEXTS), F.col(c)).alias(c)
        for c in TEXT_COLUMNS
    ]
    return (
        decoded_df.filter(row_no > 1)
        .join(cutoffs_df, is_past_cutoff, "left_anti")
        .select(*metadata_cols, F.lit(OK).alias("status"), "row_no", *text_cols)
        .unionByName(
            status_df.drop("last_valid", "last_given"), allowMissingColumns=True
        )
    )


def zipped_workbook_scan(archives_df: DataFrame) -> DataFrame:
    """Scan the first workbook of each archive; ``status`` is the first error found, or ``ok``."""
    workbooks_df = archive_scan(archives_df).withColumnRenamed(
        "status", "archive_status"
    )
    archive_status = F.col("archive_status")
    status = F.when(archive_status == OK, F.col("status")).otherwise(archive_status)
    return (
        workbook_scan(workbooks_df).withColumn("status", status).drop("archive_status")
    )
