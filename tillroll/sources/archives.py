"""Extract one member from each ZIP archive in a DataFrame."""

import io
import lzma
import zipfile
import zlib

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tillroll.sources.files import OK, decode_files

BAD_ARCHIVE = "bad_archive"
NO_WORKBOOK = "no_workbook"

# Exceptions that zipfile raises for corrupt, encrypted or unsupported input.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_MEMBER_SCHEMA = StructType(
    [
        StructField("status", StringType()),
        StructField("member_name", StringType()),
        StructField("content", BinaryType()),
    ]
)


def archive_scan(archives: DataFrame, suffix: str = ".xlsx") -> DataFrame:
    """Replace each archive's ``content`` with that of its first member ending in ``suffix``.

    Members are searched in archive order across all directories, and matching is case-sensitive.
    Returns one row per archive; ``member_name`` and ``content`` are null unless ``status`` is
    ``ok``.
    """

    def extract_first_member(content: bytes) -> list[tuple]:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in archive.infolist():
                    if member.filename.endswith(suffix):
                        return [(OK, member.filename, archive.read(member))]
        except ZIP_ERRORS:
            return [(BAD_ARCHIVE, None, None)]
        return [(NO_WORKBOOK, None, None)]

    return decode_files(archives, extract_first_member, _MEMBER_SCHEMA)
