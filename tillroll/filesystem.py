"""Read-only helpers for Hadoop-compatible file systems."""

import re
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession

# Writer option that forces a _SUCCESS marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_SPARK_OUTPUT_NAMES = ("part-", "_SUCCESS", "_temporary", "__magic", "spark-staging-")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    children = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [child.getPath().getName() for child in children]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything other than Spark output.

    Overwriting empties the folder, so a mistyped path could otherwise delete unrelated files.
    """
    for name in list_child_names(spark, folder):
        if not name.lstrip(".").startswith(_SPARK_OUTPUT_NAMES):
            raise FileExistsError(f"Not replacing {folder}: {name} is not Spark output")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme, as reported by file scans."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(path: str) -> str:
    """Convert a path from ``qualify_path`` to an Arrow URI for use on executors."""
    return quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
