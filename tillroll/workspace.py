"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is held only on an executor, so a job survives the loss of any of them.
"""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that lasts until the process exits."""
    return tempfile.TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{_local_temp_dir().name}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back, truncating its lineage for reuse.

    Unlike with ``checkpoint()``, later scans benefit from column pruning and vectorised reads,
    and the planner gets accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
