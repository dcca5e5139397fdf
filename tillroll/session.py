"""SparkSession setup with defaults tuned for these jobs. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Rely on adaptive query execution (AQE) to split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A file stream would otherwise start one task per file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` extend or override ``DEFAULT_SETTINGS``.

    All other configuration, including the master if none is given, comes from spark-submit.
    """
    builder = SparkSession.builder.appName("tillroll")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot choose one.

    An explicit ``spark.sql.shuffle.partitions`` takes precedence. Otherwise use the core count,
    with Spark's default as the minimum on a cluster, since the cluster may still scale up.
    """
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        return shuffle_partitions
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, shuffle_partitions)
