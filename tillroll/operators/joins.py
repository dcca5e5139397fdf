"""Join and repartitioning helpers for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import fixed_partitions

# Broadcast threshold. With a few numeric columns, this many rows take tens of megabytes.
BROADCAST_ROWS = 500_000
# A task can sort or group this many rows of a few hundred bytes without spilling.
ROWS_PER_TASK = 500_000


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``lookup`` onto ``rows`` by ``keys``, allowing skewed partitions to be split.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly
    from a shuffle. A lookup that was just aggregated by the join keys does not: a plain join would
    reuse its partitioning and send all of a hot key's rows to one task. The null-safe condition
    hashes differently, which forces the required shuffle on both sides. A lookup that turns out to
    be small at runtime is broadcast instead.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_with_size_hint(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], lookup_row_count: int
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small, and ``skew_safe_join`` otherwise.

    The lookup must be narrow and have no null join keys.
    """
    if lookup_row_count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys))
    return skew_safe_join(rows, lookup, keys)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the session's full number of partitions.

    Use this for compute-heavy stages with small inputs, which AQE would otherwise coalesce into
    too few tasks.
    """
    return rows.repartition(fixed_partitions(rows.sparkSession), *keys)


def partition_count_for_rows(spark: SparkSession, load: int) -> int:
    """Return the number of partitions needed for ``load`` rows, at least the session's count."""
    return max(fixed_partitions(spark), math.ceil(load / ROWS_PER_TASK))


def repartition_by_row_count(rows: DataFrame, load: int, *keys: str) -> DataFrame:
    """Repartition like ``spread``, scaling the partition count to ``load`` rows to cap task size.

    A later aggregation on these keys, or a superset, then runs only after the shuffle. When most
    keys are distinct, this avoids a map-side hash table as large as each scan task's input.
    """
    return rows.repartition(partition_count_for_rows(rows.sparkSession, load), *keys)
