"""Ranks and running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import materialise


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add each row's ``position`` in its group, and the ``running`` and ``total`` sum of ``value``.

    A plain window sorts each group in one task. This instead range-partitions the rows into evenly
    sized buckets, sums each bucket independently, and adds the totals of the group's preceding
    buckets as an offset. ``order_by`` must uniquely order the rows within a group.
    """
    return _bucketed_running_totals(df, keys, order_by, value).drop("group", "slice")


def with_running_peak(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Extend ``with_running_total`` with ``peak``: the highest prior running total, at least 0."""
    totals = materialise(_bucketed_running_totals(df, keys, order_by, value))

    def preceding_max(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("running").over(window.rowsBetween(Window.unboundedPreceding, -1))

    buckets = totals.groupBy("group", "slice").agg(F.max("running").alias("running"))
    peaks = buckets.select(
        "group", "slice", preceding_max("slice", "group").alias("peak")
    )
    peak = F.greatest("peak", preceding_max("position", "group", "slice"), F.lit(0))
    return (
        totals.join(peaks, ["group", "slice"])
        .withColumn("peak", peak)
        .drop("group", "slice")
    )


def _bucketed_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    # Range boundaries are sampled, so materialise the buckets to keep them stable across reads.
    ranged = df.repartitionByRange(*keys, *order_by)
    group_key = F.struct(*keys) if keys else F.lit(0)
    bucketed = materialise(
        ranged.withColumns({"group": group_key, "slice": F.spark_partition_id()})
    )
    bucket_window = (
        Window.partitionBy("group", "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_totals = bucketed.withColumns(
        {
            "position": F.count("*").over(bucket_window),
            "running": F.sum(value).over(bucket_window),
        }
    )

    bucket_totals = bucketed.groupBy("group", "slice").agg(
        F.count("*").alias("n"), F.sum(value).alias("sum")
    )
    group_window = Window.partitionBy("group")
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucket_totals.select(
        "group",
        "slice",
        F.sum("n").over(preceding_window).alias("rows_before"),
        F.sum("sum").over(preceding_window).alias("sum_before"),
        F.sum("sum").over(group_window).alias("total"),
    )
    return partial_totals.join(offsets, ["group", "slice"]).select(
        *bucketed.columns,
        (F.col("position") + F.zeroifnull("rows_before")).alias("position"),
        (F.col("running") + F.zeroifnull("sum_before")).alias("running"),
        "total",
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as ``position``, splitting large groups across tasks."""
    return with_running_total(df, keys, order_by, F.lit(1)).drop("running", "total")


def top_ranked(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep rows whose rank in their group, added as ``rank_col``, is at most ``n``, including ties.

    Filtering directly on the rank lets Spark prune each input partition to its own top ``n``
    before the shuffle, so each group's task receives only those rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.rank().over(window)).filter(F.col(rank_col) <= n)
