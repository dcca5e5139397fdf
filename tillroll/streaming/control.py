"""Shared streaming helpers for deduplication and starting checkpointed queries."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.session import SHUFFLE_PARTITIONS, fixed_partitions

# A backlog is processed in micro-batches of this size.
BYTES_PER_BATCH = 8 * 2**30

# Line items can arrive arbitrarily late, so state is never evicted. RocksDB keeps it off-heap, and
# changelog checkpointing keeps each checkpoint proportional to the size of its micro-batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# State settings are applied through the shared session config, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


def deduplicate_stream(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys`` across all micro-batches; rows with equal keys must be identical.

    Spark shuffles all duplicates of a key to the task that holds its state, without the partial
    aggregation it uses in batch jobs, so each Arrow batch is deduplicated before the shuffle.
    This pays off when most rows are duplicates; otherwise, plain ``dropDuplicates`` is faster.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state settings; a query copies them when it starts."""
    defaults = {**STATE_SETTINGS, SHUFFLE_PARTITIONS: str(fixed_partitions(spark))}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def checkpoint_dir(out_dir: str) -> str:
    """Return the checkpoint location of the query that writes to ``out_dir``."""
    return f"{out_dir}/checkpoint"


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    out_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume the query checkpointed in ``out_dir/checkpoint``.

    With a ``trigger_interval`` such as ``"1 minute"``, it runs until stopped. With None, it
    processes all available data and then terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _QUERY_START_LOCK, _apply_state_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=checkpoint_dir(out_dir)
        )
