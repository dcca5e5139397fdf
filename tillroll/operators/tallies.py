"""Sum weights per pair of items without shuffling a row for every pair."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import repartition_by_row_count

# Target number of partners a task flattens per chunk; the actual size can differ by up to one list.
PARTNERS_PER_PIECE = 100_000


def sum_pair_weights(adjacency: DataFrame, row_count: int) -> DataFrame:
    """Sum ``weight`` into a ``tally`` for each ``item`` and ``partner`` pair.

    Each ``adjacency`` row lists an item's ``partners``; all values are integers. Rows are grouped
    by item and ``salt``, and each group emits only the sums that reach its ``least`` threshold.
    Tasks process groups sequentially, so the many pairs below it are never all held in memory.
    ``row_count`` sizes the shuffle, as in ``repartition_by_row_count``.
    """
    adjacency = adjacency.select("item", "salt", "least", "weight", "partners")
    aggregate_partition = partial(
        _aggregate_sorted_batches, piece_size=PARTNERS_PER_PIECE
    )
    return (
        repartition_by_row_count(
            adjacency.filter(F.size("partners") > 0), row_count, "item", "salt"
        )
        .sortWithinPartitions("item", "salt")
        .mapInArrow(aggregate_partition, "item bigint, partner bigint, tally bigint")
        .groupBy("item", "partner")
        .agg(F.sum("tally").alias("tally"))
    )


def _aggregate_sorted_batches(
    batches: Iterator[pa.RecordBatch], piece_size: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate batches sorted by item and salt, carrying each chunk's last group into the next."""
    group_keys = np.empty((0, 3), np.int64)
    group_ids = partners = totals = np.empty(0, np.int64)

    def build_output_batch(is_complete: np.ndarray) -> pa.RecordBatch:
        items, _, thresholds = group_keys.T
        mask = is_complete & (totals >= thresholds[group_ids])
        columns = {
            "item": items[group_ids[mask]],
            "partner": partners[mask],
            "tally": totals[mask],
        }
        return pa.record_batch(columns)

    for chunk in _split_batches(batches, piece_size):
        is_pending = group_ids == len(group_keys) - 1
        keys = np.column_stack(
            [chunk[name].to_numpy() for name in ("item", "salt", "least")]
        )
        keys = np.concatenate([group_keys[-1:], keys])
        is_new_group = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
        group_keys, row_group_ids = (
            keys[is_new_group],
            np.cumsum(is_new_group)[-len(chunk) :] - 1,
        )
        lengths = chunk["partners"].value_lengths().to_numpy()
        group_ids, partners, totals = _sum_pairs(
            np.r_[np.zeros(is_pending.sum(), np.int64), row_group_ids.repeat(lengths)],
            np.r_[partners[is_pending], chunk["partners"].flatten().to_numpy()],
            np.r_[totals[is_pending], chunk["weight"].to_numpy().repeat(lengths)],
        )
        yield build_output_batch(group_ids < len(group_keys) - 1)
    yield build_output_batch(group_ids == len(group_keys) - 1)


def _split_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch["partners"].value_lengths().to_numpy()) // chunk_size
        )
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


def _sum_pairs(
    group_ids: np.ndarray, partners: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    encoded = pc.dictionary_encode(partners)
    pair_keys = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    order = np.argsort(pair_keys)
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    first_rows = order[starts]
    return (
        group_ids[first_rows],
        partners[first_rows],
        np.add.reduceat(weights[order], starts),
    )
