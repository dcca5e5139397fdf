"""SimHash near-duplicate detection, using bit slicing to compare 64 fingerprints at a time."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.batches import apply_scalar_udf, sanitize_text, unused_name
from tillroll.llm.bitslice import BITS, label_components
from tillroll.operators.graph import connected_components
from tillroll.operators.joins import skew_safe_join
from tillroll.workspace import materialise

HASH_SEED = 42
# Buckets with more fingerprints than this are split again before comparison.
BUCKET_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, counting duplicates. Text shorter than ``shingle_words``
    forms a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints have a Hamming distance of at most
    ``max_distance``; no such pair is missed. ``component_id`` is the smallest ``doc_id`` in the
    connected component.

    Null and blank texts have fingerprint zero and are matched normally. There is one output row
    per input row, including duplicates. ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialise(
        docs.select("doc_id", _fingerprint_column(shingle_words))
    )
    representatives = _select_representatives(
        fingerprints, F.col("doc_id"), max_distance, bucket_size
    )
    return skew_safe_join(
        fingerprints, representatives, ["fingerprint"], "left"
    ).select(
        "doc_id", "fingerprint", F.coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties from duplicate rows or ids are
    broken by a row hash. Null and blank texts belong to the same group.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    key_col = unused_name("key")
    rank_col = unused_name("copy")
    fingerprints = materialise(
        docs.select(row_key.alias(key_col), _fingerprint_column(shingle_words))
    )
    representatives = _select_representatives(
        fingerprints, F.col(key_col), max_distance, bucket_size
    )
    duplicates = skew_safe_join(fingerprints, representatives, ["fingerprint"]).filter(
        F.col(key_col) != F.col("leader")
    )

    # Spark reduces each partition to one row per key before shuffling for this window.
    window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.to_json(F.struct(*_non_text_columns(docs))))
    )
    # Cast the join key to string on both sides so the join reuses the window's shuffle.
    keyed = docs.withColumn(key_col, row_key.cast("string"))
    deduplicated = keyed.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) == 1
    )
    duplicate_keys = duplicates.select(F.col(key_col).cast("string"))
    return deduplicated.join(duplicate_keys, key_col, "left_anti").drop(
        key_col, rank_col
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` connecting distinct ``fingerprint`` values in the same group.

    The connected components are the same as for the full set of near-duplicate pairs. Each bucket
    emits a spanning forest, so there are fewer edges than bucket entries.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")
    return (
        _assign_buckets(fingerprints, max_distance, bucket_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_spanning_forest_edges, radius=max_distance), "a bigint, b bigint"
        )
    )


def _non_text_columns(docs: DataFrame) -> list[Column]:
    """Return all columns except ``text``."""
    return [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]


def _fingerprint_column(shingle_words: int) -> Column:
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    return apply_scalar_udf(hash_text, sanitize_text().cast("binary"), "bigint").alias(
        "fingerprint"
    )


def _select_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, bucket_size: int
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to the group's minimum ``sort_key``."""
    distinct = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("lowest"), F.count("*").alias("rows")
        )
    )
    edges = materialise(find_near_duplicate_edges(distinct, max_distance, bucket_size))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    grouped = materialise(
        distinct.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = grouped.groupBy("component").agg(F.min("lowest").alias("leader"))
    return skew_safe_join(grouped, representatives, ["component"]).select(
        "fingerprint", "leader"
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so every near-duplicate pair shares a bucket.

    When the bits are split into ``radius + 1`` bands, a pair within ``radius`` matches exactly on
    at least one band, so each band value defines a bucket. Oversized buckets are split the same
    way on the bits that still vary within them. Each split leaves fewer varying bits, so the loop
    terminates after a few levels.
    """
    band_masks = _round_robin_bit_masks(radius + 1).alias("parts")
    pending = fingerprints.select(
        "fingerprint",
        F.lit(0).alias("bucket"),
        F.lit(-1).cast("bigint").alias("varying"),
    ).withColumn("parts", band_masks)
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    bucket = F.xxhash64(
        "bucket", "part", F.col("fingerprint").bitwiseAND(F.col("part"))
    )
    completed = []
    while True:
        entries = pending.withColumn("part", F.explode("parts")).select(
            bucket.alias("bucket"), "fingerprint"
        )
        oversized_buckets = materialise(
            entries.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter((F.col("size") > bucket_size) & (F.bit_count("varying") > radius))
            .select("bucket", band_masks)
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, completed, entries)
        entries = materialise(
            skew_safe_join(entries, oversized_buckets, ["bucket"], "left")
        )
        completed.append(entries.filter(F.col("parts").isNull()).drop("parts"))
        pending = entries.filter(F.col("parts").isNotNull())


def _round_robin_bit_masks(n_bands: int) -> Column:
    """Distribute the set bits of the ``varying`` column round-robin across ``n_bands`` masks."""
    set_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit(varying, bit) = 1)"
    band_bits = f"filter({set_bits}, (bit, turn) -> turn % {n_bands} = part)"
    mask = f"aggregate({band_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    return F.expr(f"transform(sequence(0, {n_bands - 1}), part -> {mask})")


def _spanning_forest_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for buckets, fingerprints in _rebatch_by_bucket(batches):
        bucket_ends = np.searchsorted(buckets, buckets, side="right")
        roots = fingerprints[
            label_components(fingerprints.view(np.uint64), bucket_ends, radius)
        ]
        is_non_root = roots != fingerprints
        yield pa.record_batch({"a": roots[is_non_root], "b": fingerprints[is_non_root]})


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input on bucket boundaries into 2-row arrays of buckets and fingerprints."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer
