"""Bloom filter to pre-filter rows against a much smaller lookup table without shuffling them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 500_000
_BITS_PER_KEY = 3


def with_may_match(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``may_match``: true for all rows whose ``keys`` are in ``lookup``, plus false positives.

    False positives increase once the lookup has millions of keys, so an exact join must follow.
    The keys must have the same types in both tables.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn("may_match", F.zeroifnull("_bits").bitwiseAND(mask) == mask)
        .drop("_word", "_bits")
    )
