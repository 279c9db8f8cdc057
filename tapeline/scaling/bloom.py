"""Bloom filtering of a large table by the keys of a smaller one, without shuffling the former."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most this many rows of two longs, so it can always be broadcast. The false
# positive rate is about 5% at ten million keys.
NUM_WORDS = 1 << 20


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus a few false positives.

    Uses a blocked Bloom filter in which each key sets three bits in one 64-bit word.
    """
    key_hash = F.xxhash64(key)

    def build_bit_mask(index: int) -> Column:
        bit_position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)

    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(NUM_WORDS))
    mask = build_bit_mask(0).bitwiseOR(build_bit_mask(1)).bitwiseOR(build_bit_mask(2))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
