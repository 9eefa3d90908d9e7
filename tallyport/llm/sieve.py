"""Prefilter the large side of a join before the shuffle, using only built-in functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# The broadcast has at most 2**21 rows of two longs, regardless of the number of keys.
SLOT_BITS = 21

_BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, slot_bits: int = SLOT_BITS
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in ``keys_df``, plus a few false positives.

    Uses a blocked Bloom filter (Putze et al., 2007): a key's hash selects a 64-bit slot and sets
    four of its bits. ``df`` is not shuffled. The false positive rate is about 1% at ten million
    keys. More keys only let more rows through to the exact join, which must still follow.
    """
    key_hash = col("sieve hash")
    slot = shiftrightunsigned(key_hash, 64 - slot_bits)
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (_slot_bit_mask(key_hash, i) for i in range(_BITS_PER_KEY)),
    )
    probe_df, build_df = (
        side.withColumn("sieve hash", xxhash64(key)) for side in (df, keys_df)
    )
    slots = build_df.groupBy(slot.alias("sieve slot")).agg(
        bit_or(mask).alias("sieve bits")
    )
    might_contain = (slot == col("sieve slot")) & (
        col("sieve bits").bitwiseAND(mask) == mask
    )
    return probe_df.join(broadcast(slots), might_contain).drop(
        "sieve hash", *slots.columns
    )


def _slot_bit_mask(key_hash: Column, i: int) -> Column:
    """Return a single-bit mask at the position given by the hash's i-th group of six bits."""
    bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
