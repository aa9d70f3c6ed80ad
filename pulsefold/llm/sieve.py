"""Bloom filter pre-filtering, to avoid shuffling large rows that have no match in a join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 1 << 20


def sift(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `rows` to those whose join `keys` may be in `wanted`, without shuffling `rows`.

    The keys are broadcast as a Bloom filter of at most 2^20 64-bit words. There are no false
    negatives. The false positive rate is about 2% at five million keys and rises beyond that, so
    an exact join must follow.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = F.pmod(key_hash, F.lit(_WORDS))
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "semi")
