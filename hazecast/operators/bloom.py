"""Bloom filter that drops non-matching rows before a join's shuffle, for any number of join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words. The false positive rate is about 2% with 12 million keys.
MAX_WORDS = 1 << 21
_BITS_PER_KEY = 4


def _word_and_bits(keys: Sequence[Column | str]) -> tuple[Column, Column]:
    """Return a key's word index, from the high half of its hash, and its bitmask in that word, from the low half."""
    key_hash = F.xxhash64(*keys)
    bit_positions = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return F.shiftrightunsigned(key_hash, 32) % MAX_WORDS, reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def bloom_filter_rows(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all `rows` whose `keys` occur in `keys_df`, plus some false positives, without shuffling `rows`.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a table of its non-zero words. The
    broadcast is therefore no larger than the key set and never exceeds `MAX_WORDS` rows; more keys only raise the false
    positive rate. Spark injects its own runtime Bloom filter only if the build side is small enough to broadcast anyway.
    """
    word_index, bitmask = _word_and_bits(
        [F.col(key).cast(rows.schema[key].dataType) for key in keys]
    )
    filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    word_index, bitmask = _word_and_bits(keys)
    return rows.join(
        F.broadcast(filter_df),
        [word_index == F.col("_word"), F.col("_bits").bitwiseAND(bitmask) == bitmask],
        "left_semi",
    )
