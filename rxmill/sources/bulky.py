"""Join rows with large text or binary payloads without shuffling the unmatched ones.

A small right side is broadcast. For a larger one, a fixed-size Bloom filter of its keys is
broadcast instead, and only the rows that pass the filter are shuffled for the exact join. The
filter stores all bits of a key in one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007), so it is a regular DataFrame and a membership test is a regular join.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.sources.scratch import materialize_and_check_size

BLOOM_FILTER_WORDS_KEY = "spark.rxmill.bloomFilterWords"
DEFAULT_BLOOM_FILTER_WORDS = 2**20
BITS_PER_KEY = 3


def bloom_filter_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"],
    purpose: str,
) -> DataFrame:
    """Return ``left_df.join(right_df, join_keys, how)``. Key types must match on both sides.

    The filter has at most ``spark.rxmill.bloomFilterWords`` words. At ten keys per word it prunes
    over 90% of unmatched rows; a more saturated filter prunes fewer, but never drops a match.
    """
    join_keys = list(join_keys)
    if left_df.select(join_keys).dtypes != right_df.select(join_keys).dtypes:
        raise TypeError(f"The key {join_keys} must have the same types on both sides")
    right_df, is_broadcastable = materialize_and_check_size(right_df, purpose)
    if is_broadcastable:
        return left_df.join(F.broadcast(right_df), join_keys, how)

    num_words = int(
        left_df.sparkSession.conf.get(
            BLOOM_FILTER_WORDS_KEY, str(DEFAULT_BLOOM_FILTER_WORDS)
        )
    )
    word_index, bitmask = get_bloom_filter_position(
        [right_df[name] for name in join_keys], num_words
    )
    bloom_df = F.broadcast(
        right_df.groupBy(word_index.alias("word")).agg(F.bit_or(bitmask).alias("bits"))
    )
    word_index, bitmask = get_bloom_filter_position(
        [left_df[name] for name in join_keys], num_words
    )
    might_match = (word_index == bloom_df["word"]) & (
        bitmask.bitwiseAND(bloom_df["bits"]) == bitmask
    )
    joined_df = left_df.join(bloom_df, might_match, "semi").join(
        right_df, join_keys, how
    )
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(
        left_df.join(bloom_df, might_match, "anti"), allowMissingColumns=True
    )


def get_bloom_filter_position(
    key_cols: Sequence[Column], num_words: int
) -> tuple[Column, Column]:
    """Return a key's word index and bitmask; six high bits of its hash select each mask bit."""
    key_hash = F.xxhash64(*key_cols)
    positions = (
        F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    return F.pmod(key_hash, num_words), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
