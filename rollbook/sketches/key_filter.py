"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

It is a split-block filter: each key hashes to one block of eight 64-bit words and sets one bit in each word.
Each block is a row, so the filter is built with an aggregation and probed with an equi-join on the block index.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = tuple(f"word_{index}" for index in range(8))
_WORD_BITS = 64


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).alias("block")


def _bit_mask(key: str, word: str) -> Column:
    position = F.pmod(
        F.xxhash64(F.lit(_WORDS.index(word)), key), F.lit(_WORD_BITS)
    ).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def build_key_filter(df: DataFrame, key: str, *, bits_per_key: int = 12) -> DataFrame:
    """Build a Bloom filter over a key column. With 12 bits per key, the false positive rate is about 0.4%."""
    num_blocks = max(
        math.ceil(df.count() * bits_per_key / (len(_WORDS) * _WORD_BITS)), 1
    )
    words = (F.bit_or(_bit_mask(key, word)).alias(word) for word in _WORDS)
    return (
        df.groupBy(_block_index(key, num_blocks))
        .agg(*words)
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def probe_key_filter(key_filter: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Return each distinct non-null key of ``df`` with a ``maybe_known`` flag, which has no false negatives."""
    metadata = key_filter.select("blocks").first()
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in _WORDS)
    )
    return (
        df.select(key)
        .dropna()
        .distinct()
        .select(key, _block_index(key, metadata.blocks if metadata else 1))
        .join(key_filter, "block", "left")
        .select(key, all_bits_set.eqNullSafe(True).alias("maybe_known"))
    )
