"""Bloom filtering to drop most non-matching rows before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.workspace import materialize

_HASHES_PER_WORD = 4


class BloomFilter:
    """A Bloom filter over a column of 64-bit hashes, stored as a table of 64-bit words small enough to broadcast.

    There are no false negatives. The false positive rate is about 1 in 200, and rises once ``max_words`` caps the
    size. Use it only as a prefilter: an exact join or count must follow.
    """

    def __init__(
        self, df: DataFrame, hash_col: str, *, max_words: int = 1 << 21
    ) -> None:
        self._size = min(df.count() // _HASHES_PER_WORD + 1, max_words)
        word_index = self._position(F.col(hash_col))
        word = F.bit_or(_bit_mask(F.col(hash_col)))
        self._words = materialize(
            df.groupBy(word_index.alias("_position")).agg(word.alias("_word"))
        )

    def mark(self, df: DataFrame, hash_value: Column, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether the filter might contain ``hash_value``. It is false for null."""
        probed = df.join(
            F.broadcast(self._words),
            self._position(hash_value) == F.col("_position"),
            "left",
        )
        missing_bits = _bit_mask(hash_value).bitwiseAND(F.bitwise_not("_word"))
        return probed.withColumn(output_col, missing_bits.eqNullSafe(0)).drop(
            "_position", "_word"
        )

    def sift(self, df: DataFrame, hash_col: str) -> DataFrame:
        """Return the rows whose hash might be in the filter."""
        return (
            self.mark(df, F.col(hash_col), "_passes").filter("_passes").drop("_passes")
        )

    def _position(self, hash_value: Column) -> Column:
        return F.pmod(hash_value, F.lit(self._size))


def _bit_mask(hash_value: Column) -> Column:
    bit_offsets = (
        F.shiftright(hash_value, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
