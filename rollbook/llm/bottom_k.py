"""Document fingerprints as bottom-k sketches, with built-in functions only.

A sketch is the ascending array of the k smallest distinct hashes of a text's shingles: a uniform sample that all
texts draw alike. The sketch of a union follows from the sketches of its parts. Estimates are exact below k shingles,
and beyond that have a standard error of about 1 / sqrt(k).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.documents import unique_column_name
from rollbook.llm.expressions import let

_HASH_RANGE = float(1 << 63)


@dataclass(frozen=True)
class BottomKSketcher:
    """Makes and compares sketches of ``k`` hashes of shingles of ``shingle_words`` words."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "A sketch needs at least two hashes, and a shingle at least one word."
            )

    def fingerprints(self, documents: DataFrame) -> DataFrame:
        """One row per input row, whatever its id: ``doc_id``, its ``sketch`` and the estimate ``n_shingles``."""
        sketches = documents.select(
            "doc_id", self.sketch(F.col("text")).alias("sketch")
        )
        return sketches.withColumn(
            "n_shingles", self.distinct_shingles(F.col("sketch"))
        )

    def sketch(self, text: Column) -> Column:
        """The sketch of a whole text. Words are parted by ASCII white space, and their case does not matter.

        A text with too few words for a shingle has one shingle of all its words. A null, empty or blank text has
        the empty sketch.
        """

        def shingle_hashes(words: Column) -> Column:
            def hash_at(first: Column) -> Column:
                shingle = (
                    F.get(words, first + step) for step in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

            firsts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            )
            return F.when(F.size(words) > 0, F.transform(firsts, hash_at)).otherwise(
                F.array()
            )

        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return self._smallest(F.array_distinct(let(word_hashes, shingle_hashes)))

    def merge(self, one: Column, other: Column) -> Column:
        """The sketch of the shingles of both. Parts of one text must overlap by a word less than a shingle has."""
        return self._smallest(F.array_union(one, other))

    def merge_groups(self, sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The merged ``sketch`` of each group of rows. Null is a key like any other.

        Every task keeps only a group's k smallest hashes before they meet, so a group may be of any size.
        """
        value = unique_column_name(sketches, "hash")
        rank = unique_column_name(sketches, "rank")
        ascending = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(value))
        return (
            sketches.select(*keys, F.explode_outer("sketch").alias(value))
            .distinct()
            .withColumn(rank, F.row_number().over(ascending))
            .filter(F.col(rank) <= self.k)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(value)).alias("sketch"))
        )

    def resemblance(self, one: Column, other: Column) -> Column:
        """The share of two texts' shingles that both have; 1 if neither has any."""
        sample = self.merge(one, other)
        shared = F.array_intersect(sample, F.array_intersect(one, other))
        return F.when(F.size(sample) == 0, 1.0).otherwise(
            F.size(shared) / F.size(sample)
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """The share of the shingles of ``part`` that ``whole`` has too; 1 if it has none.

        Only hashes up to the last of a full sketch can be looked up in it. Where ``whole`` is so much larger that
        ``part`` has no such hash, the sketches tell nothing and the result is null.
        """
        comparable = F.filter(
            part,
            lambda value: F.coalesce(value <= F.get(whole, self.k - 1), F.lit(True)),
        )
        share = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(comparable))
        return F.when(F.size(part) == 0, 1.0).otherwise(share)

    def distinct_shingles(self, sketch: Column) -> Column:
        """The number of distinct shingles, estimated from how far the k-th hash lies into the range of all."""
        estimate = (self.k - 1) * _HASH_RANGE / F.get(sketch, self.k - 1)
        return F.coalesce(estimate, F.size(sketch).cast("double"))

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(hashes), 1, self.k)


def sketch_to_text(sketch: Column) -> Column:
    """Sixteen hexadecimal digits for each hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def sketch_from_text(text: Column) -> Column:
    """The inverse of :func:`sketch_to_text`."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(".{16}"), 0),
        lambda value: F.conv(value, 16, 10).cast("long"),
    )
