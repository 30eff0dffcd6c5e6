"""Exact set membership using a Bloom filter cascade, based on Larisch et al. (CRLite, 2017).

Level 0 stores the included keys. Level 1 stores level 0's false positives from a known universe, level 2 stores
the included keys that pass level 1, and so on until a level has no false positives. A key in the universe is in the
set if it passes an odd number of consecutive levels. This takes a few bytes per included key, regardless of key length.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.text_blocks import avalanche, lengths_to_offsets, utf8_bytes, xxh64
from rollbook.llm.workers import ship_library
from rollbook.workspace import materialize_and_measure

MAX_CASCADE_BYTES = 128 << 20

# A level has a false positive rate of 1 in 2 ** probes. Each level costs two Spark jobs,
# so later levels are slightly oversized to keep the cascade short.
_MIN_PROBES = 4


class BloomFilter(NamedTuple):
    """A Bloom filter backed by an array of 64-bit words."""

    words: np.ndarray
    probes: int
    seed: int

    def passes(self, keys: pa.Array) -> np.ndarray:
        matches = np.ones(len(keys), bool)
        for word_idx, bit_mask in _iter_probe_positions(
            keys, len(self.words), self.probes, self.seed
        ):
            matches &= self.words[word_idx] & bit_mask != 0
        return matches


class BloomCascade:
    """Bloom filter levels broadcast to the executors. Lookups are exact only for keys in the original universe."""

    def __init__(self, spark: SparkSession, levels: Sequence[BloomFilter]):
        self.levels = tuple(levels)
        self._shared = spark.sparkContext.broadcast(self.levels)

    def members(self, keys: Column) -> Column:
        """Filter an array of keys to those in the set. The array and its elements must be non-null."""
        broadcast_levels = self._shared

        @F.arrow_udf("array<string>")
        def filter_members(arrays: pa.Array) -> pa.Array:
            flat_keys = arrays.flatten()
            is_member = np.zeros(len(flat_keys), bool)
            candidate_idx = np.arange(len(flat_keys))
            for level in broadcast_levels.value:
                candidate_idx = candidate_idx[
                    level.passes(flat_keys.take(candidate_idx))
                ]
                is_member[candidate_idx] ^= True
            offsets = lengths_to_offsets(is_member)[
                lengths_to_offsets(arrays.value_lengths().to_numpy())
            ]
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), flat_keys.filter(is_member)
            )

        return filter_members(keys)

    def holds(self, key: Column) -> Column:
        """Check whether a key is in the set. Return false for null."""
        return F.size(self.members(F.array_compact(F.array(key)))) > 0


def build_cascade(
    included: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade | None:
    """Build a cascade for the ``included`` keys within ``universe``, or return None if it would exceed ``max_bytes``.

    Both inputs have a string column ``key``; nulls are ignored and duplicates are allowed. The universe is scanned
    twice but not shuffled: the first level is sized to yield about as many false positives as there are included keys.
    """
    spark = included.sparkSession
    ship_library(spark)
    universe = universe.select("key").dropna()
    level_keys, size = _materialize_and_count(
        included.select("key").dropna().distinct()
    )
    candidates, levels = universe, []
    for level_idx in count():
        if size == 0:
            return BloomCascade(spark, levels)
        num_probes = _MIN_PROBES
        if level_idx == 0:
            universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]
            num_probes = max(num_probes, math.ceil(math.log2(1 + universe_size / size)))
        num_words = math.ceil(size * num_probes / math.log(2) / 64)
        if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
            return None
        levels.append(
            _build_bloom_filter(level_keys, num_words, num_probes, seed=level_idx)
        )
        false_positives = candidates.filter(
            BloomCascade(spark, levels[-1:]).holds(F.col("key"))
        )
        if level_idx == 0:
            false_positives = false_positives.distinct().exceptAll(level_keys)
        candidates, (level_keys, size) = level_keys, _materialize_and_count(
            false_positives
        )


def _materialize_and_count(keys: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_and_measure(keys, size=F.count("*"))
    return materialized, metrics["size"]


def _build_bloom_filter(
    keys: DataFrame, size: int, num_probes: int, seed: int
) -> BloomFilter:
    """Build a filter of ``size`` 64-bit words. Bits are aggregated in Spark, so only the final words are collected."""

    def emit_probe_positions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_idx, bit_mask in _iter_probe_positions(
                batch["key"], size, num_probes, seed
            ):
                yield pa.record_batch({"word": word_idx, "bit": bit_mask})

    positions = keys.mapInArrow(emit_probe_positions, "word bigint, bit bigint")
    nonzero_words = (
        positions.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    words = np.zeros(size, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words, num_probes, seed)


def _iter_probe_positions(
    keys: pa.Array, num_words: int, num_probes: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and bit masks of all keys, one probe at a time."""
    data, offsets = utf8_bytes(keys)
    hashes = xxh64(data, offsets[:-1], offsets[1:], seed)
    for probe in range(num_probes):
        position = (avalanche(hashes + probe) % (64 * num_words)).astype(np.int64)
        yield position >> 6, 1 << (position & 63)
