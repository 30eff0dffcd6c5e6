"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.documents import document_key, unique_column_name, text_or_empty
from rollbook.llm.hamming_trie import BITS, find_hamming_edges
from rollbook.llm.text_blocks import (
    RaggedArray,
    split_batches,
    tokenize_lowercase,
    lengths_to_offsets,
    concat_ranges,
    xxh64,
)
from rollbook.llm.workers import ship_library
from rollbook.operators.components import connected_components
from rollbook.operators.skew import join_summary
from rollbook.workspace import materialize

HASH_SEED = 42

_BLOCK_BYTES = 1 << 20
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` (the group's minimum ID) for each input row.

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in the XXH64 hash of
    more than half of the text's shingles, counting duplicates; ties yield 0. A text shorter than ``shingle_words`` is
    a single shingle, and a null, empty or blank text has fingerprint 0. A group is a connected component of
    fingerprints within Hamming distance ``max_distance``. Its ``component_id`` is null only if all its IDs are null.
    """
    grouped = _group_near_duplicates(documents, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", "group"
    )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_summary(grouped, component_ids, ["group"]).drop("group")


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest ID is kept, with nulls ordered last. Ties are broken by a hash of the text.
    Among rows with the same ID and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(documents, "document")
    key_counts = (
        _group_near_duplicates(documents, shingle_words, max_distance)
        .groupBy("group", "document")
        .count()
    )
    min_row = F.min(F.struct(F.col("document.doc_id").isNull(), "document", "count"))
    representatives = materialize(
        key_counts.groupBy("group")
        .agg(min_row.alias("row"))
        .select("row.document", "row.count")
    )
    keyed = documents.withColumn(key_col, document_key())

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return keyed.join(
            keys.select(F.col("document").alias(key_col)), key_col, "left_semi"
        )

    deduplicated = filter_by_keys(representatives.filter("count = 1"))
    duplicate_keys = representatives.filter("count > 1")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            filter_by_keys(duplicate_keys).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``group``. Only distinct fingerprints are searched."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    ship_library(documents.sparkSession)

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, _BLOCK_BYTES):
            fingerprints = _majority_bits(_hash_shingles(block["text"], shingle_words))
            yield pa.record_batch(
                {"document": block["document"], "fingerprint": fingerprints}
            )

    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    fingerprinted = materialize(
        texts.mapInArrow(
            compute_fingerprints,
            texts.select("document").schema.add("fingerprint", "long"),
        )
    )
    components = connected_components(find_hamming_edges(fingerprinted, max_distance))
    joined = join_summary(
        fingerprinted,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return joined.select(
        "document", "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    words = tokenize_lowercase(texts)
    word_counts = np.diff(words.offsets)
    shingle_widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - shingle_widths + 1
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    last_words = first_words + np.repeat(shingle_widths - 1, shingle_counts)
    return RaggedArray(
        xxh64(words.data, words.starts[first_words], words.ends[last_words], HASH_SEED),
        lengths_to_offsets(shingle_counts),
    )


def _majority_bits(hashes: RaggedArray) -> np.ndarray:
    """Return the bitwise majority of each row's hashes.

    Each addition counts eight bit positions, one per byte, over chunks short enough that a byte cannot overflow.
    """
    chunk_offsets = np.union1d(hashes.offsets, np.arange(0, len(hashes.values), 255))
    packed_counts = [
        np.add.reduceat(
            hashes.values >> bit & _LOWEST_BIT_OF_EACH_BYTE, chunk_offsets[:-1]
        )
        for bit in range(8)
    ]
    bit_counts = np.stack(
        [counts.astype("<u8").view(np.uint8) for counts in packed_counts], axis=1
    ).reshape(-1, BITS)
    cumulative_counts = np.cumulative_sum(
        bit_counts, axis=0, dtype=np.int64, include_initial=True
    )
    majority = (
        2
        * np.diff(
            cumulative_counts[np.searchsorted(chunk_offsets, hashes.offsets)], axis=0
        )
        > hashes.lengths[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
