"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is unpruned. Orders are built from highest to lowest, each with one pass over the texts and one shuffle of
hashes. Lower orders use continuation counts: the number of distinct words that precede an n-gram. The next higher
order gives the frequency of each longer n-gram, so every occurrence contributes the reciprocal of that frequency.
This avoids shuffling words or collecting a whole context in one task.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end marker is appended. The context at the start
of a text is padded with start markers. All unknown words share a single entry in the uniform base distribution.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.documents import select_texts
from rollbook.llm.hash_arrays import (
    ShardedHashTable,
    MappedHashTable,
    WeightedHashes,
    sum_by_hash,
)
from rollbook.llm.text_blocks import avalanche, split_batches, tokenize_lowercase, xxh64
from rollbook.llm.workers import ship_library
from rollbook.sources.filesystem import StoragePath

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Words never contain spaces, so the leading space keeps the markers distinct from any word.
_START, _END = (
    np.uint64(xxhash.xxh64_intdigest(marker)) for marker in (b" start", b" end")
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MANIFEST_FILE = "model.json"
_BLOCK_BYTES = 3 << 20
_TEXT_BYTES_PER_SHARD = 12 << 20
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class KneserNeyModel(NamedTuple):
    """A trained model, where ``tables[n - 1]`` holds the n-grams.

    Each table's first column is the n-gram count. Lower orders add four columns of context statistics: the total count
    of the n-gram's extensions, and how many of them have a count of 1, 2 and 3+. Unigrams also store their raw count.
    """

    tables: Sequence[ShardedHashTable]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model that :func:`train_model` saved at ``path``."""
        return cls(
            [
                ShardedHashTable(**table)
                for table in json.loads(
                    (StoragePath(spark, path) / _MANIFEST_FILE).read_text()
                )
            ]
        )

    @property
    def train_tokens(self) -> int:
        return self.tables[-1].totals[0]

    @property
    def vocabulary(self) -> int:
        return self.tables[0].entries


def train_model(documents: DataFrame, path: str, order: int = 3) -> KneserNeyModel:
    """Count all n-grams in the documents and save the model to a new directory accessible to all executors.

    Rows are not deduplicated, and a null or empty text contributes only the end marker. A model trained on empty
    input contains only the unknown word, with probability 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = documents.sparkSession
    model_dir = StoragePath(spark, path)
    if (model_dir / _MANIFEST_FILE).exists():
        raise FileExistsError(path)
    model_dir.make_folder()
    texts = select_texts(documents).select("text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_shards = max(
        2,
        text_bytes / _TEXT_BYTES_PER_SHARD,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    tables: list[ShardedHashTable] = []
    for size in range(order, 0, -1):
        num_columns = 1 + 4 * (size < order) + (size == 1)
        weight_fn = partial(_compute_ngram_weights, size=size, longer=tuple(tables))
        tables.insert(
            0,
            sum_by_hash(
                texts,
                weight_fn,
                num_columns,
                math.ceil(math.log2(min_shards)),
                str(model_dir),
            ),
        )
    (model_dir / _MANIFEST_FILE).create_text(
        json.dumps([table._asdict() for table in tables])
    )
    return KneserNeyModel(tables)


def score_documents(
    documents: DataFrame, model: KneserNeyModel, smoothing: float = 0.1
) -> DataFrame:
    """Score every input row, even if its id is null or duplicated. Null text is scored as empty (end marker only).

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (log10 probability) and
    ``perplexity``. As a baseline, ``base_score`` is the log10 probability under a unigram model with ``smoothing``
    added to every count.
    """
    ship_library(documents.sparkSession)
    scores = select_texts(documents).mapInArrow(
        partial(_score_batches, model=model, smoothing=smoothing), _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    )


def estimate_discounts(rare_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    if 0 in rare_counts:
        return FALLBACK_DISCOUNTS
    ratio = rare_counts[0] / (rare_counts[0] + 2 * rare_counts[1])
    estimates = tuple(
        count - (count + 1) * ratio * rare_counts[count] / rare_counts[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


class _NGrams(NamedTuple):
    """N-gram hashes for a batch of texts, where ``hashes[n - 1][i]`` is the n-gram ending at position i.

    Each text begins with a start marker, at the positions in ``starts``, so the context of the n-gram at position i
    is the (n - 1)-gram at position i - 1.
    """

    hashes: list[np.ndarray]
    starts: np.ndarray
    is_token: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Self:
        words = tokenize_lowercase(texts)
        boundaries = np.repeat(words.offsets, 2)[1:-1]
        markers = np.tile([_START, _END], len(texts))
        hashes = [
            np.insert(
                xxh64(words.data, words.starts, words.ends, seed=0), boundaries, markers
            )
        ]
        starts = words.offsets[:-1] + 2 * np.arange(len(texts))
        for _ in range(1, order):
            hashes.append(
                avalanche(np.roll(hashes[-1], 1) * _HASH_MULTIPLIER + hashes[0])
            )
            hashes[-1][starts] = _START
        is_token = np.ones(len(hashes[0]), bool)
        is_token[starts] = False
        return cls(hashes, starts, is_token)


def _compute_ngram_weights(
    batches: Iterable[pa.RecordBatch], size: int, longer: Sequence[ShardedHashTable]
) -> Iterator[WeightedHashes]:
    """Yield the hashes of n-grams of order ``size``, with each position's contribution to the table's columns."""
    tables = [MappedHashTable(table, len(longer)) for table in longer]
    for block in split_batches(batches, _BLOCK_BYTES):
        ngrams = _NGrams.of(block["text"], size + len(tables))
        # ``weight`` sums to an n-gram's count over its occurrences, so dividing by the count normalizes the sum to 1.
        weight = ngrams.is_token.astype(np.float64)
        context_weights = []
        for table, hashes in zip(reversed(tables), reversed(ngrams.hashes)):
            count = np.maximum(table.lookup(hashes, columns=1)[0], 1)
            weight = weight / count
        if tables:
            next_weight = np.roll(weight, -1)
            count = np.roll(count, -1)
            context_weights = [
                next_weight * count,
                next_weight * (count == 1),
                next_weight * (count == 2),
                next_weight * (count > 2),
            ]
        yield ngrams.hashes[size - 1], [
            weight,
            *context_weights,
            *([ngrams.is_token] if size == 1 else []),
        ]


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: KneserNeyModel, smoothing: float
) -> Iterator[pa.RecordBatch]:
    tables = [MappedHashTable(table, len(model.tables)) for table in model.tables]
    discounts = [
        np.array([0, *estimate_discounts(table.rare)]) for table in model.tables
    ]
    n1, n2, *_ = model.tables[0].rare
    empty_context = np.array(
        [[model.tables[0].totals[0]], [n1], [n2], [model.vocabulary - n1 - n2]]
    )
    for block in split_batches(batches, _BLOCK_BYTES):
        ngrams = _NGrams.of(block["text"], len(tables))
        probability = 1 / (model.vocabulary + 1)
        context = empty_context
        unigram_counts = None
        for table, hashes, discount in zip(tables, ngrams.hashes, discounts):
            columns = table.lookup(hashes)
            unigram_counts = (
                columns[-1].copy() if unigram_counts is None else unigram_counts
            )
            count, total = columns[0], context[0]
            discounted_count = count - discount[np.minimum(count, 3).astype(np.intp)]
            interpolated = (
                discounted_count + discount[1:] @ context[1:] * probability
            ) / np.maximum(total, 1)
            probability = np.where(total > 0, interpolated, probability)
            context = np.roll(columns[1:5], 1, axis=1)

        unigram_probability = (unigram_counts + smoothing) / (
            model.train_tokens + smoothing * (model.vocabulary + 1)
        )
        per_token = {
            "n_tokens": 1,
            "n_known": (unigram_counts > 0).astype(np.int64),
            "base_score": np.log10(unigram_probability),
            "score": np.log10(probability),
        }
        sums = {
            name: np.add.reduceat(ngrams.is_token * value, ngrams.starts)
            for name, value in per_token.items()
        }
        yield pa.record_batch({"doc_id": block["doc_id"], **sums})
