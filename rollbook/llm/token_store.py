"""Random-access storage for token IDs, sorted by ascending ``doc_id`` and compressed with Re-Pair.

A store is a directory of two Parquet tables, so Spark handles file commits and any file system is supported:

``shards``  One row per few million tokens: ``part``, the ``offset`` within that partition, ``n_ids``, the documents'
            ``doc_ids`` and ``doc_tokens``, and the four :class:`Grammar` arrays as little-endian integers.
``parts``   One row per partition that produced shards: its ID (``part``), global offset (``part_start``) and token
            count (``part_ids``). This table is written last, so a store without it is incomplete.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.documents import select_texts
from rollbook.llm.pair_grammar import Grammar, compress, symbol_dtype
from rollbook.llm.text_blocks import RaggedArray, lengths_to_offsets
from rollbook.llm.tokenization import TOKEN_ID_DTYPE, DocumentEncoder
from rollbook.llm.workers import ship_library

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        **dict.fromkeys(Grammar._fields, pa.binary()),
    }
)
_PART_SCHEMA = "part int, part_start bigint, part_ids bigint"
# Rows are several megabytes each, so Parquet must check its buffer size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    documents: DataFrame, path: str, tokenizer_path: str, *, end_id: int
) -> None:
    """Tokenize each text, append ``end_id`` and write the result to a new store. Never overwrites an existing store.

    A null or empty text is stored as just ``end_id``. Duplicate rows are preserved. Null IDs sort first, and ties are
    broken by a hash of the text. Empty input produces an empty store. A document is never split across shards.
    """
    spark = documents.sparkSession
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)

    def compress_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_ids, tokens in encoder.encode(batches):
            shard = {
                "part": TaskContext.get().partitionId(),
                "offset": offset,
                "n_ids": len(tokens.values),
                "doc_ids": doc_ids.to_pylist(),
                "doc_tokens": tokens.lengths,
                **{
                    name: array.tobytes()
                    for name, array in compress(tokens.values)._asdict().items()
                },
            }
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
            offset += len(tokens.values)

    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    sorted_documents = (
        select_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_documents.mapInArrow(
        compress_shards, from_arrow_schema(_SHARD_SCHEMA)
    )
    shards.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(f"{path}/shards")

    part_sizes = (
        _shards(spark, path).groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    )
    part_start = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")
    part_sizes.select("part", part_start.alias("part_start"), "part_ids").write.parquet(
        f"{path}/parts"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` as 32-bit integers."""

    def decompress_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            tokens = RaggedArray(
                _deserialize_grammar(shard).expand(),
                lengths_to_offsets(np.array(shard["doc_tokens"])),
            )
            columns = {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + tokens.offsets[:-1],
                "n_tokens": tokens.lengths,
                "ids": tokens.to_binary(),
            }
            yield pa.record_batch(columns)

    shards = _with_shard_start(_shards(spark, path), _read_parts(spark, path))
    return shards.mapInArrow(
        decompress_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token IDs at offsets ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard.

    Other partitions are skipped, and only the requested tokens are decompressed. Out-of-range offsets are ignored.
    """

    def extract_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_ids"])
            ids = _deserialize_grammar(shard).extract(local_start, local_stop)
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [ids.tobytes()]}
            )

    def filter_overlapping(df: DataFrame, start_col: str, size_col: str) -> DataFrame:
        return df.where(
            F.greatest(start_col, F.lit(start))
            < F.least(F.col(start_col) + F.col(size_col), F.lit(stop))
        )

    parts = filter_overlapping(_read_parts(spark, path), "part_start", "part_ids")
    min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
    shards = _with_shard_start(
        _shards(spark, path).where(
            F.col("part").between(F.lit(min_part), F.lit(max_part))
        ),
        parts,
    )
    return filter_overlapping(shards, "start", "n_ids").mapInArrow(
        extract_range, "start bigint, ids binary"
    )


def _shards(spark: SparkSession, path: str) -> DataFrame:
    ship_library(spark)
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")


def _with_shard_start(shards: DataFrame, parts: DataFrame) -> DataFrame:
    """Add each shard's global ``start`` offset.

    ``parts`` is safe to broadcast because it has at most one row per shuffle partition of the write job.
    """
    return shards.join(F.broadcast(parts), "part").withColumn(
        "start", F.col("part_start") + F.col("offset")
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _deserialize_grammar(shard: dict) -> Grammar:
    alphabet = np.frombuffer(shard["alphabet"], TOKEN_ID_DTYPE)
    dtype = symbol_dtype(len(alphabet))
    return Grammar(
        alphabet,
        np.frombuffer(shard["rules"], dtype).reshape(-1, 2),
        np.frombuffer(shard["rule_lengths"], "<u4"),
        np.frombuffer(shard["sequence"], dtype),
    )
