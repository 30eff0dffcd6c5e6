"""Counts keyed by 64-bit hash, aggregated in Spark, stored as sorted arrays and looked up through memory maps.

The leading bits of a hash select its shard, which one task aggregates and writes to a single file. The next bits select
a bucket of about a dozen entries, so only the following 32 bits are stored. The false positive rate is about 1 in 300
million lookups, regardless of table size. There are few distinct rows of counts, so they are dictionary-encoded.

File layout (little-endian): a header of four 64-bit integers (entries, bucket bits, distinct rows, columns), the
distinct rows, the bucket offsets, the sorted 32-bit remainders and each entry's row index.
"""

import hashlib
import os
import resource
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from rollbook.llm.text_blocks import RaggedArray, lengths_to_offsets, utf8_bytes
from rollbook.llm.workers import ship_library

# An array of hashes and, for each column, an array with one weight per hash.
WeightedHashes = tuple[np.ndarray, Sequence[np.ndarray]]

_BLOCKS = "shard int, hashes binary, weights binary"
_SUMMARIES = (
    "shard int, file string, entries bigint, totals array<bigint>, rare array<bigint>"
)
_MAX_BUCKET_LOAD = 16
_RARE_UP_TO = 4
# The default per-process limit on Linux (vm.max_map_count).
_MAX_MEMORY_MAPS = 65_530


class ShardedHashTable(NamedTuple):
    """Metadata for a stored table: each shard's file (None if empty), the number of ``entries`` and column ``totals``.

    ``rare`` holds the number of entries whose first column equals 1, 2, 3 and 4, respectively.
    """

    files: list[str | None]
    entries: int
    totals: list[int]
    rare: list[int]


def sum_by_hash(
    df: DataFrame,
    weight_fn: Callable[[Iterable[pa.RecordBatch]], Iterable[WeightedHashes]],
    columns: int,
    shard_bits: int,
    folder: str,
) -> ShardedHashTable:
    """Sum the weights produced by ``weight_fn`` per hash and write a sharded table. The sums must be whole numbers.

    Weights are pre-aggregated before the shuffle, so frequent hashes do not cause skew. Task retries are safe: each
    attempt writes its own file, and only the file from the attempt that Spark accepts is listed.
    """
    ship_library(df.sparkSession)

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, weights in weight_fn(batches):
            yield _serialize_blocks(
                *_sum_weights(hashes, weights, np.float32), shard_bits
            )

    def merge_and_write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(filter(len, batches)):
            shard = shard_batches[0]["shard"][0].as_py()
            hashes, sums = _sum_weights(
                *_deserialize_blocks(pa.concat_batches(shard_batches), columns),
                np.float64,
            )
            counts = np.rint(sums, out=sums).T.astype("<i8", order="C")
            file = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.bin"
            _write_shard(file, hashes << shard_bits, counts)
            rare_counts = np.bincount(
                np.minimum(counts[:, 0], _RARE_UP_TO + 1), minlength=_RARE_UP_TO + 2
            )[1:-1]
            summary = {
                "shard": np.int32(shard),
                "file": file,
                "entries": np.count_nonzero(counts[:, 0]),
            }
            yield pa.RecordBatch.from_pylist(
                [{**summary, "totals": counts.sum(axis=0), "rare": rare_counts}]
            )

    num_shards = 1 << shard_bits
    rdd = (
        df.mapInArrow(pre_aggregate, _BLOCKS)
        .repartitionById(num_shards, "shard")
        .mapInArrow(merge_and_write, _SUMMARIES)
        .rdd
    )
    summaries = {summary.shard: summary for summary in rdd.collect()}
    # The shuffle files are larger than the table and would otherwise stay on disk while the next table is built.
    rdd.cleanShuffleDependencies(blocking=True)
    return ShardedHashTable(
        [
            summaries[shard].file if shard in summaries else None
            for shard in range(num_shards)
        ],
        sum(summary.entries for summary in summaries.values()),
        [
            sum(summary.totals[column] for summary in summaries.values())
            for column in range(columns)
        ],
        [
            sum(summary.rare[i] for summary in summaries.values())
            for i in range(_RARE_UP_TO)
        ],
    )


class MappedHashTable:
    """Per-task table reader. Files are memory-mapped lazily, and all workers on a machine share their pages.

    Each memory map keeps its file open, so the task's ``num_tables`` readers together cache at most half of the
    process limit. Any remaining shards are remapped on every lookup.
    """

    def __init__(self, table: ShardedHashTable, num_tables: int = 1):
        self._table = table
        self._shard_bits = len(table.files).bit_length() - 1
        self._shards: dict[int, _Shard] = {}
        self._max_kept = _get_mmap_limit() // (2 * num_tables)

    def lookup(self, hashes: np.ndarray, columns: int | None = None) -> np.ndarray:
        """Return an array of counts for each of the first ``columns`` columns (default: all). Unknown hashes get 0."""
        files = self._table.files
        columns = columns or len(self._table.totals)
        shard_ids = (hashes >> 64 - self._shard_bits).astype(
            np.min_scalar_type(len(files) - 1)
        )
        order = np.argsort(shard_ids, kind="stable")
        counts = np.zeros((len(hashes), columns))
        for shard_id, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(shard_ids)))
        ):
            if start < stop and files[shard_id]:
                indices = order[start:stop]
                counts[indices] = self._mapped(shard_id).lookup(
                    hashes[indices] << self._shard_bits
                )[:, :columns]
        return np.ascontiguousarray(counts.T)

    def _mapped(self, shard_id: int) -> "_Shard":
        shard = self._shards.get(shard_id) or _Shard(
            _ensure_local_file(self._table.files[shard_id])
        )
        if len(self._shards) < self._max_kept:
            self._shards[shard_id] = shard
        return shard


def _get_mmap_limit() -> int:
    max_open_files, _ = resource.getrlimit(resource.RLIMIT_NOFILE)
    return (
        _MAX_MEMORY_MAPS
        if max_open_files == resource.RLIM_INFINITY
        else min(max_open_files, _MAX_MEMORY_MAPS)
    )


class _Shard:
    def __init__(self, path: str):
        buffer, offset = np.memmap(path, mode="r"), 0

        def read_array(dtype: np.dtype | str, size: int) -> np.ndarray:
            nonlocal offset
            array = np.frombuffer(buffer, dtype, size, offset)
            offset += array.nbytes
            return array

        num_entries, self._bucket_bits, num_rows, num_columns = read_array(
            "<i8", 4
        ).tolist()
        self._rows = read_array("<i8", num_rows * num_columns).reshape(
            num_rows, num_columns
        )
        self._bucket_starts = read_array("<u4", (1 << self._bucket_bits) + 1)
        self._remainders = read_array("<u4", num_entries)
        self._row_numbers = read_array(_row_index_dtype(num_rows), num_entries)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Look up counts with a vectorized binary search in each hash's bucket. Unknown hashes map to row 0."""
        buckets, targets = _split_hashes(hashes, self._bucket_bits)
        positions = self._bucket_starts[buckets].astype(np.int64)
        sizes = self._bucket_starts[buckets + 1] - positions
        for _ in range(int(sizes.max() - 1).bit_length()):
            half = sizes >> 1
            sizes -= half
            positions += half * (
                self._remainders.take(positions + half, mode="clip") <= targets
            )
        found = (sizes > 0) & (self._remainders.take(positions, mode="clip") == targets)
        return self._rows.take(
            self._row_numbers.take(positions, mode="clip") * found, axis=0
        )


def _write_shard(file: str, hashes: np.ndarray, counts: np.ndarray) -> None:
    num_entries, num_columns = counts.shape
    bucket_bits = max(1, (num_entries // _MAX_BUCKET_LOAD).bit_length())
    buckets, remainders = _split_hashes(hashes, bucket_bits)
    encoded = (
        RaggedArray(counts.ravel(), np.arange(num_entries + 1) * num_columns)
        .to_binary()
        .dictionary_encode()
    )
    num_rows = len(encoded.dictionary) + 1
    arrays = (
        np.array([num_entries, bucket_bits, num_rows, num_columns], "<i8"),
        np.zeros(num_columns, "<i8"),
        utf8_bytes(encoded.dictionary).values,
        lengths_to_offsets(np.bincount(buckets, minlength=1 << bucket_bits)).astype(
            "<u4"
        ),
        remainders,
        (encoded.indices.to_numpy() + 1).astype(_row_index_dtype(num_rows)),
    )
    filesystem, path = _filesystem(file)
    with filesystem.open_output_stream(path) as stream:
        for array in arrays:
            stream.write(array.data)


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 64 - bucket_bits).astype(np.int64), (
        hashes << bucket_bits >> 32
    ).astype("<u4")


def _row_index_dtype(num_rows: int) -> np.dtype:
    return np.min_scalar_type(num_rows - 1).newbyteorder("<")


def _sum_weights(
    hashes: np.ndarray, weights: Sequence[np.ndarray], dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, group_ids = np.unique(hashes, return_inverse=True)
    sums = np.empty((len(weights), len(unique_hashes)), dtype)
    for total, column in zip(sums, weights):
        total[:] = np.bincount(group_ids, column)
    return unique_hashes, sums


def _serialize_blocks(
    hashes: np.ndarray, weights: np.ndarray, shard_bits: int
) -> pa.RecordBatch:
    """Serialize sorted hashes and their weights, one row per shard. Weights are mostly 0 or 1 and compress well."""
    shard_ids = (hashes >> 64 - shard_bits).astype(np.int32)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
    compressed = [
        pa.compress(weights[:, start:stop].tobytes(), "zstd", asbytes=True)
        for start, stop in pairwise(offsets)
    ]
    columns = {
        "shard": shard_ids[offsets[:-1]],
        "hashes": RaggedArray(hashes, offsets).to_binary(),
        "weights": compressed,
    }
    return pa.record_batch(columns)


def _deserialize_blocks(blocks: pa.RecordBatch, columns: int) -> WeightedHashes:
    data, offsets = utf8_bytes(blocks["hashes"])
    weights = np.empty((columns, len(data) // 8), np.float32)
    for compressed, (start, stop) in zip(blocks["weights"], pairwise(offsets // 8)):
        part = weights[:, start:stop]
        part[:] = np.frombuffer(
            pa.decompress(compressed.as_buffer(), part.nbytes, "zstd"), np.float32
        ).reshape(part.shape)
    return data.view(np.uint64), weights


def _filesystem(file: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, path = file.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else file)


def _ensure_local_file(file: str) -> str:
    """Return a local path to memory-map, first downloading remote files to the executor's SparkFiles directory."""
    filesystem, path = _filesystem(file)
    if isinstance(filesystem, pyarrow.fs.LocalFileSystem):
        return path
    local_path = Path(
        SparkFiles.getRootDirectory(), hashlib.sha256(file.encode()).hexdigest()
    ).absolute()
    if not local_path.exists():
        temp_path = f"{local_path}-{uuid.uuid4().hex}"
        pyarrow.fs.copy_files(path, temp_path, source_filesystem=filesystem)
        os.replace(temp_path, local_path)
    return str(local_path)
