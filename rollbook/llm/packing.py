"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task keeps a fixed number of bins (context windows) open. A segment is assigned to the fullest bin that can fit
it; if none can, the fullest bin is closed and a new one is opened. This avoids shuffling the texts and keeps memory
usage independent of partition size. Only the bins still open at the end are shuffled, to be merged across tasks.
"""

import bisect
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, batched
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.documents import select_texts
from rollbook.llm.text_blocks import RaggedArray
from rollbook.llm.tokenization import TOKEN_ID_DTYPE, DocumentEncoder
from rollbook.workspace import materialize_and_measure

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES = pa.schema(
    {
        "sequence_id": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "leftover": pa.bool_(),
    }
)
# Sequence ID layout, from high to low bits: partition or merge group ID, this flag, sequential counter.
_MERGED = 1 << 31
_WINDOWS_PER_MERGE = 256
_WINDOWS_PER_BATCH = 256


class DocumentSegment(NamedTuple):
    """A slice of ``length`` token IDs from a document, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class PackingBin:
    room: int
    pieces: list[DocumentSegment] = field(default_factory=list)
    leftover: bool = False


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    pad_id: int = 0,
    capacity: int = 2048,
    open_windows: int = 128,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per training sequence.

    Each row has a unique ``sequence_id``, the unpadded ``length``, ``ids`` and ``pieces``. ``ids`` holds
    little-endian 32-bit integers, padded to ``capacity`` unless the length is a power of two. Each segment in
    ``pieces`` has a ``doc_id``, its ``start`` in the document, its ``length``, the document's ``doc_tokens`` and its
    ``offset`` in the sequence.

    Only documents that exceed the capacity are split, into full sequences plus a remainder. Each input row is
    treated as a separate document regardless of its ID; null or empty text is encoded as just ``end_id``. Ties
    between equally full bins go to the most recently updated one. The result depends on row order and partitioning.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError(
            "The capacity and the number of open windows must be at least 1."
        )
    encoder = DocumentEncoder(documents.sparkSession, tokenizer_path, end_id)
    schema = from_arrow_schema(_SEQUENCES)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = pack_best_fit(
            _split_documents(encoder.encode(batches), capacity), capacity, open_windows
        )
        return _to_record_batches(bins, TaskContext.get().partitionId() << 32)

    def merge_leftovers(
        group_key: tuple[pa.Scalar, ...], leftovers: pa.Table
    ) -> pa.Table:
        sorted_segments = sorted(
            _unpack_sequences(leftovers.sort_by("sequence_id")),
            key=attrgetter("length"),
            reverse=True,
        )
        bins = pack_best_fit(sorted_segments, capacity, len(sorted_segments))
        return pa.Table.from_batches(
            _to_record_batches(bins, group_key[0].as_py() << 32 | _MERGED), _SEQUENCES
        )

    packed_df, metrics = materialize_and_measure(
        select_texts(documents).mapInArrow(pack_partition, schema),
        leftovers=F.count_if("leftover"),
    )
    num_groups = max(1, math.ceil(metrics["leftovers"] / _WINDOWS_PER_MERGE))
    leftovers_df = packed_df.where("leftover").withColumn(
        "group", F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
    )
    sequences_df = packed_df.where("NOT leftover").unionByName(
        leftovers_df.groupBy("group").applyInArrow(merge_leftovers, schema)
    )

    length = F.col("length")
    padded_ids = F.rpad(
        "ids",
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    ids = F.when(F.bit_count(length) == 1, F.col("ids")).otherwise(padded_ids)
    return sequences_df.select("sequence_id", length, ids.alias("ids"), "pieces")


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_sequences` output to one row per segment, with ``ids``, ``sequence_id`` and ``padded_length``."""

    def with_ids(segment: Column) -> Column:
        byte_offset, num_bytes = (
            (count * TOKEN_ID_DTYPE.itemsize).cast("int")
            for count in (segment.offset, segment.length)
        )
        return segment.withField("ids", F.substring("ids", byte_offset + 1, num_bytes))

    padded_length = (
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("padded_length")
    )
    segments_df = sequences.select(
        "sequence_id", padded_length, F.transform("pieces", with_ids).alias("pieces")
    )
    return segments_df.select("sequence_id", "padded_length", F.inline_outer("pieces"))


def pack_best_fit(
    pieces: Iterable[DocumentSegment], capacity: int, open_windows: int
) -> Iterator[PackingBin]:
    """Pack segments using best fit, yielding bins as they close and then any open bins, marked as leftover."""
    remaining_capacity = attrgetter("room")
    open_bins: list[PackingBin] = []
    for segment in pieces:
        index = bisect.bisect_left(open_bins, segment.length, key=remaining_capacity)
        packing_bin = (
            open_bins.pop(index) if index < len(open_bins) else PackingBin(capacity)
        )
        packing_bin.pieces.append(segment)
        packing_bin.room -= segment.length
        if packing_bin.room == 0:
            yield packing_bin
            continue
        if len(open_bins) == open_windows:
            yield open_bins.pop(0)
        bisect.insort_left(open_bins, packing_bin, key=remaining_capacity)
    for packing_bin in open_bins:
        packing_bin.leftover = True
        yield packing_bin


def _split_documents(
    blocks: Iterable[tuple[pa.Array, RaggedArray]], capacity: int
) -> Iterator[DocumentSegment]:
    for doc_ids, tokens in blocks:
        for doc_id, doc_offset, doc_tokens in zip(
            doc_ids.to_pylist(), tokens.offsets.tolist(), tokens.lengths.tolist()
        ):
            for start in range(0, doc_tokens, capacity):
                ids = tokens.values[
                    doc_offset + start : doc_offset + min(start + capacity, doc_tokens)
                ]
                yield DocumentSegment(
                    doc_id, start, len(ids), doc_tokens, ids.tobytes()
                )


def _unpack_sequences(sequences: pa.Table) -> Iterator[DocumentSegment]:
    for ids, segments in zip(
        sequences["ids"].to_pylist(), sequences["pieces"].to_pylist()
    ):
        for segment in segments:
            byte_offset = segment.pop("offset") * TOKEN_ID_DTYPE.itemsize
            yield DocumentSegment(
                **segment,
                ids=ids[
                    byte_offset : byte_offset
                    + segment["length"] * TOKEN_ID_DTYPE.itemsize
                ],
            )


def _to_record_batches(
    bins: Iterable[PackingBin], first_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    def to_row(sequence_id: int, packing_bin: PackingBin) -> dict[str, object]:
        *offsets, length = accumulate(
            (segment.length for segment in packing_bin.pieces), initial=0
        )
        return {
            "sequence_id": sequence_id,
            "length": length,
            "ids": b"".join(segment.ids for segment in packing_bin.pieces),
            "pieces": [
                (*segment[:-1], offset)
                for segment, offset in zip(packing_bin.pieces, offsets)
            ],
            "leftover": packing_bin.leftover,
        }

    for batch in batched(enumerate(bins, first_sequence_id), _WINDOWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [to_row(*indexed_bin) for indexed_bin in batch], _SEQUENCES
        )
