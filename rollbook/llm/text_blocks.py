"""Vectorized text processing on flat NumPy arrays, so tasks handle millions of words without per-word objects."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The five primes of the XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32
_SPANS_IN_CACHE = 1 << 15


class RaggedArray(NamedTuple):
    """Variable-length rows: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_binary(self) -> pa.Array:
        """Return the rows as an Arrow binary array without copying the values."""
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        ).cast(pa.binary())


class WordSpans(NamedTuple):
    """Word j is ``data[starts[j]:ends[j]]``, and text i contains words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text. The input must not contain nulls."""
    _, offsets_buffer, data_buffer = (texts := texts.cast(pa.large_binary())).buffers()
    if not len(texts) or data_buffer is None:
        return RaggedArray(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of at most ``size`` bytes of ``text``, not counting each slice's last row."""
    for batch in filter(len, batches):
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // size) + 1)
        for start, stop in pairwise(np.unique(np.searchsorted(offsets, split_points))):
            yield batch.slice(start, stop - start)


def tokenize_lowercase(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing ASCII letters and collapsing whitespace runs to a single space."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    data = data.copy()
    data[(data >= 0x09) & (data <= 0x0D)] = 0x20
    is_space = data == 0x20
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    data = np.delete(data, extra_spaces)
    offsets = offsets - np.searchsorted(extra_spaces, offsets)

    in_word = data != 0x20
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the XXH64 hash of each ``data[start:end]``. Short spans are vectorized to avoid per-call overhead."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    long_indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    lengths[long_indices] = 0
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _SPANS_IN_CACHE):
        chunk = slice(chunk_start, chunk_start + _SPANS_IN_CACHE)
        hashes[chunk] = _short_xxh64(
            uint64_view, starts[chunk], lengths[chunk].astype(np.uint8), seed
        )
    byte_view = memoryview(padded)
    long_spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.array(
        [
            xxhash.xxh64_intdigest(byte_view[start:end], seed)
            for start, end in long_spans
        ],
        np.uint64,
    )
    return hashes


def _short_xxh64(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    state = lengths + (_P5 + np.uint64(seed))
    for offset in (0, 8, 16):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(uint64_view[starts[rows] + offset] * _P2, 31) * _P1
        state[rows] = _rotate_left(state[rows] ^ lane, 27) * _P1 + _P4
    tail = uint64_view[starts + (lengths & 24)]
    rows = np.flatnonzero(lengths & 4 > 0)
    state[rows] = (
        _rotate_left(state[rows] ^ (tail[rows] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    )
    tail >>= (lengths & 4) * 8
    for offset in (0, 1, 2):
        rows = np.flatnonzero(lengths & 3 > offset)
        state[rows] = (
            _rotate_left(state[rows] ^ (tail[rows] >> 8 * offset & 0xFF) * _P5, 11)
            * _P1
        )
    return avalanche(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 finalizer, a 64-bit permutation in which each output bit depends on every input bit."""
    values = (values ^ values >> 33) * _P2
    values = (values ^ values >> 29) * _P3
    return values ^ values >> 32
