"""Batch tokenization using a tokenizer file from the ``tokenizers`` library.

Most tokenizers never merge across word boundaries, so a text's token IDs are the concatenation of its words' IDs.
Each distinct word then needs encoding only once per worker, which is many times faster than encoding full texts.
"""

import functools
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from rollbook.llm.text_blocks import (
    RaggedArray,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)
from rollbook.llm.workers import ship_library

TOKEN_ID_DTYPE = np.dtype("<u4")

_BLOCK_BYTES = 6 << 20
_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_TEXT = 64
# Sentinel token appended to each word. It contains a word boundary, so it never occurs within a word.
_SEPARATOR = "~ "
# Covers every type of word boundary, next to input that tokenizers treat specially.
_PROBE_TEXT = "The cat's mat, isn't it?\nIn the U.S.A.: e.g. 1,234.5 km;  (so) on!\n\n\tÉté à l'eau. 한국어 글 \nof the end.\n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class DocumentEncoder:
    """Encodes documents on executors, appending ``end_id`` to each text and adding no other special tokens.

    The tokenizer file, whose size is independent of the data, is broadcast so executors don't need a local copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        ship_library(spark)
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield ``doc_id`` values and token IDs for a few megabytes of ``text`` at a time, preserving input order."""
        encoder = _get_word_encoder(self._definition.value)
        for block in split_batches(batches, _BLOCK_BYTES):
            ids, offsets = encoder.encode(block["text"])
            yield block["doc_id"], RaggedArray(
                np.insert(ids, offsets[1:], self._end_id),
                offsets + np.arange(len(offsets)),
            )


class CachingWordEncoder:
    """Produces the same token IDs as the underlying tokenizer, using a per-word cache of up to ``max_bytes``.

    Falls back to encoding full texts if per-word and full-text encoding disagree on a probe text.
    """

    def __init__(self, definition: str, max_bytes: int = _MAX_CACHE_BYTES):
        self._word_tokenizer = _load_tokenizer(definition)
        self._word_tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = RaggedArray(np.zeros(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64))
        probe = pa.array([_PROBE_TEXT])
        encode_full_texts = functools.partial(
            _encode_texts, _load_tokenizer(definition)
        )
        self.cuts_words = np.array_equal(
            self._word_by_word(probe).values, encode_full_texts(probe).values
        )
        self._whole = None if self.cuts_words else encode_full_texts

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text."""
        return self._word_by_word(texts) if self.cuts_words else self._whole(texts)

    def _word_by_word(self, texts: pa.Array) -> RaggedArray:
        data, text_offsets = utf8_bytes(texts)
        is_boundary = _mark_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = RaggedArray(data, word_offsets).to_binary().dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._ids.offsets[cache_indices]
        lengths = (self._ids.offsets[cache_indices + 1] - starts)[word_indices]
        ids = self._ids.values[concat_ranges(starts[word_indices], lengths)]
        self._forget_surplus()
        return RaggedArray(
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        ids, offsets = self._encode_words(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = RaggedArray(
            np.concatenate([self._ids.values, ids]),
            np.concatenate([self._ids.offsets, offsets[1:] + len(self._ids.values)]),
        )
        return cache_indices

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words in concatenated groups to amortize the tokenizer's per-text overhead."""
        group_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_TEXT), len(words)
        ).astype(np.int32)
        delimited_words = pc.binary_join_element_wise(words, b"", _SEPARATOR.encode())
        ids = _encode_texts(
            self._word_tokenizer,
            pc.binary_join(
                pa.ListArray.from_arrays(group_offsets, delimited_words), b""
            ),
        ).values
        separator_indices = np.flatnonzero(
            ids == self._word_tokenizer.token_to_id(_SEPARATOR)
        )
        return RaggedArray(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(words))),
        )

    def _forget_surplus(self) -> None:
        """Evict entries until the cache fits its size limit, newest first because frequent words are cached early."""
        while (
            self._words.nbytes + self._ids.values.nbytes + 8 * len(self._words)
            > self._max_bytes
        ):
            new_size = len(self._words) * 3 // 4
            self._words = self._words.slice(0, new_size)
            self._ids = RaggedArray(
                self._ids.values[: self._ids.offsets[new_size]],
                self._ids.offsets[: new_size + 1],
            )


@functools.lru_cache(maxsize=1)
def _get_word_encoder(definition: str) -> CachingWordEncoder:
    """Return the encoder shared by all tasks on this Python worker.

    Tokenizer parallelism is disabled by default because there is already one worker per core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingWordEncoder(definition)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    rows = [np.zeros(0, TOKEN_ID_DTYPE)]
    for text in texts.cast(pa.binary()).to_pylist():
        (encoding,) = tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        rows.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
    return RaggedArray(np.concatenate(rows), np.cumsum([len(row) for row in rows]))


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark each space or newline after a visible character, and each period or comma after an ASCII letter.

    A non-ASCII character is known not to be whitespace if its UTF-8 lead byte is in C3-DF or E4-EF.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_visible[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    lowercased = data[:-1] | 0x20
    next_bytes = data[1:]
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return is_boundary
