import zlib
from itertools import accumulate

import numpy as np

from rollbook.llm import packing
from rollbook.llm.packing import DocumentSegment, pack_best_fit, pack_sequences
from rollbook.llm.queries import packed_pieces
from rollbook.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    make_documents,
    reference_token_ids,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_same_rows

TOKENIZER = "word_bpe_49k.json"


def expected_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    encoded = reference_token_ids(
        resolve_tokenizer_path(TOKENIZER), [text for _, text in rows], end_id=1
    )
    return [
        (doc_id, start, len(ids), ids[start : start + capacity])
        for (doc_id, _), ids in zip(rows, encoded)
        for start in range(0, len(ids), capacity)
    ]


def test_best_fit_picks_tightest_window_and_evicts_fullest():
    segments = [
        DocumentSegment(0, 0, length, length, b"") for length in (5, 7, 2, 10, 6, 4, 1)
    ]
    windows = [
        ([segment.length for segment in window.pieces], window.leftover)
        for window in pack_best_fit(segments, 10, 2)
    ]
    assert windows == [([10], False), ([7, 2], False), ([6, 4], False), ([5, 1], True)]


def test_every_token_is_packed_once_and_sequences_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "_WINDOWS_PER_MERGE", 4)
    rows = edge_case_rows() + [(100 + n, generate_text(n, n)) for n in range(70)]
    documents = make_documents(spark, rows).repartition(4)
    packed = pack_sequences(
        documents,
        resolve_tokenizer_path(TOKENIZER),
        end_id=1,
        pad_id=7,
        capacity=96,
        open_windows=3,
    )
    sequences, segments = packed.collect(), []
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offsets = list(
            accumulate((segment.length for segment in sequence.pieces), initial=0)
        )
        assert offsets == [
            *(segment.offset for segment in sequence.pieces),
            sequence.length,
        ]
        assert len(ids) == (sequence.length if sequence.length.bit_count() == 1 else 96)
        assert set(ids[sequence.length :]) <= {7}
        segments += [
            (s.doc_id, s.start, s.doc_tokens, ids[s.offset : s.offset + s.length])
            for s in sequence.pieces
        ]
    assert_same_rows(segments, expected_chunks(rows, 96))


def test_partial_windows_merge_across_tasks_and_power_of_two_length_is_not_padded(
    spark,
):
    documents = make_documents(spark, [(n, None) for n in range(8)]).repartition(4)
    (sequence,) = pack_sequences(
        documents, resolve_tokenizer_path(TOKENIZER), end_id=1
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [1] * 8


def test_empty_input_produces_no_sequences(spark):
    assert pack_sequences(
        make_documents(spark, []), resolve_tokenizer_path(TOKENIZER), end_id=1
    ).isEmpty()


def test_query_returns_packed_segments_with_low_padding_overhead(spark, medium_dir):
    segments = packed_pieces(spark, medium_dir).collect()
    assert_same_rows(
        [
            (
                segment.doc_id,
                segment.start,
                segment.doc_tokens,
                segment.length,
                segment.ids_crc32,
            )
            for segment in segments
        ],
        [
            (*metadata, len(ids), zlib.crc32(np.array(ids, "<u4")))
            for *metadata, ids in expected_chunks(read_parquet_rows(medium_dir), 2048)
        ],
    )
    assert sum(segment.length for segment in segments) > 0.98 * 2048 * len(
        {segment.sequence_id for segment in segments}
    )
