import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from rollbook.llm.pair_grammar import compress
from rollbook.llm.queries import stored_token_ids
from rollbook.llm.token_store import read_documents, read_range, write_token_store
from rollbook.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    make_documents,
    reference_token_ids,
    edge_case_rows,
    read_parquet_rows,
)
from tests.support import assert_rows, assert_same_rows

TOKENIZER = "byte_bpe_50k.json"
REPEATS = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=4), st.integers(1, 25)
    ),
    max_size=8,
)


@settings(max_examples=300, deadline=None)
@given(REPEATS, st.data())
def test_grammar_round_trips_any_range(repeats, data):
    ids = [token_id for phrase, count in repeats for token_id in phrase * count]
    grammar = compress(np.array(ids, "<u4"))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand().tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_compress_builds_nested_rules():
    grammar = compress(np.array([7, 8, 9] * 64, "<u4"))
    assert grammar.rules.tolist() == [[0, 1], [3, 2], [4, 4], [5, 5], [6, 6]]
    assert grammar.rule_lengths.tolist() == [2, 3, 6, 12, 24]
    assert grammar.sequence.tolist() == [7] * 8


@pytest.mark.parametrize(("distinct", "symbol_bytes"), [(49_000, 2), (70_000, 4)])
def test_large_alphabets_exhaust_symbol_space_or_widen_dtype(distinct, symbol_bytes):
    ids = np.tile(np.random.default_rng(0).permutation(distinct).astype("<u4"), 6)
    grammar = compress(ids)
    assert grammar.sequence.itemsize == symbol_bytes and len(
        grammar.sequence
    ) < 0.7 * len(ids)
    assert np.array_equal(grammar.expand(), ids)


def test_store_keeps_all_rows_sorted_and_supports_range_reads(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    rows = edge_case_rows()
    path = str(tmp_path / "store")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    write_token_store(make_documents(spark, rows), path, tokenizer_path, end_id=2)

    stored_rows = read_documents(spark, path).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    doc_ids, texts = zip(*rows)
    assert_same_rows(
        zip((row.doc_id for row in stored_rows), ids),
        zip(doc_ids, reference_token_ids(tokenizer_path, texts, 2)),
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )

    token_stream = [token_id for document in ids for token_id in document]
    for start, stop in [
        (0, 1),
        (100, len(token_stream) - 100),
        (5_000, 5_010),
        (7, 7),
        (len(token_stream), len(token_stream) + 5),
    ]:
        chunks = sorted(read_range(spark, path, start, stop).collect())
        assert (
            np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
            == token_stream[start:stop]
        )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(
        make_documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
    )
    assert read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            make_documents(spark, [(1, "a")]),
            str(tmp_path),
            resolve_tokenizer_path(TOKENIZER),
            end_id=2,
        )


def test_query_matches_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(*sorted(read_parquet_rows(small_dir)))
    ids = reference_token_ids(resolve_tokenizer_path(TOKENIZER), texts, end_id=2)
    checksums = (zlib.crc32(np.array(document, "<u4")) for document in ids)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_rows(stored_token_ids(spark, small_dir), expected)
