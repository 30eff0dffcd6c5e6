import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.text_blocks import split_batches, tokenize_lowercase, xxh64
from tests.llm.support import split_words


def test_xxh64_matches_reference_across_input_lengths():
    data = np.random.default_rng(0).integers(256, size=200, dtype=np.uint8)
    spans = [
        (start, start + length)
        for length in range(70)
        for start in (0, 3, 200 - length)
    ]
    hashes = xxh64(data, *np.array(spans).T, seed=42)
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(data[start:end].tobytes(), 42) for start, end in spans
    ]


@settings(deadline=None)
@given(st.lists(st.text("aZ É\t\n\x0b\r\x1c\x00", max_size=12), max_size=6))
def test_tokenize_matches_reference_and_normalizes_whitespace(texts):
    words = tokenize_lowercase(pa.array(["cut off", *texts], pa.string())[1:])
    for text, start, end in zip(texts, words.offsets, words.offsets[1:]):
        assert end - start == len(split_words(text))
        if end > start:
            assert words.data[
                words.starts[start] : words.ends[end - 1]
            ].tobytes() == b" ".join(split_words(text))


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), max_size=20))
def test_split_batches_preserves_rows_and_limits_block_size(lengths):
    batch = pa.record_batch(
        {"text": pa.array(["x" * length for length in lengths], pa.string())}
    )
    blocks = [
        list(map(len, block["text"].to_pylist()))
        for block in split_batches([batch], 16)
    ]
    assert [length for block in blocks for length in block] == lengths
    assert all(block and sum(block[:-1]) <= 16 for block in blocks)
