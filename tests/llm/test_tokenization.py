from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from rollbook.llm.tokenization import CachingWordEncoder, resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000.,'!~_1aZéİΣß\u0301한漢😀",
    "  ",
    "~ ",
    "'s",
    "'ll",
    "the",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[CachingWordEncoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return CachingWordEncoder(tokenizer_json, max_bytes=5_000), Tokenizer.from_str(
        tokenizer_json
    )


def encode_token_ids(encoder: CachingWordEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    assert encoder.cuts_words
    assert encode_token_ids(encoder, texts) == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_splitting_is_disabled_for_incompatible_tokenizer():
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = CachingWordEncoder(reference_tokenizer.to_str())
    assert not encoder.cuts_words
    assert encode_token_ids(encoder, ["So, it is.\nYes"]) == [
        reference_tokenizer.encode("So, it is.\nYes").ids
    ]
