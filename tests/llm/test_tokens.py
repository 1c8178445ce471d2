from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from starload.llm import tokens
from starload.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from starload.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.corpus import generate_text

FRAGMENTS = [
    *" \n\r\t.,;!?'sS1aé東Σ\x00\x1c\x7f\x85 ̸́   　😀",
    "the",
    "'ll",
    "<|endoftext|>",
]


def assert_matches_tokenizer(
    tokenizer: Tokenizer, encoder: Encoder, texts: list[str | None]
):
    token_ids, token_counts = encoder.encode(pa.array(texts, pa.string()), 2)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(token_counts))[:-1]
    ] == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, FILE_TOKENIZER])
def test_split_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_bytes()
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    assert encoder.cuts_texts

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
        )
    )
    def check_encoding(texts):
        assert_matches_tokenizer(tokenizer, encoder, texts)

    check_encoding()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("_")
    assert_matches_tokenizer(
        tokenizer,
        Encoder(tokenizer.to_str().encode()),
        [generate_text(1, 20), "", generate_text(2, 20)],
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_REMEMBERED_BYTES", 2000)
    tokenizer_json = Path(get_tokenizer_path(PACKING_TOKENIZER)).read_bytes()
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    for seed in (1, 2, 1, 1, 3):
        assert_matches_tokenizer(
            tokenizer, encoder, [generate_text(seed, 100), generate_text(0, 10)]
        )
