from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm import vocabulary
from cardmart.llm.corpus import WHITESPACE
from cardmart.llm.queries import END_ID, TRAINING_TOKENIZER, get_tokenizer_path
from tests.llm.corpora import UNUSUAL_CHARACTERS, generate_text

FRAGMENTS = [
    *WHITESPACE,
    *UNUSUAL_CHARACTERS,
    *"'.!1",
    "'s",
    "The",
    "x" * 50,
    "<|endoftext|>",
    vocabulary.WORD_MARKER,
]


@pytest.fixture(scope="module")
def encode():
    encoder = vocabulary.Encoder(
        Path(get_tokenizer_path(TRAINING_TOKENIZER)).read_bytes()
    )
    assert encoder.by_word

    def encode_texts(texts: list[str]) -> list[list[int]]:
        ids, offsets = encoder.encode(pa.array(texts), END_ID)
        return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]

    return encode_texts


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_level_encoding_matches_full_text_encoding(encode, token_ids, texts):
    assert encode(texts) == list(map(token_ids, texts))


def test_word_cache_eviction_does_not_change_token_ids(encode, token_ids, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_TABLE_BYTES", 2000)
    for seed in range(4):
        text = f"{generate_text(seed, 400, vocabulary=500)} {vocabulary.WORD_MARKER}"
        assert encode([text]) == [token_ids(text)]


def test_hash_collisions_do_not_change_token_ids(encode, token_ids, monkeypatch):
    monkeypatch.setattr(vocabulary, "_BYTE_WEIGHTS", np.ones(1, np.uint64))
    for text in ("listen silent", "enlist silent tinsel listen"):
        assert encode([text]) == [token_ids(text)]
