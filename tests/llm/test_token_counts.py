from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardmart.llm.queries import COUNTING_MODEL, token_counts, get_tokenizer_path
from cardmart.llm.token_counts import StateMaps, TokenCounter, count_tokens, prefix_scan
from tests.llm.corpora import collect_by_id

FRAGMENTS = [
    *"aeinst -=*.\n▁é漢🙂0",
    " " * 7,
    "the",
    "tion",
    "ing",
    "inter",
    "----",
    "====",
    "<s>",
    "characteristics",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(COUNTING_MODEL))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(Path(get_tokenizer_path(COUNTING_MODEL)).read_bytes())


def count_tokens_per_text(
    counter: TokenCounter, texts: list[str], chunk_chars: int
) -> list[int]:
    cumulative_counts, offsets = counter.running_counts(texts, chunk_chars)
    return cumulative_counts[offsets[1:] - 1].tolist()


def test_sample_counts_match_sentencepiece(spark, sample_dir, sample_texts, library):
    expected_sizes = {
        doc_id: (len(text.encode()), len(library.encode(text)))
        for doc_id, text in sample_texts.items()
    }
    actual = collect_by_id(
        token_counts(spark, sample_dir), "n_bytes", "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (*size, size[1] > 4096) for doc_id, size in expected_sizes.items()
    }


def test_handles_edge_cases(odd, library, small_batches):
    actual = collect_by_id(
        count_tokens(odd.docs, get_tokenizer_path(COUNTING_MODEL)),
        "n_bytes",
        "n_tokens",
    )
    assert actual == {
        doc_id: (len(text.encode()), len(library.encode(text)))
        for doc_id, text in odd.texts.items()
    }


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1),
    st.integers(1, 50),
)
def test_counts_are_independent_of_chunk_boundaries(
    counter, library, texts, chunk_chars
):
    assert count_tokens_per_text(counter, texts, chunk_chars) == [
        len(library.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("unit", [" ", "a", "-", "=", "ab", "tion", " \n"])
@pytest.mark.parametrize("chunk_chars", [7, 16, 1000])
def test_state_propagates_across_long_repeated_runs(
    counter, library, unit, chunk_chars
):
    texts = [f"x{unit * repeats}y" for repeats in (4999, 5000, 5003)]
    assert count_tokens_per_text(counter, texts, chunk_chars) == [
        len(library.encode(text)) for text in texts
    ]


def test_transducer_resets_after_exceeding_max_transitions(
    counter, library, monkeypatch
):
    monkeypatch.setattr("cardmart.llm.transducer.MAX_TRANSITIONS", 10)
    for text in ("the first of these texts", "and then another one"):
        assert count_tokens_per_text(counter, [text], 5) == [len(library.encode(text))]


def test_prefix_scan_matches_sequential_composition():
    state_maps = StateMaps(*np.random.default_rng(0).integers(0, 4, (2, 37, 4)))
    states = list(
        accumulate(
            state_maps.exits, lambda state, exit_states: exit_states[state], initial=0
        )
    )
    prefix_maps = prefix_scan(state_maps, np.arange(37))
    assert prefix_maps.exits[:, 0].tolist() == states[1:]
    assert prefix_maps.counts[:, 0].tolist() == list(
        accumulate(row[state] for row, state in zip(state_maps.counts, states))
    )
