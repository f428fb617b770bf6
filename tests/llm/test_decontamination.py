from __future__ import annotations

import random
import re

import pytest

from cardmart.llm import phrase_index
from cardmart.llm.decontamination import find_contamination
from cardmart.llm.phrase_index import PhraseIndex
from cardmart.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    generate_text,
    positions_to_spans,
    run_reference_sql,
)
from tests.support import assert_same_rows, assert_same_table

BENCHMARK_ITEMS = [
    (1, generate_text(1, 15).upper().replace(" ", ", ")),
    (1, "one"),
    (20, "ONE!"),
    (20, "ONE!"),
    (3, "École"),
    (4, "école"),
    (5, "ha " * 12),
    (6, " ".join(generate_text(2, 40_000).split()[-11:])),
    (7, None),
    (8, "?!"),
    (9, "two words and more"),
    (None, "true text"),
]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        for ngram in filter(
            None,
            (
                tokenize(item_text)[start : start + 10]
                for start in range(max(len(tokenize(item_text)) - 9, 1))
            ),
        ):
            for start in (
                start
                for start in range(len(words))
                if words[start : start + len(ngram)] == ngram
            ):
                matched_positions.update(range(start, start + len(ngram)))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        positions_to_spans(matched_positions),
        sorted(matched_item_ids - {None}),
    )


def find_earliest_match_end(
    words: list[str], start: int, phrase: list[str], slop: int
) -> int | None:
    remaining_terms = list(phrase)
    for position in range(start, min(start + len(phrase) + slop, len(words))):
        if words[start] == phrase[0] and words[position] == remaining_terms[0]:
            del remaining_terms[0]
            if not remaining_terms:
                return position + 1
    return None


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        benchmark_contamination(spark, sample_dir),
        run_reference_sql(sample_dir, "contaminated_words"),
    )


def test_handles_edge_cases(spark, odd):
    result_df = find_contamination(
        odd.docs, spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )
    expected = {
        doc_id: brute_force_contamination(text) for doc_id, text in odd.texts.items()
    }
    assert collect_by_id(result_df, "n_words", "n_hit", "spans", "item_ids") == expected


def test_empty_benchmark_produces_no_matches(spark):
    benchmark_df = spark.createDataFrame([], "item_id long, text string")
    result_df = find_contamination(make_corpus(spark, [(1, "a b")]).docs, benchmark_df)
    assert collect_by_id(result_df, "n_words", "n_hit", "spans", "item_ids") == {
        1: (2, 0, [], [])
    }


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_without_broadcasts(
    spark, tmp_path, monkeypatch, as_if_large, slop
):
    monkeypatch.setattr(phrase_index, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(phrase_index, "MAX_BROADCAST_DOCUMENTS", 0)
    rng = random.Random(slop)
    tokenized_docs = [
        rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=40) for _ in range(30)
    ]
    phrases = {
        " ".join(rng.choices("aabbcdefg", k=rng.randint(1, 5))) for _ in range(60)
    }
    index = PhraseIndex.build(
        make_corpus(spark, enumerate(map(" ".join, tokenized_docs))).docs,
        str(tmp_path / "index"),
    )
    expected = [
        (phrase, doc_id, start, end)
        for phrase in phrases
        for doc_id, words in enumerate(tokenized_docs)
        for start in range(len(words))
        if (end := find_earliest_match_end(words, start, phrase.split(), slop))
    ]
    assert_same_rows(
        index.search(spark.createDataFrame(zip(phrases), "phrase string"), slop),
        expected,
    )
