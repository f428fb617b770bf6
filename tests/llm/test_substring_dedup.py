from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardmart.llm import parcels
from cardmart.llm.queries import substring_dedup
from cardmart.llm.substring_dedup import (
    HASH_BASE,
    WINDOW_DTYPE,
    remove_repeated_passages,
    compute_rolling_hashes,
)
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    generate_text,
    positions_to_spans,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_table


def brute_force_substring_dedup(texts: dict[int, str], width: int) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result[doc_id] = (
            len(words),
            len(removed_positions),
            positions_to_spans(removed_positions),
            retained_words,
        )
    return result


def collect_dedup_results(deduped_df) -> dict[int, tuple]:
    rows = collect_by_id(deduped_df, "n_words", "n_removed", "spans", "text")
    return {
        doc_id: (*values, split_words(text)) for doc_id, (*values, text) in rows.items()
    }


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        substring_dedup(spark, sample_dir),
        run_reference_sql(sample_dir, "words_outside_repeats"),
    )


def test_handles_edge_cases(odd, small_batches):
    assert collect_dedup_results(
        remove_repeated_passages(odd.docs, group_bytes=10_000)
    ) == brute_force_substring_dedup(odd.texts, 20)


@pytest.mark.parametrize(("width", "fan_out"), [(1, 4096), (4, 4096), (5, 3)])
def test_removes_overlapping_repeats_across_groups_and_shuffle_rounds(
    spark, monkeypatch, small_batches, width, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    rows = [
        (i * 37 % 151, generate_text(i % 100, i % 50, vocabulary=5)) for i in range(150)
    ]
    docs_df, texts = make_corpus(spark, rows)
    assert collect_dedup_results(
        remove_repeated_passages(docs_df, width, group_bytes=500)
    ) == brute_force_substring_dedup(texts, width)


def test_preserves_whitespace_in_retained_text(spark):
    docs_df, _ = make_corpus(
        spark, [(1, "a b c"), (2, " é\n\na  b\nc\ty  z\n"), (3, "a a a a")]
    )
    assert collect_by_id(remove_repeated_passages(docs_df, 3), "text") == {
        1: "a b c",
        2: " é\n\ny  z\n",
        3: "a ",
    }


def test_rolling_hashes_match_direct_polynomial_evaluation():
    values = np.random.default_rng(0).integers(0, 2**64, 50, dtype=np.uint64)
    windows = [values[start : start + 7].tolist() for start in range(44)]
    expected = [
        sum(value * HASH_BASE**power for power, value in enumerate(reversed(window)))
        % 2**64
        for window in windows
    ]
    assert compute_rolling_hashes(values, 7).tolist() == expected


def test_shuffle_fan_out_is_bounded_for_large_group_counts():
    route = parcels.ShuffleRoute.to(1_000_000, WINDOW_DTYPE)
    records = np.zeros(20_000, WINDOW_DTYPE)
    records["address"] = np.random.default_rng(0).integers(
        0, route.groups, len(records)
    )
    shuffle_batches = pa.table(route.send(records, origin=123_456))
    assert route.groups >= 1_000_000 and len(shuffle_batches) <= 1000
    assert Counter(route.receive(shuffle_batches).tolist()) == Counter(records.tolist())
