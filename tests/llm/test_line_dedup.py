from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise
from os.path import commonprefix

import pytest

from cardmart.llm.corpus import WHITESPACE
from cardmart.llm.line_dedup import remove_repeated_lines
from cardmart.llm.queries import line_dedup
from cardmart.llm.suffix_array import compute_lcp, sort_suffixes
from tests.llm.corpora import collect_by_id, make_corpus, positions_to_spans
from tests.support import tuples

COLUMNS = ("n_lines", "n_removed", "longest_repeat", "spans", "text")


def split_lines(text: str) -> list[str]:
    lines = []
    for line in text.split("\n") if text else []:
        if lines and not line.strip(WHITESPACE):
            line = f"{lines.pop()}\n{line}"
        lines.append(line)
    return lines


def brute_force_line_dedup(
    texts: dict[int, str], min_lines: int = 2, min_chars: int = 50, min_docs: int = 3
) -> dict[int, tuple]:
    stripped_lines = {
        doc_id: [line.strip(WHITESPACE) for line in split_lines(texts[doc_id])]
        for doc_id in sorted(texts)
    }
    suffixes = [
        (lines[start:], doc_id, start)
        for doc_id, lines in stripped_lines.items()
        for start in range(len(lines))
        if lines[start]
    ]
    seen = set()
    removed_positions = defaultdict(set)
    longest_repeat = Counter()
    doc_frequency = Counter(
        line for lines in stripped_lines.values() for line in set(lines)
    )
    for suffix, doc_id, start in suffixes:
        for size in {
            min_lines,
            (
                1
                if len(suffix[0]) >= min_chars or doc_frequency[suffix[0]] >= min_docs
                else min_lines
            ),
        }:
            if len(suffix) >= size:
                if tuple(suffix[:size]) in seen:
                    removed_positions[doc_id].update(range(start, start + size))
                seen.add(tuple(suffix[:size]))
    for neighbors in pairwise(sorted(suffixes)):
        for _, doc_id, _ in neighbors:
            longest_repeat[doc_id] = max(
                longest_repeat[doc_id],
                len(commonprefix([suffix for suffix, _, _ in neighbors])),
            )
    return {
        doc_id: (
            len(stripped_lines[doc_id]),
            len(removed_positions[doc_id]),
            longest_repeat[doc_id],
            positions_to_spans(removed_positions[doc_id]),
            "\n".join(
                line
                for position, line in enumerate(split_lines(text))
                if position not in removed_positions[doc_id]
            ),
        )
        for doc_id, text in texts.items()
    }


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_by_id(
        line_dedup(spark, sample_dir), *COLUMNS
    ) == brute_force_line_dedup(sample_texts)


def test_handles_edge_cases(odd):
    assert collect_by_id(
        remove_repeated_lines(odd.docs), *COLUMNS
    ) == brute_force_line_dedup(odd.texts)


def test_deduplicates_short_lines_only_when_min_docs_is_reached(spark):
    pages = {
        doc_id: f"page {doc_id}" + "\nBack to top" * (doc_id % 3 == 0)
        for doc_id in range(60)
    }
    at_threshold = {100: "Ad\nfirst", 101: "second\n Ad\nthird", 102: "Ad"}
    below_threshold = {200: "Yes.\nfourth\nYes.\nfifth\nYes.", 201: "sixth\nYes."}
    deduped = collect_by_id(
        remove_repeated_lines(
            make_corpus(spark, (pages | at_threshold | below_threshold).items()).docs
        ),
        "text",
    )
    assert [deduped[doc_id] for doc_id in pages] == [
        pages[0],
        *(f"page {doc_id}" for doc_id in range(1, 60)),
    ]
    assert [deduped[doc_id] for doc_id in at_threshold] == [
        "Ad\nfirst",
        "second\nthird",
        "",
    ]
    assert {doc_id: deduped[doc_id] for doc_id in below_threshold} == below_threshold


# No line appears in 1,000 documents, so with min_docs=1000 only min_lines and min_chars trigger removal.
@pytest.mark.parametrize("min_docs", [50, 1000])
def test_handles_overlapping_repeats_and_skewed_line_frequency(
    spark, as_if_large, min_docs
):
    rng = random.Random(0)
    lines = ["a", " a\r", "b", "c", "", "a long line", "d", "e"]
    texts = [
        "\n".join(rng.choices(lines, [6, 2, 3, 2, 1, 1, 1, 1], k=rng.randrange(8)))
        for _ in range(120)
    ]
    corpus = make_corpus(
        spark, enumerate(["x\ny\n\nz\nend", "start\nx\ny\nz\nx\ny", *texts])
    )
    deduped = collect_by_id(
        remove_repeated_lines(
            corpus.docs, min_lines=3, min_chars=10, min_docs=min_docs
        ),
        *COLUMNS,
    )
    assert deduped[0] == (4, 0, 3, [], "x\ny\n\nz\nend")
    assert deduped[1] == (6, 3, 3, [{"start": 1, "end": 4}], "start\nx\ny")
    assert deduped == brute_force_line_dedup(
        corpus.texts, min_lines=3, min_chars=10, min_docs=min_docs
    )


def test_suffix_array_matches_naive_sort(spark):
    rng = random.Random(0)
    sequences = [
        [0] * 21,
        [0, 1] * 9,
        *(rng.choices([0, 1, 2], [5, 2, 1], k=size % 25) for size in range(60)),
    ]
    # Each document holds two sequences, separated by a gap in positions.
    suffixes = [
        (sequence[start:], sequence_index // 2, sequence_index % 2 * 100 + start)
        for sequence_index, sequence in enumerate(sequences)
        for start in range(len(sequence))
    ]
    rows = [(doc_id, position, suffix[0]) for suffix, doc_id, position in suffixes]
    suffix_array_df = compute_lcp(
        sort_suffixes(
            spark.createDataFrame(rows, "doc_id long, position int, symbol long")
        )
    )

    suffix_counts = Counter(tuple(suffix) for suffix, _, _ in suffixes)
    rank_by_symbol = Counter()
    expected = []
    for (previous, _, _), (suffix, doc_id, position) in pairwise(
        [([], 0, 0), *sorted(suffixes)]
    ):
        if suffix != previous:
            first_occurrence = {"doc_id": doc_id, "position": position}
            lcp = len(commonprefix([previous, suffix]))
            expected.append(
                (
                    suffix[0],
                    rank_by_symbol[suffix[0]],
                    suffix_counts[tuple(suffix)],
                    len(suffix),
                    first_occurrence,
                    lcp,
                )
            )
        rank_by_symbol[suffix[0]] += 1
    assert tuples(suffix_array_df.orderBy("symbol", "rank")) == expected
