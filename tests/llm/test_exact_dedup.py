from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from cardmart.llm.exact_dedup import exact_duplicate_groups
from cardmart.llm.queries import exact_dedup
from tests.llm.corpora import make_corpus, run_reference_sql, split_words
from tests.support import assert_same_rows, assert_same_table


def brute_force_dedup(texts: dict[int, str]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id]), doc_id)):
        groups["".join(split_words(texts[doc_id]))].append(doc_id)
    return [
        (
            doc_id,
            doc_ids[0],
            len(doc_ids),
            doc_id == doc_ids[0],
            sha256(content.encode()).hexdigest(),
        )
        for content, doc_ids in groups.items()
        for doc_id in doc_ids
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        exact_dedup(spark, sample_dir),
        run_reference_sql(sample_dir, "exact_duplicate_groups"),
    )


def test_handles_edge_cases(odd):
    assert_same_rows(
        exact_duplicate_groups(odd.docs, block_bytes=40_000),
        brute_force_dedup(odd.texts),
    )


def test_handles_shared_blocks_and_skewed_group(spark, as_if_large):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a é", [12, 3, 1], k=rng.randrange(14))) for _ in range(800)
    ]
    corpus = make_corpus(spark, enumerate(texts + ["the same text"] * 400))
    assert_same_rows(
        exact_duplicate_groups(corpus.docs, block_bytes=3),
        brute_force_dedup(corpus.texts),
    )


def test_hash_collisions_do_not_affect_groups(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: pmod(F.hash(*columns), lit(2)).cast("long")
    )
    corpus = make_corpus(
        spark, [(doc_id, f"{doc_id % 300:04d}") for doc_id in range(500)]
    )
    assert_same_rows(
        exact_duplicate_groups(corpus.docs, block_bytes=2),
        brute_force_dedup(corpus.texts),
    )
