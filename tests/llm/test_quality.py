from __future__ import annotations

import random
from statistics import mean

import pytest

from cardmart.llm.quality import TrainingConfig, score_documents
from cardmart.llm.queries import read_quality_labels, read_table
from tests.llm.corpora import collect_by_id, make_corpus, generate_text

QUALITY_LABEL_SCHEMA = "doc_id long, poor boolean"
SHORT_TRAINING = TrainingConfig(exchanges=1)


def test_accuracy_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_quality_labels(spark, data_dir)
    scores_df = score_documents(
        read_table(spark, data_dir, "documents"), labels_df.where("doc_id % 4 != 0")
    )
    held_out = scores_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id").collect()
    assert (
        mean((row.low_quality_score > 0.5) == row.low_quality for row in held_out)
        > 0.99
    )
    assert (
        mean(row.keep for row in held_out if not (row.low_quality or row.toxic)) > 0.99
    )
    assert mean(row.keep for row in held_out if row.toxic) < 0.1
    assert mean((row.toxic_score - row.toxic) ** 2 for row in held_out) < 0.02


def test_co_training_learns_patterns_absent_from_labeled_data(spark):
    """Low-quality training pages share a source and use one of two vocabularies. Only the first is labeled."""
    rng = random.Random(0)

    def make_page(word_prefix: str, source: str) -> tuple[str, str]:
        vocab_size = 30 if source == "farm" or word_prefix == "junk" else 10**6
        pairs = [
            f"word{rng.randrange(30)} {word_prefix}{rng.randrange(vocab_size):06d}"
            for _ in range(20)
        ]
        return " ".join(pairs), source

    labeled = [
        make_page("spam", "farm") if i % 3 == 0 else make_page("word", "news")
        for i in range(400)
    ]
    unlabeled = [
        make_page("junk", "farm") if i % 3 == 0 else make_page("word", "news")
        for i in range(600)
    ]
    new_source_pages = [
        make_page(word_prefix, "blog") for word_prefix in ["junk"] * 10 + ["word"] * 10
    ]
    rows = [
        (doc_id, *values)
        for doc_id, values in enumerate(labeled + unlabeled + new_source_pages)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels_df = spark.createDataFrame(
        [(doc_id, source == "farm") for doc_id, _, source in rows[:400]],
        QUALITY_LABEL_SCHEMA,
    )

    def predict_keep_flags(co_training_rounds: int) -> list[bool]:
        scores = collect_by_id(
            score_documents(
                docs_df,
                labels_df,
                training=TrainingConfig(exchanges=co_training_rounds),
            ),
            "poor_content",
        )
        return [scores[doc_id] < 0.5 for doc_id in range(1000, 1020)]

    assert predict_keep_flags(co_training_rounds=0) == [True] * 20
    assert predict_keep_flags(co_training_rounds=2) == [False] * 10 + [True] * 10


def test_handles_edge_cases(spark, odd):
    labels = [
        (1, True),
        (1, False),
        (2, None),
        (4, False),
        (8, False),
        (8, False),
        (13, True),
        (0, True),
        (None, True),
    ]
    scores_df = score_documents(
        odd.docs,
        spark.createDataFrame(labels, QUALITY_LABEL_SCHEMA),
        training=SHORT_TRAINING,
    )
    scores = collect_by_id(scores_df, "keep", "poor_score")
    assert scores.keys() == odd.texts.keys()
    assert all(
        0 <= score <= 1 and keep == (score <= 0.5) for keep, score in scores.values()
    )
    assert scores.get(1) == scores.get(2) and scores.get(8) == scores.get(9)


@pytest.mark.parametrize(
    ("labels", "keep"), [([], True), ([False] * 3, True), ([True] * 3, False)]
)
def test_handles_empty_or_single_class_labels(spark, labels, keep):
    docs_df = make_corpus(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(10)]
    ).docs.select("doc_id", "text")
    scores_df = score_documents(
        docs_df,
        spark.createDataFrame(list(enumerate(labels)), QUALITY_LABEL_SCHEMA),
        training=SHORT_TRAINING,
    )
    assert collect_by_id(scores_df, "keep") == dict.fromkeys(range(10), keep)
