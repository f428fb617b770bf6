"""Test that operators return the same rows when Spark recomputes lost shuffle output, e.g. after executor loss."""

from __future__ import annotations

from cardmart.llm.exact_dedup import exact_duplicate_groups
from cardmart.llm.substring_dedup import remove_repeated_passages
from tests.llm import test_exact_dedup, test_substring_dedup
from tests.llm.corpora import make_corpus, generate_text
from tests.support import assert_same_rows, losing_shuffles, get_retried_stage_ids


def test_exact_and_substring_dedup_are_correct_after_stage_retries(
    spark, as_if_large, small_batches
):
    docs_df, texts = make_corpus(
        spark,
        [
            (doc_id, generate_text(doc_id % 3 and doc_id % 70, 30))
            for doc_id in range(400)
        ],
    )
    previously_retried_stage_ids = get_retried_stage_ids(spark)
    with losing_shuffles(spark):
        assert_same_rows(
            exact_duplicate_groups(docs_df, block_bytes=100),
            test_exact_dedup.brute_force_dedup(texts),
        )
        deduped = test_substring_dedup.collect_dedup_results(
            remove_repeated_passages(docs_df, group_bytes=10_000)
        )
    assert deduped == test_substring_dedup.brute_force_substring_dedup(texts, 20)
    assert get_retried_stage_ids(spark) - previously_retried_stage_ids
