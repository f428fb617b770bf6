"""Jobs produce the same rows when Spark recomputes stages, for example after losing an executor."""

from __future__ import annotations

from tests.support import losing_shuffles, get_retried_stage_ids
from tests.test_against_sql import check


def test_generated_keys_salts_and_slices_survive_recomputation(
    spark, awkward_dir, as_if_large
):
    with losing_shuffles(spark):
        for name in ("rolling_member_spend", "load_transactions", "star_schema_load"):
            check(spark, awkward_dir, name)
    assert get_retried_stage_ids(spark)
