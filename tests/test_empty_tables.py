"""Test that every query handles empty input tables."""

from __future__ import annotations

import pytest

from cardmart.catalog import get_all_queries
from tests.support import run_selected_queries, write_dataset

# Queries whose row count does not depend on the input data.
FIXED_ROW_COUNTS = {"dim_calendar": 365, "dim_payment_mode": 2, "staging_integrity": 38}


@pytest.fixture(scope="module")
def results_on_nothing(request, spark, tmp_path_factory):
    empty_dir = write_dataset(tmp_path_factory.mktemp("empty"), {})
    return run_selected_queries(
        request, lambda name: get_all_queries()[name](spark, empty_dir).toArrow()
    )


@pytest.mark.parametrize("name", get_all_queries())
def test_query_handles_empty_tables(results_on_nothing, name):
    assert results_on_nothing[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
