"""Compare each query that has a SQL equivalent against its reference statement: column names, types and rows."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pytest

from cardmart import schema as s
from cardmart.catalog import get_all_queries
from cardmart.plain_sql import statements
from tests.support import (
    DST_TIMEZONE_CONF,
    assert_same_table,
    connect_duckdb,
    run_reference_sql,
    large_data_paths,
    run_selected_queries,
    session_settings,
    tuples,
)

# Queries whose reference SQL statement has a different name.
STATEMENT_NAME_BY_QUERY = {
    "stream_member_activity": "member_indicators",
    "stream_monthly_volume": "monthly_volume",
    "stream_card_accounts": "newest_accounts",
    "load_transactions": "appended_transactions",
    "star_schema_load": "described_facts",
    "star_schema_reload": "described_facts_after_load",
    "stream_fact_load": "streamed_facts",
    "member_history_load": "transactions_by_member_version",
}
QUERIES_WITH_SQL = [
    name
    for name in get_all_queries()
    if STATEMENT_NAME_BY_QUERY.get(name, name) in statements()
]


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_dir):
    return run_selected_queries(request, partial(check, spark, sample_dir))


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_dir):
    with large_data_paths(spark), session_settings(spark, DST_TIMEZONE_CONF):
        return run_selected_queries(request, partial(check, spark, awkward_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(sample_checks, name):
    assert sample_checks[name].result().num_rows > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_paths(awkward_checks, name):
    assert awkward_checks[name].result().num_rows > 0


def check(spark, data_dir: str, name: str) -> pa.Table:
    result = get_all_queries()[name](spark, data_dir).toArrow()
    expected = run_reference_sql(data_dir, STATEMENT_NAME_BY_QUERY.get(name, name))
    surrogate_key_columns = [
        column for column in result.column_names if column not in expected.column_names
    ]
    assert_same_table(result.drop_columns(surrogate_key_columns), expected)
    for column in surrogate_key_columns:
        assert_valid_surrogate_key(result, column, data_dir)
    return result


def assert_valid_surrogate_key(result: pa.Table, column: str, data_dir: str) -> None:
    """Assert that surrogate keys are positive and map one-to-one to entities; their exact values are unspecified."""
    keys = result[column].to_pylist()
    assert all(key is None or key > 0 for key in keys)
    if column in (s.TRANSACTIONS.surrogate, s.FACTS.surrogate):
        assert len(set(keys) - {None}) == len(keys)
    elif column == "sk_versao":
        versions = set(
            tuples(result.select([column, "num_cpf_cnpj", "version_no"]).drop_null())
        )
        assert (
            len(versions)
            == len(set(keys) - {None})
            == len({version[1:] for version in versions})
        )
    else:
        dimension = next(table for table in s.DIMENSIONS if table.surrogate == column)
        key_pairs = set(zip(keys, tuples(result.select(dimension.key))))
        assert (
            len(key_pairs)
            == len(set(keys))
            == len({natural_key for _, natural_key in key_pairs})
        )
        assert all(
            (key is None) == (natural_key == (None,)) for key, natural_key in key_pairs
        )
    if column == s.TRANSACTIONS.surrogate:
        [(max_existing_id,)] = (
            connect_duckdb(data_dir)
            .sql("SELECT coalesce(max(id_transacao), 0) FROM stg_transacoes")
            .fetchall()
        )
        assert all(key > max_existing_id for key in keys)
