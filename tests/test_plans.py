"""Check that physical plans retain the optimizations needed at scale."""

from __future__ import annotations

import re

import pytest

from cardmart.catalog import get_all_queries
from cardmart.plans.validation import REJECTED, validate_transactions
from cardmart.schema import RAW_TRANSACTIONS
from cardmart.sources.warehouse import Warehouse
from tests.support import get_query_plan, session_settings

# The JVM does not JIT-compile methods above this bytecode size, which makes them many times slower.
JIT_LIMIT = 8000


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_cleaning_uses_single_codegen_stage_within_jit_limit(spark, sample_dir, capsys):
    cleaned_df = get_all_queries()["clean_transactions"](spark, sample_dir)
    assert "Exchange" not in get_query_plan(cleaned_df)
    cleaned_df.explain("codegen")
    [method_size] = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 1000 < int(method_size) < JIT_LIMIT


def test_validation_and_duplicate_detection_stay_within_jit_limit(
    spark, sample_dir, capsys
):
    warehouse = Warehouse(spark, sample_dir)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        validate_transactions(warehouse, warehouse.read(RAW_TRANSACTIONS), {}).where(
            REJECTED
        ).explain("codegen")
        get_all_queries()["repeated_transactions"](spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 1000 < max(map(int, method_sizes)) < JIT_LIMIT


@pytest.mark.parametrize(
    "name", ["weekday_hour_profile", "volume_rollup", "fact_reconciliation"]
)
def test_salted_joins_preserve_column_pruning(spark, sample_dir, as_if_large, name):
    plan = get_query_plan(get_all_queries()[name](spark, sample_dir))
    assert "_salt" in plan and "Broadcast" not in plan
    assert sorted(get_scanned_columns(plan), key=len) == [
        {"num_cpf_cnpj"},
        {"cod_cooperativa", "cod_agencia"},
        {
            "num_cpf_cnpj",
            "cod_cooperativa",
            "cod_agencia",
            "dat_transacao",
            "vlr_transacao",
            "nom_modalidade",
        },
    ]


def test_filters_are_pushed_down_to_scan(spark, sample_dir, as_if_large):
    plan = get_query_plan(get_all_queries()["weekday_hour_profile"](spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(dat_transacao.*In\(nom_modalidade", plan
    )


def test_flat_table_scans_transactions_once(spark, sample_dir):
    plan = get_query_plan(
        get_all_queries()["cooperative_engagement"](spark, sample_dir)
    )
    assert sum("dat_transacao" in columns for columns in get_scanned_columns(plan)) == 1
