"""Tests that rolling back a delivery leaves the warehouse as if it had never loaded that delivery."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cardmart import cli
from cardmart import schema as s
from cardmart.periods import Period
from cardmart.plans import replay, staging, star, withdrawal
from cardmart.plans.cleaning import Feeds, clean_values
from cardmart.sources.warehouse import Warehouse, conform_to_schema
from tests.awkward import DELIVERIES
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    run_reference_sql,
    make_dataframe,
    get_query_plan,
    make_transaction,
    tuples,
    write_dataset,
)

FAULTY, LAST = DELIVERIES[1:]
RUN_TIME = datetime(2026, 1, 15)
# Synthetic data in which other rows reference an income band, a member and a branch found only in the faulty delivery.
DEPENDENT_ROWS = {
    s.TRANSACTIONS: [(6000, *make_transaction("only")[1:])],
    s.RAW_MEMBERS: [
        ("only", "a", None, "77", "nova", 900, FAULTY),
        ("bandless", "b", None, "77", None, 901, LAST),
    ],
    s.RAW_BRANCHES: [("77", "c", "1", "b", 900, FAULTY)],
    s.RAW_TRANSACTIONS: [
        (
            member_id,
            cooperative_code,
            "1",
            "5",
            "123",
            "9/3/2025 2:30:00",
            "1.234,5",
            "DEBITO",
            "longe",
            LAST,
        )
        for member_id, cooperative_code in (
            ("only", "1"),
            ("bandless", "1"),
            ("m1", "77"),
        )
    ],
}


@pytest.fixture
def data_dirs(awkward_dir, tmp_path) -> tuple[str, str]:
    """Write the input tables with and without the faulty delivery and return both directories."""
    base_tables = {
        table: tuples(pq.read_table(f"{awkward_dir}/{table.name}.parquet"))
        for table in INPUT_TABLES
    }
    tables = {
        table: rows + DEPENDENT_ROWS.get(table, [])
        for table, rows in base_tables.items()
    }
    tables_without_faulty = {
        table: [row for row in rows if row[-1] != FAULTY]
        for table, rows in tables.items()
    }
    return write_dataset(tmp_path / "all", tables), write_dataset(
        tmp_path / "without", tables_without_faulty
    )


def test_interrupted_rollback_completes_on_retry(spark, data_dirs, stop_at):
    source_warehouse = Warehouse(spark, data_dirs[0])
    reference_dir = data_dirs[1]
    warehouse = source_warehouse.fork(s.STAGING_TABLES)
    staging.load_deliveries(warehouse, Feeds.raw(source_warehouse), quarantine=True)
    star.load_star(warehouse, Period.year(2025), RUN_TIME)
    surrogate_key_tables = (s.TRANSACTIONS, s.FACTS, *s.DIMENSIONS)
    before_rollback = {
        table: warehouse.read(table) for table in (*surrogate_key_tables, s.MEMBERS)
    }
    last_surrogate_keys = [
        warehouse.last_number(table) for table in surrogate_key_tables
    ]

    with stop_at(s.BRANCHES):
        withdrawal.roll_back_delivery(warehouse, FAULTY, RUN_TIME)
    for delivery_date in (FAULTY, FAULTY, date(2000, 1, 1)):
        assert (
            cli.main(["withdraw", "--warehouse", warehouse.root, str(delivery_date)])
            == 0
        )

    results = {
        "load_income_bands": warehouse.published(s.BANDS),
        "load_branches": warehouse.published(s.BRANCHES),
        "load_members": warehouse.published(s.MEMBERS),
        "loaded_transactions": warehouse.read(s.TRANSACTIONS).select(
            s.RAW_TRANSACTIONS.stored_columns
        ),
        "dim_member": warehouse.read(s.DIM_MEMBER).select(s.RAW_MEMBERS.columns),
        "dim_branch": warehouse.read(s.DIM_BRANCH).select(s.BRANCHES.columns),
        "dim_card": warehouse.read(s.DIM_CARD).select("num_plastico", "cod_conta"),
        "dim_city": warehouse.read(s.DIM_CITY).select(*s.DIM_CITY.key),
        "transaction_quarantine": warehouse.read(s.REJECTED_TRANSACTIONS).select(
            "dat_lote"
        ),
    }
    for query_name, actual_df in results.items():
        assert_same_rows(
            actual_df,
            run_reference_sql(reference_dir, query_name).select(actual_df.columns),
        )
    expected_facts = run_reference_sql(reference_dir, "described_facts_after_load")
    assert_same_rows(
        star.described_facts(warehouse).select(expected_facts.column_names),
        expected_facts,
    )

    for table in surrogate_key_tables:
        key_columns = list(
            {table.surrogate, *(table.key or ["id_transacao", "vlr_transacao"])}
        )
        assert set(tuples(warehouse.read(table).select(key_columns))) <= set(
            tuples(before_rollback[table].select(key_columns))
        )
    assert [
        warehouse.last_number(table) for table in surrogate_key_tables
    ] == last_surrogate_keys

    orphaned_df = clean_values(replay.get_quarantined_transactions(warehouse)).where(
        col("num_plastico") == 123
    )
    expected_values = (datetime(2025, 3, 9, 2, 30), Decimal("1234.50"))
    expected_reasons = ["unknown_member", "unknown_member", "unknown_branch"]
    assert_same_rows(
        orphaned_df.select("dat_transacao", "vlr_transacao", "reasons"),
        [(*expected_values, reason) for reason in expected_reasons],
    )

    member_impact = withdrawal.compute_member_impact(
        warehouse, before_rollback[s.MEMBERS], before_rollback[s.TRANSACTIONS]
    ).collect()
    assert ("bandless", True, None, None, None, None, 1, 0, 0, 0) in member_impact
    assert ("only", True, None, None, None, None, 2, 1, 0, 0) in member_impact
    expected_fact_counts = Counter(expected_facts["num_cpf_cnpj"].to_pylist())
    assert {
        row.num_cpf_cnpj: row.fact_count for row in member_impact if row.fact_count
    } == expected_fact_counts


def test_most_retained_transactions_bypass_anti_join(spark, as_if_large, monkeypatch):
    rows = [make_transaction() for _ in range(2000)]
    join_input_counts = []
    original_anti_join = withdrawal.unseen

    def anti_join_spy(removed_df, existing_df, keys):
        join_input_counts.append(existing_df.count())
        return original_anti_join(removed_df, existing_df, keys)

    monkeypatch.setattr(withdrawal, "unseen", anti_join_spy)
    removal = withdrawal.Removal(make_dataframe(spark, s.TRANSACTIONS, rows[:100]))
    retained_df = removal.staying(
        conform_to_schema(make_dataframe(spark, s.TRANSACTIONS, rows), s.TRANSACTIONS),
        s.TRANSACTIONS,
    )
    assert_same_rows(retained_df.select(s.TRANSACTIONS.columns), rows[100:])
    assert 100 <= sum(join_input_counts) < 200


def test_rewrites_load_without_shuffle(spark, monkeypatch):
    warehouse = Warehouse.temporary(spark)
    rows = [make_transaction(at=f"2025-0{month}-01") for month in (1, 2, 3)]
    warehouse.append(s.TRANSACTIONS, make_dataframe(spark, s.TRANSACTIONS, rows))
    query_plans, original_write = [], warehouse._write

    def write_spy(table, retained_df, *args):
        query_plans.append(get_query_plan(retained_df))
        original_write(table, retained_df, *args)

    monkeypatch.setattr(warehouse, "_write", write_spy)
    warehouse.rewrite(s.TRANSACTIONS, col("id_transacao") == rows[0][0])
    assert_same_rows(warehouse.published(s.TRANSACTIONS), rows[1:])
    [query_plan] = query_plans
    assert "Exchange" not in query_plan
