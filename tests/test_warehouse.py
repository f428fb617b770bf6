"""Tests for table storage, scratch space, and interrupted or out-of-order loads."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardmart import schema as s
from cardmart.operators import joins
from cardmart.periods import Period
from cardmart.plans import dimensions, flat, history, staging, star
from cardmart.plans.cleaning import Feeds
from cardmart.sources import scratch
from cardmart.sources.warehouse import Step, Warehouse
from tests.awkward import DELIVERIES
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_dataframe,
    get_query_plan,
    make_transaction,
    tuples,
    write_dataset,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    new_warehouse = Warehouse(spark, str(tmp_path / "a [new] warehouse"))
    new_warehouse.create_tables()
    return new_warehouse


def test_create_tables_is_idempotent_and_applies_schemas(spark, warehouse):
    warehouse.append(s.BANDS, make_dataframe(spark, s.BANDS, [(1, "A")]))
    warehouse.create_tables()
    for table in s.WAREHOUSE_TABLES:
        assert warehouse.published(table).dtypes == [
            (field.name, field.type) for field in table.fields
        ]
        assert warehouse.read(table).count() == {s.BANDS: 1, s.DIM_MODE: 2}.get(
            table, 0
        )


def test_read_raises_for_invalid_warehouse_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).read(s.MEMBERS)


def test_read_excludes_replaced_replayed_and_uncommitted_writes(
    spark, warehouse, stop_at
):
    first_df = make_dataframe(spark, s.BANDS, [(1, "A")])
    second_df = make_dataframe(spark, s.BANDS, [(2, "B")])
    warehouse.append(s.BANDS, first_df, Step("batch", 1))
    warehouse.replace(s.BANDS, second_df)
    warehouse.append(s.BANDS, first_df, Step("batch", 1))
    with stop_at(s.BANDS):
        warehouse.replace(s.BANDS, first_df, Step("batch", 2))
    warehouse.append(s.BANDS, second_df, Step("batch", 2))
    assert tuples(warehouse.published(s.BANDS)) == [(2, "B")] * 2
    unused_folders = [Path(folder).name for folder in warehouse.unused_folders(s.BANDS)]
    assert unused_folders == ["load=000001-add-batch-1", "load=000003-full-batch-2"]


def test_compaction_preserves_rows_deliveries_and_job_progress(spark, warehouse):
    for step_number, delivery_date in enumerate(DELIVERIES):
        delivery_df = make_dataframe(
            spark, s.TRANSACTIONS, [make_transaction()]
        ).withColumn("dat_lote", lit(delivery_date))
        warehouse.append(s.TRANSACTIONS, delivery_df, Step("job", step_number))
    rows_before = tuples(warehouse.read(s.TRANSACTIONS))
    warehouse.compact(s.TRANSACTIONS)
    assert_same_rows(warehouse.read(s.TRANSACTIONS), rows_before)
    assert warehouse.deliveries(s.TRANSACTIONS) == set(DELIVERIES)
    assert warehouse.last_number(s.TRANSACTIONS) == max(rows_before)[0]
    assert [folder[-5:] for folder in warehouse.unused_folders(s.TRANSACTIONS)] == [
        "job-0",
        "job-1",
    ]


def test_period_filter_prunes_month_partitions_in_forked_warehouse(spark, warehouse):
    timestamps = ["2025-09-30 23:59:59", "2025-10-01", "2025-10-15", "2025-11-01"]
    warehouse.append(
        s.TRANSACTIONS,
        make_dataframe(
            spark,
            s.TRANSACTIONS,
            [make_transaction(at=timestamp) for timestamp in timestamps],
        ),
    )
    period_df = warehouse.fork([s.TRANSACTIONS]).read(
        s.TRANSACTIONS, Period(date(2025, 10, 1), date(2025, 10, 15))
    )
    assert tuples(period_df.select("dat_transacao")) == [(datetime(2025, 10, 1),)]
    assert "PartitionFilters: [isnotnull(dat_mes" in get_query_plan(period_df)


def test_scratch_files_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        scratch_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlparse(scratch.get_checkpoint_folder(spark)).path
        )
    assert not scratch_file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_backlog_load_recovers_from_interruption_at_each_stage(
    spark, awkward_dir, tmp_path, stop_at
):
    source_warehouse = Warehouse(spark, awkward_dir)
    warehouse = source_warehouse.fork(s.STAGING_TABLES, str(tmp_path))
    raw_feeds = Feeds.raw(source_warehouse)
    for table in (s.MEMBERS, s.TRANSACTIONS, s.LEDGER):
        with stop_at(table):
            staging.load_deliveries(
                warehouse,
                raw_feeds.where(col("dat_lote") <= DELIVERIES[1]),
                quarantine=True,
            )
    staging.load_deliveries(warehouse, raw_feeds, quarantine=True)

    appended_df = warehouse.read(s.TRANSACTIONS).where("dat_lote IS NOT NULL")
    results = {
        "load_members": warehouse.published(s.MEMBERS),
        "load_branches": warehouse.published(s.BRANCHES),
        "appended_transactions": appended_df.select(
            "dat_lote", *s.RAW_TRANSACTIONS.columns
        ),
        "transaction_quarantine": warehouse.published(s.REJECTED_TRANSACTIONS),
        "load_audit": warehouse.published(s.LEDGER),
    }
    for query_name, actual_df in results.items():
        assert_same_rows(actual_df, run_reference_sql(awkward_dir, query_name))
    [(rejected_member_count,)] = tuples(
        results["load_audit"].where("feed = 'associados'").agg(F.sum("rows_rejected"))
    )
    assert warehouse.read(s.REJECTED_MEMBERS).count() == rejected_member_count > 0
    transaction_ids = tuples(warehouse.read(s.TRANSACTIONS).select("id_transacao"))
    assert len(transaction_ids) == len(set(transaction_ids))


def test_older_delivery_does_not_overwrite_newer_delivery(spark, warehouse):
    for branch_name, delivery_date in (
        ("new", date(2026, 1, 2)),
        ("old", date(2026, 1, 1)),
    ):
        branches_df = make_dataframe(
            spark, s.RAW_BRANCHES, [("1", "c", "1", branch_name, 1, delivery_date)]
        )
        staging.load_deliveries(warehouse, Feeds(branches=branches_df))
    assert tuples(warehouse.published(s.BRANCHES)) == [("0001", "C", 1, "NEW")]


def test_interrupted_refresh_leaves_flat_table_readable(
    spark, awkward_dir, tmp_path, stop_at
):
    warehouse = Warehouse(spark, awkward_dir).fork(s.STAGING_TABLES, str(tmp_path))
    flat.refresh_flat_table(warehouse, date(2026, 1, 15), datetime(2026, 1, 15))
    with stop_at(s.FLAT):
        flat.refresh_flat_table(warehouse, date(2026, 2, 15), datetime(2026, 2, 15))
    assert_same_rows(
        warehouse.published(s.FLAT), run_reference_sql(awkward_dir, "member_activity")
    )


def test_interrupted_star_load_completes_on_next_run(spark, tmp_path, stop_at):
    initial_rows = [
        make_transaction("m1"),
        make_transaction("late"),
        make_transaction("m1", mode=None),
    ]
    new_rows = [
        make_transaction("m1", card=2),
        make_transaction("late", "2025-01-01", account=9),
    ]
    tables = {
        s.TRANSACTIONS: initial_rows,
        s.MEMBERS: [("m1", "A", None, None)],
        s.BRANCHES: [("0001", "C", 1, "B")],
    }
    warehouse = Warehouse(spark, write_dataset(tmp_path, tables))
    star.load_star(warehouse, Period.year(2025), datetime(2026, 1, 1))
    warehouse.append(
        s.MEMBERS, make_dataframe(spark, s.MEMBERS, [("late", "B", None, None)])
    )
    warehouse.append(s.TRANSACTIONS, make_dataframe(spark, s.TRANSACTIONS, new_rows))
    with stop_at(s.FACTS):
        star.load_star(warehouse, Period.year(2025), datetime(2026, 1, 2))
    star.load_star(warehouse, Period.year(2025), datetime(2026, 1, 3))
    assert_same_rows(
        warehouse.read(s.FACTS).select("id_transacao"),
        [row[:1] for row in initial_rows[:2] + new_rows],
    )
    assert_same_rows(
        warehouse.published(s.DIM_CARD).drop("dat_carga"), [(1, 1, 1), (2, 2, 1)]
    )


def test_incremental_load_scans_only_new_rows_new_dates_and_pending_rows(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_transaction("m1"),
        make_transaction("late"),
        make_transaction("m1", "2024-12-31"),
        make_transaction("later", "2024-12-31"),
    ]
    tables = {
        s.TRANSACTIONS: rows,
        s.MEMBERS: [("m1", "A", None, None)],
        s.BRANCHES: [("0001", "C", 1, "B")],
    }
    warehouse = Warehouse(spark, write_dataset(tmp_path, tables))
    pushed_filters = []

    def capture_pushed_filters(function_name: str) -> None:
        def spy(*args):
            result_df = original_function(*args)
            pushed_filters.extend(
                re.findall(
                    r"stg_transacoes.parquet\]\s+PushedFilters: (.*)",
                    get_query_plan(result_df),
                )
            )
            return result_df

        original_function = getattr(star, function_name)
        monkeypatch.setattr(star, function_name, spy)

    def run_incremental_load(new_member_id: str | None, start_date: date) -> list[int]:
        pushed_filters.clear()
        if new_member_id:
            warehouse.append(
                s.MEMBERS,
                make_dataframe(spark, s.MEMBERS, [(new_member_id, "B", None, None)]),
            )
        star.load_star(
            warehouse, Period(start_date, date(2026, 1, 1)), datetime(2026, 1, 1)
        )
        return sorted(
            transaction_id - rows[0][0]
            for (transaction_id,) in tuples(
                warehouse.read(s.FACTS).select("id_transacao")
            )
        )

    capture_pushed_filters("resolve_keys")
    capture_pushed_filters("_admitted_since")
    assert run_incremental_load(None, date(2025, 1, 1)) == [0]
    [scan_filters] = pushed_filters
    assert (
        "GreaterThanOrEqual(dat_transacao,2025-01-01" in scan_filters
        and "LessThan(dat_transacao,2026-01-01" in scan_filters
    )
    assert run_incremental_load("late", date(2024, 12, 31)) == [0, 1, 2]
    assert "LessThan(dat_transacao,2025-01-01" in pushed_filters[0]
    assert run_incremental_load("later", date(2024, 12, 31)) == [0, 1, 2, 3]
    [scan_filters] = pushed_filters
    assert f"GreaterThan(id_transacao,{rows[-1][0]})" in scan_filters


def test_detects_hot_keys_for_all_dimensions_in_one_pass(
    spark, warehouse, as_if_large, monkeypatch
):
    key_set_counts = []
    monkeypatch.setattr(
        joins,
        "hot_key_tests",
        lambda _, key_sets: key_set_counts.append(len(key_sets)) or [],
    )
    star.resolve_keys(
        warehouse, make_dataframe(spark, s.TRANSACTIONS, [make_transaction()])
    )
    assert key_set_counts == [6]


def test_card_upsert_writes_only_affected_cards(spark, warehouse):
    first_run = datetime(2026, 1, 1)
    second_run = datetime(2026, 1, 2)
    dimensions.load_cards(
        warehouse,
        make_dataframe(
            spark, s.TRANSACTIONS, [make_transaction(card=1), make_transaction(card=2)]
        ),
        first_run,
    )
    for transaction in (
        make_transaction(at="2025-12-01", card=1, account=7),
        make_transaction(card=3),
    ):
        dimensions.load_cards(
            warehouse, make_dataframe(spark, s.TRANSACTIONS, [transaction]), second_run
        )
    expected_cards = [(1, 1, 7, first_run), (2, 2, 1, first_run), (3, 3, 1, second_run)]
    assert_same_rows(warehouse.published(s.DIM_CARD), expected_cards)
    assert (
        sum(
            len(pq.read_table(file))
            for file in Path(warehouse.root).glob("dim_cartao/*/*.parquet")
        )
        == 4
    )


def test_merge_recent_compacts_small_appends(spark, warehouse, monkeypatch, stop_at):
    monkeypatch.setattr("cardmart.sources.warehouse.LOADS_PER_MERGE", 3)
    for batch_id in range(11):
        warehouse.append(
            s.BANDS,
            make_dataframe(spark, s.BANDS, [(batch_id, "A")]),
            Step("batch", batch_id),
        )
        if batch_id == 2:
            with stop_at(s.BANDS):
                warehouse.merge_recent(s.BANDS)
        warehouse.merge_recent(s.BANDS)
        assert (
            len({Path(file).parent for file in warehouse.read(s.BANDS).inputFiles()})
            <= 5
        )
    warehouse.append(
        s.BANDS, make_dataframe(spark, s.BANDS, [(10, "A")]), Step("batch", 10)
    )
    assert_same_rows(
        warehouse.published(s.BANDS), [(batch_id, "A") for batch_id in range(11)]
    )
    assert (
        sum(
            len(pq.read_table(file))
            for file in Path(warehouse.root).glob("dim_faixa_renda/*/*.parquet")
        )
        < 4 * 11
    )


def test_member_versions_keep_surrogate_keys_and_apply_to_existing_transactions(
    spark, warehouse
):
    def archive_member_update(delivery_date: date, income_band: int) -> None:
        member_df = make_dataframe(spark, s.MEMBERS, [("m1", "A", None, income_band)])
        warehouse.append(
            s.ARCHIVES[s.MEMBERS], member_df.withColumn("dat_lote", lit(delivery_date))
        )

    def load_history(*transaction_times: str) -> list[tuple]:
        warehouse.append(
            s.TRANSACTIONS,
            make_dataframe(
                spark,
                s.TRANSACTIONS,
                [make_transaction(at=timestamp) for timestamp in transaction_times],
            ),
        )
        history.load_member_history(warehouse)
        history_df = history.described_history(warehouse).orderBy("dat_transacao")
        return tuples(history_df.select("sk_versao", "cod_faixa_renda", "current_band"))

    warehouse.append(
        s.MEMBERS,
        make_dataframe(
            spark, s.MEMBERS, [("m1", "A", None, 1), ("quiet", "Q", None, 1)]
        ),
    )
    archive_member_update(date(2025, 6, 1), 2)
    assert (
        load_history("2025-05-31 23:59:59", "2025-06-01", "2025-09-01")
        == load_history()
        == [(1, 1, 2), (2, 2, 2), (2, 2, 2)]
    )
    archive_member_update(date(2025, 7, 1), 2)
    archive_member_update(date(2025, 8, 1), 1)
    assert load_history("2025-07-15") == [(1, 1, 1), (2, 2, 1), (2, 2, 1), (4, 1, 1)]
    assert warehouse.read(history.MEMBER_VERSIONS).count() == 4
