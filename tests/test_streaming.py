"""Streaming jobs match batch results regardless of micro-batch boundaries, arrival order or restarts."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cardmart import cli
from cardmart import schema as s
from cardmart.periods import Period
from cardmart.plans import star
from cardmart.plans.reports import MONTHLY_VOLUME
from cardmart.sources.warehouse import Warehouse
from cardmart.streaming import bursts, loads, queries, summaries
from cardmart.streaming.arrivals import FileStreamSource, PeriodMismatchError
from tests.awkward import DELIVERIES
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    get_query_plan,
    make_transaction,
    tuples,
)


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path, daylight_saving) -> Warehouse:
    return Warehouse(spark, awkward_dir).fork(
        [s.BANDS, s.BRANCHES, s.MEMBERS], str(tmp_path / "dw")
    )


@pytest.fixture
def feed(warehouse, tmp_path, stop_at) -> Callable:
    """Run a job on the first file, inject a write failure in `failing_table` on the second, then restart it."""

    def run_with_restart(
        job: Callable, batches: Sequence[pa.Table], failing_table: s.Table, *job_args
    ) -> None:
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def process_available_files() -> None:
            job(
                warehouse,
                FileStreamSource(str(input_dir), files_per_batch=1),
                *job_args,
            ).awaitTermination()

        pq.write_table(batches[0], input_dir / "0.parquet")
        process_available_files()
        for i, batch in enumerate(batches[1:], 1):
            pq.write_table(batch, input_dir / f"{i}.parquet")
        with stop_at(failing_table):
            process_available_files()
        process_available_files()

    return run_with_restart


def split_round_robin(data_dir: str, table: s.Table, num_splits: int) -> list[pa.Table]:
    rows = pq.read_table(f"{data_dir}/{table.name}.parquet")
    return [
        rows.take(list(range(offset, len(rows), num_splits)))
        for offset in range(num_splits)
    ]


def brute_force_bursts(transactions: pa.Table) -> list[tuple]:
    rows = tuples(
        transactions.select(["num_plastico", "dat_transacao", "vlr_transacao"])
    )
    rows.sort(key=lambda row: row[:2])
    session_summaries = []
    for card, events in groupby(rows, key=lambda row: row[0]):
        sessions: list[list[tuple]] = []
        for event in events:
            if not sessions or event[1] - sessions[-1][-1][1] > timedelta(minutes=10):
                sessions.append([])
            sessions[-1].append(event)
        for session in sessions:
            amounts = [amount for _, _, amount in session if amount is not None]
            session_summaries.append(
                (
                    card,
                    session[0][1],
                    session[-1][1],
                    len(session),
                    sum(amounts) if amounts else None,
                )
            )
    return [summary for summary in session_summaries if summary[3] >= 3]


def test_staging(warehouse, awkward_dir, feed):
    batches = split_round_robin(awkward_dir, s.RAW_TRANSACTIONS, 2)
    feed(loads.stage_transactions, batches, s.REJECTED_TRANSACTIONS)
    staged_df = warehouse.read(s.TRANSACTIONS)
    expected = run_reference_sql(awkward_dir, "stream_stage_transactions")
    assert_same_rows(staged_df.select(expected.column_names), expected)
    assert staged_df.select("id_transacao").distinct().count() == len(expected)
    assert warehouse.read(s.REJECTED_TRANSACTIONS).count() == sum(
        map(len, batches)
    ) - len(expected)


def test_member_upsert(warehouse, awkward_dir, feed):
    [rows] = split_round_robin(awkward_dir, s.RAW_MEMBERS, 1)
    is_first_batch = pc.field("dat_lote") == DELIVERIES[0]
    feed(
        loads.upsert_members,
        [rows.filter(is_first_batch), rows.filter(~is_first_batch)],
        s.MEMBERS,
    )
    assert_same_rows(
        warehouse.published(s.MEMBERS), run_reference_sql(awkward_dir, "load_members")
    )
    assert_same_rows(
        warehouse.published(s.BANDS),
        run_reference_sql(awkward_dir, "load_income_bands"),
    )


def test_fact_load(warehouse, awkward_dir, feed):
    feed(
        loads.load_facts,
        split_round_robin(awkward_dir, s.TRANSACTIONS, 2),
        s.FACTS,
        Period.year(2025),
    )
    expected = run_reference_sql(awkward_dir, "described_facts")
    assert_same_rows(
        star.described_facts(warehouse).select(expected.column_names), expected
    )
    assert warehouse.read(s.FACTS).select("sk_transacao").distinct().count() == len(
        expected
    )
    assert ("nobody",) in tuples(
        warehouse.read(s.PENDING_TRANSACTIONS).select("num_cpf_cnpj")
    )
    with pytest.raises(RuntimeError, match="another job"):
        star.load_star(warehouse, Period.year(2025), datetime(2026, 1, 1))


def test_member_activity_across_compaction(warehouse, awkward_dir, feed, monkeypatch):
    monkeypatch.setattr(summaries, "COMPACTION_INTERVAL", 2)
    table = summaries.MEMBER_INDICATORS
    feed(
        summaries.track_member_activity,
        split_round_robin(awkward_dir, s.TRANSACTIONS, 3),
        table,
        date(2026, 1, 15),
    )
    assert_same_rows(
        summaries.current_rows(warehouse, table),
        run_reference_sql(awkward_dir, "member_indicators"),
    )
    with pytest.raises(PeriodMismatchError, match="2025-10-01 to 2025-12-31"):
        summaries.track_member_activity(
            warehouse,
            FileStreamSource(f"{awkward_dir}/stg_transacoes.parquet"),
            date(2026, 2, 1),
        )


def test_card_accounts(warehouse, awkward_dir, feed):
    table = summaries.CARD_ACCOUNTS
    feed(
        summaries.track_card_accounts,
        split_round_robin(awkward_dir, s.TRANSACTIONS, 3),
        table,
    )
    assert_same_rows(
        summaries.current_rows(warehouse, table),
        run_reference_sql(awkward_dir, "newest_accounts"),
    )


def test_monthly_volume(warehouse, awkward_dir, feed):
    feed(
        summaries.track_monthly_volume,
        split_round_robin(awkward_dir, s.TRANSACTIONS, 3),
        MONTHLY_VOLUME,
        Period.year(2025),
    )
    assert_same_rows(
        warehouse.published(MONTHLY_VOLUME),
        run_reference_sql(awkward_dir, "monthly_volume"),
    )


def test_late_arriving_rows_extend_and_merge_bursts(warehouse, feed, monkeypatch):
    monkeypatch.setattr("cardmart.sources.warehouse.LOADS_PER_MERGE", 2)
    rng = random.Random(5)
    start_times = [datetime(2025, 10, 31, 22), datetime(2025, 3, 9, 1)]
    rows = [
        make_transaction(
            at=rng.choice(start_times)
            + timedelta(
                minutes=5 * rng.randrange(50), microseconds=rng.choice([0, 0, 0, 1, -1])
            ),
            amount=rng.choice([None, None, "1.50"]),
            card=rng.randrange(40),
        )
        for _ in range(1800)
    ]
    feed(
        bursts.detect_bursts,
        [make_arrow_table(s.TRANSACTIONS, rows[offset::4]) for offset in range(4)],
        bursts.CARD_SLOTS,
    )
    assert_same_rows(
        bursts.current_bursts(warehouse),
        brute_force_bursts(make_arrow_table(s.TRANSACTIONS, rows)),
    )
    assert warehouse.unused_folders(bursts.CARD_BURSTS)

    overlapping_df = bursts.read_overlapping_bursts(
        warehouse, Period.runs([date(2025, 11, 1)])
    )
    plan = get_query_plan(overlapping_df)
    assert (
        "PartitionFilters: [isnotnull(dat_mes" in plan
        and "GreaterThanOrEqual(burst_end" in plan
    )
    assert {end.date() for _, _, end, *_ in tuples(overlapping_df)} == {
        date(2025, 11, 1)
    }


def test_bursts_on_sample_data(spark, sample_dir):
    [rows] = split_round_robin(sample_dir, s.TRANSACTIONS, 1)
    assert_same_rows(
        queries.stream_card_bursts(spark, sample_dir), brute_force_bursts(rows)
    )


@pytest.mark.parametrize(
    "job, view, statement",
    [
        ("volume", "monthly_volume", "monthly_volume"),
        ("accounts", "ind_cartoes", "newest_accounts"),
    ],
)
def test_cli_runs_streaming_jobs(
    spark, warehouse, awkward_dir, tmp_path, job, view, statement
):
    source_args = [
        "--arrivals",
        f"{awkward_dir}/stg_transacoes.parquet",
        "--files-per-batch",
        "2",
    ]
    assert cli.main(["stream", job, "--warehouse", warehouse.root, *source_args]) == 0
    assert (
        cli.main(
            [
                "sql",
                f"SELECT * FROM {view}",
                "--warehouse",
                warehouse.root,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), run_reference_sql(awkward_dir, statement)
    )


def test_missing_source_directory_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        summaries.track_card_accounts(
            warehouse, FileStreamSource(str(tmp_path / "absent"))
        )
