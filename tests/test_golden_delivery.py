"""End-to-end tests for building the warehouse from CSV files and updating it in subsequent runs."""

from __future__ import annotations

import logging
import os
from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql.functions import lit

from cardmart import cli
from cardmart import schema as s
from cardmart.periods import Period
from cardmart.plans import build, flat, replay, reports, staging, star, submissions
from cardmart.quality.integrity import build_constraint_report
from cardmart.sources.warehouse import Warehouse
from tests import golden
from tests.support import assert_same_rows, tuples

NEXT_DAY = date(2026, 1, 16)
NEXT_RUN = datetime(2026, 1, 16)


def build_feed_args(paths: staging.FeedPaths) -> list[str]:
    return [
        "--members",
        paths.members,
        "--branches",
        paths.branches,
        "--transactions",
        paths.transactions,
    ]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("golden")
    date_args = [
        "--delivery",
        str(golden.DAY),
        "--as-of",
        str(golden.DAY),
        "--run-time",
        str(golden.RUN_TIME),
    ]
    assert (
        cli.main(
            [
                "build",
                "--warehouse",
                f"{base_dir}/dw",
                *build_feed_args(golden.write_first_delivery(base_dir)),
                *date_args,
            ]
        )
        == 0
    )
    return Warehouse(spark, f"{base_dir}/dw")


@pytest.fixture
def warehouse(built, tmp_path) -> Warehouse:
    return built.fork(
        [*s.WAREHOUSE_TABLES, *s.LOAD_TRACKING_TABLES], str(tmp_path / "dw")
    )


def list_load_partitions(tmp_path) -> list:
    return list((tmp_path / "dw").glob("*/load=*"))


def test_staging_tables(built):
    assert_same_rows(built.published(s.BANDS), [(1, "BAIXA"), (2, "MEDIA")])
    assert_same_rows(
        built.published(s.BRANCHES),
        [
            ("0007", "COOP VALE", 1, "MATRIZ"),
            ("0101", "COOP SUL", 1, "CENTRO"),
            ("0101", "COOP SUL", 2, "NORTE"),
        ],
    )
    assert_same_rows(
        built.published(s.MEMBERS),
        [
            ("a1", "ANA LIMA", date(2020, 3, 5), 1),
            ("b2", "JO?O REIS", date(2018, 2, 1), 2),
            ("c3", "CLÉO DIAS", date(2021, 7, 20), None),
            ("d4", "DAVI LUZ", date(2022, 11, 30), 1),
        ],
    )
    assert_same_rows(
        built.published(s.LEDGER).drop("dat_lote"),
        [
            ("associados", 6, 2, 0, 0, 4, 0),
            ("agencias", 4, 1, 0, 0, 3, 0),
            ("transacoes", 10, 0, 1, 0, 9, 1),
        ],
    )


def test_flat_table(built):
    flat_df = built.published(s.FLAT).select(
        "num_cpf_cnpj", "des_agencia_principal", *flat.INDICATORS
    )
    assert_same_rows(
        flat_df,
        [
            (
                "a1",
                "CENTRO",
                True,
                True,
                True,
                3,
                D("1250"),
                D("1234.56"),
                D("10"),
                datetime(2025, 12, 31, 23, 59, 59),
            ),
            (
                "b2",
                "MATRIZ",
                False,
                False,
                True,
                2,
                D("10.01"),
                0,
                D("10.01"),
                datetime(2025, 10, 11, 8),
            ),
            (
                "c3",
                "MATRIZ",
                False,
                True,
                False,
                2,
                0,
                0,
                0,
                datetime(2025, 12, 5, 9, 30),
            ),
            ("d4", None, False, False, False, 0, 0, 0, 0, None),
        ],
    )


def test_dimensions(built):
    loaded_at = golden.RUN_TIME
    assert_same_rows(
        built.published(s.DIM_CARD),
        [(1, 5001, 11, loaded_at), (2, 5002, 20, loaded_at), (3, 5003, 30, loaded_at)],
    )
    assert_same_rows(
        built.published(s.DIM_CITY),
        enumerate(["CANOAS", "GRAMADO", "PORTO ALEGRE", "S?O PAULO"], 1),
    )
    assert_same_rows(built.published(s.DIM_MODE), [(1, "CREDITO"), (2, "DEBITO")])


def test_reports_return_expected_rows_in_order(built):
    assert tuples(reports.monthly_volume(built)) == [
        ("0007", "COOP VALE", 2025, "October", 1, D("-10")),
        ("0007", "COOP VALE", 2025, "December", 2, None),
        ("0101", "COOP SUL", 2025, "September", 1, D("50")),
        ("0101", "COOP SUL", 2025, "October", 2, D("1254.57")),
        ("0101", "COOP SUL", 2025, "November", 1, D("10")),
    ]
    assert tuples(reports.average_ticket(built)) == [
        ("BAIXA", "CREDITO", 1, D("1234.56"), D("1234.56")),
        ("BAIXA", "DEBITO", 1, D("10"), D("10")),
        ("MEDIA", "CREDITO", 1, D("50"), D("50")),
        ("MEDIA", "DEBITO", 2, D("5.01"), D("10.01")),
        (None, "CREDITO", 2, None, None),
    ]


def test_control_totals(built):
    totals = {
        name: tuple(metrics)
        for name, *metrics in tuples(build.compute_control_totals(built))
    }
    assert len(totals) == 14
    assert totals["stg_transacoes"] == (9, D("1409.01"))
    assert totals["flat_associados"] == (4, D("1260.01"))
    assert totals["dim_tempo"] == (365, None)
    assert [
        totals[name] for name in ("fct_transacoes", "monthly_volume", "average_ticket")
    ] == [(row_count, D("1304.57")) for row_count in (7, 5, 5)]


def test_built_warehouse_satisfies_all_constraints(built):
    assert cli.main(["check", "--warehouse", built.root]) == 0


def test_constraint_violations_are_counted(spark, warehouse):
    warehouse.append(
        s.MEMBERS,
        spark.sql(
            f"VALUES ('a1', NULL, NULL, 40000) AS t({', '.join(s.MEMBERS.columns)})"
        ),
    )
    assert_same_rows(
        build_constraint_report(warehouse, [s.MEMBERS])
        .where("row_count > 0")
        .drop("table_name"),
        [
            ("num_cpf_cnpj", "unique", 2),
            ("des_nome_associado", "not_null", 1),
            ("cod_faixa_renda", "int_range", 1),
            ("cod_faixa_renda", "foreign_key", 1),
        ],
    )


def test_sql_and_query_commands_run_against_warehouse(built, capsys):
    statement = "SELECT count(*) AS facts FROM fct_transacoes JOIN dim_tempo USING (sk_tempo) WHERE num_mes = 10"
    assert cli.main(["sql", "--warehouse", built.root, statement]) == 0
    assert "|3 " in capsys.readouterr().out
    assert (
        cli.main(["query", "--warehouse", built.root, "city_volume", "year=2026"]) == 0
    )
    assert "GRAMADO" in capsys.readouterr().out


def test_maintenance_commands_do_not_change_reports(spark, built, warehouse, tmp_path):
    commands = [
        "star",
        "flat",
        "compact fct_transacoes",
        f"report monthly_volume --output {tmp_path}/out",
    ]
    assert [
        cli.main([*command.split(), "--warehouse", warehouse.root])
        for command in commands
    ] == [0] * 4
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), built.read(reports.MONTHLY_VOLUME)
    )


def test_undated_submissions_are_deduplicated_by_content(warehouse, tmp_path):
    def submit(paths: staging.FeedPaths, modified_at: datetime) -> int:
        for path in paths.all:
            os.utime(path, (0, modified_at.timestamp()))
        assert (
            cli.main(["load", "--warehouse", warehouse.root, *build_feed_args(paths)])
            == 0
        )
        return warehouse.read(s.TRANSACTIONS).count()

    line = "a1;101;1;10;5001;01/10/2025 00:00:00;1;DEBITO;x\n"
    assert (
        submit(
            golden.write_first_delivery(tmp_path / "again"), datetime(2026, 1, 16, 8)
        )
        == 9
    )
    assert (
        submit(
            golden.write_later_delivery(tmp_path / "morning", transactions=line),
            datetime(2026, 1, 16, 9),
        )
        == 10
    )
    assert (
        submit(
            golden.write_later_delivery(tmp_path / "noon", transactions=line * 2),
            datetime(2026, 1, 16, 12),
        )
        == 12
    )
    assert (
        submit(
            golden.write_later_delivery(tmp_path / "next", transactions=line),
            datetime(2026, 1, 17, 9),
        )
        == 12
    )
    outcomes_df = (
        warehouse.read(s.SUBMISSIONS)
        .where("status != 'started'")
        .orderBy("dat_remessa")
    )
    expected = [
        ("skipped", 20, 0),
        ("loaded", 1, 1),
        ("loaded", 2, 2),
        ("skipped", 1, 0),
    ]
    assert tuples(outcomes_df.select("status", "rows_read", "rows_loaded")) == expected
    assert warehouse.deliveries(s.TRANSACTIONS) == {golden.DAY, NEXT_DAY}


def test_interrupted_submission_must_be_resumed_before_other_loads(
    warehouse, tmp_path, stop_at
):
    lines = "a1;101;1;10;5001;01/10/2025 00:00:00;1;DEBITO;x\nzz;101;1;10;5001;01/10/2025 00:00:00;1;DEBITO;x"
    paths = golden.write_later_delivery(tmp_path, transactions=lines)
    other_paths = golden.write_later_delivery(tmp_path / "other", members="e5;Eva;;;")
    with stop_at(s.REJECTED_TRANSACTIONS):
        submissions.load_submission(warehouse, paths, NEXT_RUN, quarantine=True)
    for delivery_date in (None, NEXT_DAY):
        with pytest.raises(staging.DeliveryConflict):
            build.load_files(warehouse, other_paths, delivery_date, quarantine=True)
    assert (
        submissions.load_submission(warehouse, paths, quarantine=True).dat_remessa
        == NEXT_RUN
    )
    assert [
        warehouse.read(table).count()
        for table in (s.TRANSACTIONS, s.REJECTED_TRANSACTIONS)
    ] == [10, 2]


def test_missing_file_fails_load(tmp_path, spark):
    paths = golden.write_first_delivery(tmp_path)
    feed_args = build_feed_args(
        staging.FeedPaths(paths.members, f"{tmp_path}/absent.csv", paths.transactions)
    )
    assert (
        cli.main(
            [
                "load",
                "--warehouse",
                f"{tmp_path}/dw",
                "--delivery",
                "2026-01-15",
                *feed_args,
            ]
        )
        == 1
    )
    assert not (tmp_path / "dw").exists()


def test_reloading_same_delivery_writes_nothing(warehouse, tmp_path):
    assert (
        staging.load_csv_delivery(
            warehouse, golden.write_first_delivery(tmp_path), golden.DAY
        )
        == []
    )
    assert not list_load_partitions(tmp_path)


def test_header_only_files_write_nothing(warehouse, tmp_path):
    assert (
        staging.load_csv_delivery(
            warehouse, golden.write_later_delivery(tmp_path), NEXT_DAY
        )
        == []
    )
    assert not list_load_partitions(tmp_path)


def test_different_rows_for_loaded_delivery_date_raise_conflict(warehouse, tmp_path):
    with pytest.raises(staging.DeliveryConflict):
        staging.load_csv_delivery(
            warehouse,
            golden.write_later_delivery(tmp_path, members="e5;Eva;;;"),
            golden.DAY,
        )


def test_partially_staged_delivery_raises_conflict(warehouse, tmp_path):
    warehouse.append(
        s.TRANSACTIONS,
        warehouse.read(s.TRANSACTIONS).limit(1).withColumn("dat_lote", lit(NEXT_DAY)),
    )
    paths = golden.write_later_delivery(
        tmp_path, transactions="a1;101;1;10;5001;01/10/2025 00:00:00;1;DEBITO;x\n" * 2
    )
    with pytest.raises(staging.DeliveryConflict):
        staging.load_csv_delivery(warehouse, paths, NEXT_DAY)


@pytest.mark.parametrize(
    "lines",
    [
        {"transactions": "zz;101;1;10;5001;01/10/2025 00:00:00;1;DEBITO;x"},
        {"transactions": "a1;101;1;10;5001;01/10/2025 00:00:00;1;DEBITO;x;surplus"},
        {"members": "e5;Eva;;1;"},
    ],
    ids=["unknown member", "surplus field", "band without text"],
)
def test_constraint_violation_fails_load_before_any_write(warehouse, tmp_path, lines):
    paths = golden.write_later_delivery(
        tmp_path, branches="9,coop nova,1,sede", **lines
    )
    with pytest.raises(staging.ConstraintViolation):
        staging.load_csv_delivery(warehouse, paths, NEXT_DAY)
    assert not list_load_partitions(tmp_path)


def test_flat_refresh_updates_only_indicators_by_default(warehouse):
    def get_first_member_row() -> tuple:
        member_df = warehouse.read(s.FLAT).where("num_cpf_cnpj = 'a1'")
        return tuples(
            member_df.select(
                "des_agencia_principal",
                "qtd_transacoes_3m",
                "vlr_total_3m",
                "dat_geracao_flat",
            )
        )[0]

    flat.refresh_flat_table(warehouse, date(2026, 2, 15), NEXT_RUN)
    assert get_first_member_row() == ("CENTRO", 3, D("114.44"), NEXT_RUN)
    flat.refresh_flat_table(
        warehouse, date(2026, 2, 15), NEXT_RUN, update=s.FLAT.columns
    )
    assert get_first_member_row() == ("NORTE", 3, D("114.44"), NEXT_RUN)


def test_reload_preserves_surrogate_keys_and_adds_facts_for_extended_calendar(
    warehouse, tmp_path
):
    paths = golden.write_later_delivery(
        tmp_path, members="a1;Ana Nova;01/01/2001;1;baixa\na0;Zero;;;\nd4;Davi Luz;;;"
    )
    staging.load_csv_delivery(warehouse, paths, NEXT_DAY)
    facts_before = set(tuples(warehouse.read(s.FACTS)))
    star.load_star(
        warehouse, Period(date(2025, 12, 1), date(2026, 2, 1)), NEXT_RUN, "pt_BR"
    )

    first_run_time = golden.RUN_TIME
    assert_same_rows(
        warehouse.read(s.DIM_MEMBER).select(
            "sk_associado", "des_nome_associado", "des_faixa_renda", "dat_carga"
        ),
        [
            (1, "ANA NOVA", "BAIXA", first_run_time),
            (2, "JO?O REIS", "MEDIA", first_run_time),
            (3, "CLÉO DIAS", None, first_run_time),
            (4, "DAVI LUZ", None, first_run_time),
            (5, "ZERO", None, NEXT_RUN),
        ],
    )
    facts_after = tuples(warehouse.read(s.FACTS))
    assert len(facts_after) == 8 and facts_before < set(facts_after)
    new_year_df = warehouse.read(s.DIM_CALENDAR).where("dat_completa = '2026-01-01'")
    assert tuples(new_year_df.select("sk_tempo", "des_mes", "des_dia_semana")) == [
        (366, "Janeiro", "Quinta-feira")
    ]


def test_replay_loads_quarantined_rows_for_late_arriving_member(
    warehouse, tmp_path, caplog, stop_at
):
    orphan_line = "e5;101;1;50;5005;01/11/2025 10:00:00;7,00;DEBITO;canoas\n"
    paths = golden.write_later_delivery(
        tmp_path / "early",
        transactions=orphan_line * 2 + orphan_line.replace("5005", "") + "a;" * 12,
    )
    with caplog.at_level(logging.INFO, "cardmart"):
        staging.load_csv_delivery(warehouse, paths, NEXT_DAY, quarantine=True)
    assert (
        "'rows_rejected': 3" in caplog.text
        and "nulls {'num_plastico': 1}" in caplog.text
    )
    assert tuples(warehouse.read(s.REJECTED_LINES).select("feed", "line")) == [
        ("transacoes", "a;" * 12)
    ]

    paths = golden.write_later_delivery(tmp_path / "late", members="e5;Eva;;;")
    staging.load_csv_delivery(warehouse, paths, date(2026, 1, 17))
    with stop_at(s.TRANSACTIONS):
        replay.replay_quarantine(warehouse)
    for _ in range(2):
        replay.replay_quarantine(warehouse)

    ids = [row[0] for row in tuples(warehouse.read(s.TRANSACTIONS))]
    assert len(ids) == len(set(ids)) == 11
    assert_same_rows(
        replay.get_quarantined_transactions(warehouse).select("reasons"),
        [("null_key",), ("null_card,unknown_member",)],
    )
