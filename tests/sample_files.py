"""Build the sample CSV files and compute expected results with Python's csv module and the reference SQL."""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow as pa

from cardmart import schema as s
from cardmart.functions.text import MISSING_MARKERS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_sql,
    tuples,
    write_dataset,
)

FeedFiles = dict[tuple[str, str], bytes]


def build_feed_files(lines: pa.Table) -> FeedFiles:
    """Reassemble the contents of each feed file from a table of raw records."""
    records_by_file = defaultdict(list)
    for feed, file_name, _, record in sorted(
        tuples(lines.select(["nom_feed", "nom_arquivo", "id_linha", "bin_linha"]))
    ):
        records_by_file[feed, file_name].append(record + b"\n")
    return {
        file_key: b"".join(records) for file_key, records in records_by_file.items()
    }


def parse_feed_records(files: FeedFiles, delivery_date: date) -> list[dict]:
    records = []
    for (feed, file_name), content in files.items():
        text = content.decode("latin-1").lstrip("\n")
        delimiter = max(";,\t|", key=text.partition("\n")[0].count)
        header, *rows = filter(
            None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        )
        for row in rows:
            values = {
                column: value
                for column, value in zip(header, row)
                if value not in MISSING_MARKERS
            }
            if len(row) <= len(header):
                records.append(
                    dict(
                        values,
                        nom_feed=feed,
                        nom_arquivo=file_name,
                        id_linha=len(records),
                        dat_lote=delivery_date,
                    )
                )
    return records


def write_expected_staging_tables(records: list[dict], output_dir: Path) -> str:
    """Write the staging tables expected from loading the records into an empty warehouse."""
    raw_tables = {
        table: [
            tuple(map(record.get, table.stored_columns))
            for record in records
            if record["nom_feed"] == feed
        ]
        for feed, table in s.FEEDS.items()
    }
    raw_dir = write_dataset(output_dir / "raw", raw_tables)
    statement_names = {
        s.BANDS: "load_income_bands",
        s.BRANCHES: "load_branches",
        s.MEMBERS: "load_members",
    }
    staging_tables = {
        table: tuples(run_reference_sql(raw_dir, name))
        for table, name in statement_names.items()
    }
    appended_rows = tuples(run_reference_sql(raw_dir, "appended_transactions"))
    staging_tables[s.TRANSACTIONS] = [
        (transaction_id, *row[1:]) for transaction_id, row in enumerate(appended_rows)
    ]
    return write_dataset(output_dir / "staged", staging_tables)


def assert_staging_tables_match(result: pa.Table, staged_dir: str) -> None:
    statement = f"""
        SELECT {", ".join(result.column_names[1:])}
        FROM stg_transacoes JOIN stg_associados USING (num_cpf_cnpj)
        JOIN stg_agencias USING (cod_cooperativa, cod_agencia)
        LEFT JOIN dim_faixa_renda USING (cod_faixa_renda)
    """
    assert_same_rows(
        result.drop_columns("id_transacao"),
        connect_duckdb(staged_dir).sql(statement).fetchall(),
    )
    ids = result["id_transacao"].to_pylist()
    assert len(set(ids)) == len(ids) and min(ids) > 0


def compute_control_totals(staged_dir: str) -> list[tuple]:
    outputs = {
        table.name: connect_duckdb(staged_dir).table(table.name).to_arrow_table()
        for table in s.STAGING_TABLES
    }
    statement_names = {
        "flat_associados": "member_activity",
        "dim_associado": "dim_member",
        "dim_agencia": "dim_branch",
        "dim_cartao": "dim_card",
        "dim_localidade": "dim_city",
        "fct_transacoes": "described_facts",
        "monthly_volume": "monthly_volume",
        "average_ticket": "average_ticket",
    }
    outputs |= {
        output: run_reference_sql(staged_dir, name)
        for output, name in statement_names.items()
    }
    totals = [("dim_tempo", 365, None), ("dim_modalidade", 2, None)]
    for name, rows in outputs.items():
        amounts = [
            rows[column]
            for column in {"vlr_transacao", "vlr_total_3m", "volume_total"}
            & {*rows.column_names}
        ]
        totals.append(
            (
                name,
                len(rows),
                sum(amounts[0].drop_null().to_pylist()) if amounts else None,
            )
        )
    return totals
