"""Streaming staging and star schema loads that apply the batch jobs' rules to each micro-batch.

Each table supports a single writer, so load it from either the stream or the batch job, not both.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from cardmart import schema as s
from cardmart.periods import Period
from cardmart.plans import dimensions, staging, star
from cardmart.plans.cleaning import Feeds
from cardmart.plans.validation import validate_transactions
from cardmart.session import run_concurrently
from cardmart.sources.warehouse import Warehouse
from cardmart.streaming.arrivals import FileStreamSource, Batch


def stage_transactions(
    warehouse: Warehouse, arrivals: FileStreamSource
) -> StreamingQuery:
    """Clean incoming raw transactions, stage valid rows and quarantine the rest. Late data is never dropped."""

    def process_batch(batch: Batch) -> None:
        validated_df = validate_transactions(warehouse, batch.rows, parents={})
        staging.store_transactions(
            warehouse, staging.with_row_numbers(validated_df), batch.step
        )
        for table in (s.TRANSACTIONS, s.REJECTED_TRANSACTIONS):
            warehouse.merge_recent(table)

    warehouse.declare(s.TRANSACTIONS)
    return arrivals.start(
        arrivals.read(warehouse.spark, s.RAW_TRANSACTIONS),
        warehouse,
        "stage_transactions",
        process_batch,
    )


def upsert_members(warehouse: Warehouse, arrivals: FileStreamSource) -> StreamingQuery:
    """Upsert incoming member deliveries into the band and member tables, quarantining rejected rows.

    A delivery must arrive in a single micro-batch because it is deduplicated as a whole. The load ledger
    detects a replayed delivery and fails the stream if one is split across batches.
    """

    def process_batch(batch: Batch) -> None:
        staging.load_deliveries(warehouse, Feeds(members=batch.rows), quarantine=True)

    return arrivals.start(
        arrivals.read(warehouse.spark, s.RAW_MEMBERS),
        warehouse,
        "upsert_members",
        process_batch,
    )


def load_facts(
    warehouse: Warehouse, arrivals: FileStreamSource, period: Period, locale: str = "en"
) -> StreamingQuery:
    """Append a fact row for each incoming staged transaction, after loading its card and city dimensions.

    The calendar for `period` and the staged members and branches are loaded at startup. Rows that reference
    unknown members or branches are counted in the log and stored in `pen_transacoes`.
    """

    def process_batch(batch: Batch) -> None:
        run_time = datetime.now()
        dimension_loads = dimensions.build_transaction_dimension_loads(
            warehouse, batch.rows, run_time
        )
        run_concurrently(
            warehouse.spark,
            *dimension_loads,
            partial(star.hold_orphans, warehouse, batch.rows),
        )
        star.append_facts(warehouse, batch.rows, run_time, batch.step)
        warehouse.merge_recent(s.FACTS)

    warehouse.create_tables()
    run_concurrently(
        warehouse.spark,
        *dimensions.build_master_data_loads(warehouse, period, datetime.now(), locale),
    )
    return arrivals.start(
        arrivals.read(warehouse.spark, s.TRANSACTIONS),
        warehouse,
        "load_facts",
        process_batch,
    )
