"""Streaming jobs exposed as query functions that take `(spark, data_dir)`.

Each function streams the files of a `<table>.parquet` in `data_dir` into a temporary warehouse, stops once all
available files are processed, and returns the stored result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardmart import columns as c
from cardmart import schema as s
from cardmart.periods import REPORT_DAY, REPORT_YEAR, Period
from cardmart.plans import star
from cardmart.plans.flat import with_band_text
from cardmart.plans.reports import MONTHLY_VOLUME
from cardmart.sources.warehouse import Warehouse
from cardmart.streaming import bursts, loads, summaries
from cardmart.streaming.arrivals import FileStreamSource

FILES_PER_BATCH = 1_000


def stream_stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw transactions, validate them against stored members and branches, and return the staged rows."""
    warehouse, source = _set_up_stream(
        spark, data_dir, s.RAW_TRANSACTIONS, s.MEMBERS, s.BRANCHES
    )
    loads.stage_transactions(warehouse, source).awaitTermination()
    return warehouse.read(s.TRANSACTIONS).select(
        c.BATCH_DATE, *c.TRANSACTION_VALUE_COLUMNS
    )


def stream_member_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming member upsert and return the members with their band descriptions."""
    warehouse, source = _set_up_stream(
        spark, data_dir, s.RAW_MEMBERS, s.MEMBERS, s.BANDS
    )
    # A delivery may span any number of files, so process them all in a single micro-batch.
    loads.upsert_members(warehouse, FileStreamSource(source.path)).awaitTermination()
    return with_band_text(warehouse.published(s.MEMBERS), warehouse.read(s.BANDS))


def stream_fact_load(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Run the streaming fact load and return the facts with their dimensions' natural keys."""
    warehouse, source = _set_up_stream(
        spark, data_dir, s.TRANSACTIONS, s.MEMBERS, s.BRANCHES, s.BANDS
    )
    loads.load_facts(warehouse, source, Period.year(year)).awaitTermination()
    fact_columns = (
        c.TRANSACTION_ID,
        "sk_cartao",
        "sk_localidade",
        "dat_hora_transacao",
        c.AMOUNT,
    )
    return star.described_facts(warehouse).select(
        *fact_columns, c.DAY, c.MEMBER_ID, *c.BRANCH_KEY, c.CARD, c.PAYMENT_MODE, c.CITY
    )


def stream_member_activity(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Stream transactions and return the three-month indicators for active members."""
    warehouse, source = _set_up_stream(spark, data_dir, s.TRANSACTIONS)
    summaries.track_member_activity(warehouse, source, as_of).awaitTermination()
    return summaries.current_rows(warehouse, summaries.MEMBER_INDICATORS)


def stream_monthly_volume(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Stream transactions and return the monthly volume report."""
    warehouse, source = _set_up_stream(
        spark, data_dir, s.TRANSACTIONS, s.MEMBERS, s.BRANCHES
    )
    summaries.track_monthly_volume(
        warehouse, source, Period.year(year)
    ).awaitTermination()
    return warehouse.published(MONTHLY_VOLUME)


def stream_card_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions and return the latest account for each card."""
    warehouse, source = _set_up_stream(spark, data_dir, s.TRANSACTIONS)
    summaries.track_card_accounts(warehouse, source).awaitTermination()
    return summaries.current_rows(warehouse, summaries.CARD_ACCOUNTS)


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions and return bursts of three or more on a card with gaps of at most ten minutes."""
    warehouse, source = _set_up_stream(spark, data_dir, s.TRANSACTIONS)
    bursts.detect_bursts(warehouse, source).awaitTermination()
    return bursts.current_bursts(warehouse)


def _set_up_stream(
    spark: SparkSession, data_dir: str, arriving: s.Table, *stored: s.Table
) -> tuple[Warehouse, FileStreamSource]:
    source_warehouse = Warehouse(spark, data_dir)
    return source_warehouse.fork(stored), FileStreamSource(
        source_warehouse.plain_path(arriving), FILES_PER_BATCH
    )
