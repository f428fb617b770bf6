"""Expose the warehouse jobs as query functions that take `(spark, data_dir)`.

`data_dir` is a warehouse, or a directory of `<table>.parquet` datasets, containing the staging tables and
pending raw deliveries. It is read-only. Jobs that write run on a fork in scratch space and return the stored
result, so these queries act as a dry run of the pending deliveries.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from cardmart import columns as c
from cardmart import schema as s
from cardmart.periods import REPORT_DAY, REPORT_YEAR, Period, start_of_day, shift_month
from cardmart.plans import (
    cleaning,
    dimensions,
    flat,
    history,
    replay,
    reports,
    staging,
    star,
    validation,
    withdrawal,
)
from cardmart.plans.cleaning import Feeds
from cardmart.sources.scratch import materialize
from cardmart.sources.warehouse import Warehouse, read_tables

DESCRIBED_FACT_COLUMNS = (
    *[name for name in s.FACTS.columns if name != c.LOAD_TIME],
    *(
        c.DAY,
        c.MEMBER_ID,
        c.INCOME_BAND_DESCRIPTION,
        *c.BRANCH_KEY,
        c.BRANCH_NAME,
        c.CARD,
        c.ACCOUNT,
        c.PAYMENT_MODE,
        c.CITY,
    ),
)


def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the member feed, keeping the row with the latest join date per member and delivery."""
    members = cleaning.clean_members(Warehouse(spark, data_dir).read(s.RAW_MEMBERS))
    return members.select(c.BATCH_DATE, *s.RAW_MEMBERS.columns, c.LINE_ID)


def clean_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the branch feed, keeping the first row per branch and delivery."""
    branches = cleaning.clean_branches(Warehouse(spark, data_dir).read(s.RAW_BRANCHES))
    return branches.select(c.BATCH_DATE, *s.RAW_BRANCHES.columns, c.LINE_ID)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the transaction feed, returning one row per input row."""
    transactions = cleaning.clean_values(
        Warehouse(spark, data_dir).read(s.RAW_TRANSACTIONS)
    )
    return transactions.select(c.BATCH_DATE, *c.TRANSACTION_VALUE_COLUMNS)


def derive_income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the income band codes and descriptions from each delivery's members."""
    return cleaning.extract_income_bands(clean_members(spark, data_dir)).orderBy(
        c.BATCH_DATE, c.INCOME_BAND, c.INCOME_BAND_DESCRIPTION
    )


def load_income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income band table after loading all deliveries."""
    warehouse = Warehouse(spark, data_dir).fork([s.BANDS])
    staging.store_parents(
        warehouse,
        {
            s.BANDS: materialize(
                validation.validate_bands(clean_members(spark, data_dir))
            )
        },
    )
    return warehouse.published(s.BANDS)


def load_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged branches after loading all deliveries."""
    warehouse, load_deliveries = _prepare_staging_fork(spark, data_dir, s.RAW_BRANCHES)
    load_deliveries()
    return warehouse.published(s.BRANCHES)


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged members after loading all deliveries."""
    warehouse, load_deliveries = _prepare_staging_fork(spark, data_dir, s.RAW_MEMBERS)
    load_deliveries()
    return warehouse.published(s.MEMBERS)


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries and return the newly staged transactions with their assigned IDs."""
    warehouse, load_deliveries = _prepare_staging_fork(spark, data_dir)
    last_id = warehouse.last_number(s.TRANSACTIONS)
    load_deliveries()
    new_transactions = warehouse.read(s.TRANSACTIONS).where(
        col(c.TRANSACTION_ID) > last_id
    )
    return new_transactions.select(
        c.TRANSACTION_ID, c.BATCH_DATE, *c.TRANSACTION_VALUE_COLUMNS
    )


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that fail validation, with their raw values and all rejection reasons."""
    warehouse, _ = _prepare_quarantine_fork(spark, data_dir)
    return warehouse.published(s.REJECTED_TRANSACTIONS)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions released from quarantine because their parent records arrived in a later delivery."""
    warehouse, parents = _prepare_quarantine_fork(spark, data_dir)
    staging.store_parents(warehouse, parents)
    replay.replay_quarantine(warehouse)
    return warehouse.published(s.RELEASED_TRANSACTIONS)


def staging_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from a failed load and return the staged transaction totals for every member.

    The last delivery's load is interrupted after its members are written, completed by a new run and then
    resubmitted. The totals must match those of an uninterrupted load.
    """
    source_warehouse = Warehouse(spark, data_dir)
    warehouse = source_warehouse.fork(s.STAGING_TABLES)
    raw_feeds = Feeds.raw(source_warehouse)
    last_batch_date = max(raw_feeds.deliveries(), default=None)
    last_delivery = raw_feeds.where(col(c.BATCH_DATE) == last_batch_date)

    staging.load_deliveries(
        warehouse,
        raw_feeds.where(col(c.BATCH_DATE) != last_batch_date),
        quarantine=True,
    )
    if interrupted_load := staging.prepare_load(warehouse, last_delivery):
        staging.store_parents(warehouse, interrupted_load.parents)
    for _ in range(2):
        staging.load_deliveries(
            Warehouse(spark, warehouse.root), last_delivery, quarantine=True
        )
    return reports.compute_member_totals(warehouse)


def member_activity(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Build the flat table from scratch for the three complete months before `as_of`."""
    warehouse = Warehouse(spark, data_dir).fork(s.STAGING_TABLES)
    flat.refresh_flat_table(warehouse, as_of, start_of_day(as_of))
    return warehouse.published(s.FLAT)


def member_activity_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Build the flat table as of one month before `as_of`, then refresh it after loading the deliveries."""
    warehouse, load_deliveries = _prepare_staging_fork(spark, data_dir)
    previous_as_of = shift_month(as_of, -1).replace(day=min(as_of.day, 28))
    flat.refresh_flat_table(warehouse, previous_as_of, start_of_day(previous_as_of))
    load_deliveries()
    flat.refresh_flat_table(warehouse, as_of, start_of_day(as_of))
    return warehouse.published(s.FLAT)


def member_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries and return every staged transaction with its point-in-time member version."""
    warehouse, load_deliveries = _prepare_staging_fork(spark, data_dir)
    load_deliveries()
    history.load_member_history(warehouse)
    return history.described_history(warehouse)


def star_schema_load(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the star schema and return its facts enriched with dimension attributes."""
    return star.described_facts(_fork_with_star(spark, data_dir, year)).select(
        *DESCRIBED_FACT_COLUMNS
    )


def fact_transactions(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the star schema and return the fact table as stored: keys, timestamp, amount and load time."""
    return _fork_with_star(spark, data_dir, year).published(s.FACTS)


def star_schema_reload(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Load the star schema once before the deliveries and twice after them, then return the enriched facts."""
    warehouse, load_deliveries = _prepare_staging_fork(spark, data_dir)
    first_run_time = start_of_day(REPORT_DAY)
    star.load_star(warehouse, Period.year(year), first_run_time)
    load_deliveries()
    for day_offset in (1, 2):
        star.load_star(
            warehouse, Period.year(year), first_run_time + timedelta(day_offset)
        )
    return star.described_facts(warehouse).select(*DESCRIBED_FACT_COLUMNS)


def delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    delivery: date = date(2025, 12, 2),
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Load all deliveries into staging and the star schema, roll back `delivery` and return the impact per member."""
    warehouse, load_deliveries = _prepare_staging_fork(spark, data_dir)
    load_deliveries()
    star.load_star(warehouse, Period.year(year), start_of_day(REPORT_DAY))
    members_before = warehouse.read(s.MEMBERS)
    transactions_before = warehouse.read(s.TRANSACTIONS)
    withdrawal.roll_back_delivery(warehouse, delivery, start_of_day(REPORT_DAY))
    return withdrawal.compute_member_impact(
        warehouse, members_before, transactions_before
    )


def monthly_volume(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the star schema and return transaction count and volume per cooperative and month."""
    return reports.monthly_volume(_fork_with_star(spark, data_dir, year))


def average_ticket(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the star schema and return the average amount per income band and payment mode."""
    return reports.average_ticket(_fork_with_star(spark, data_dir, year))


def dim_calendar(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Load the calendar dimension for `year`, then extend it in a second run to every year with staged transactions."""
    warehouse = Warehouse(spark, data_dir).fork([s.TRANSACTIONS])
    dimensions.load_calendar(
        warehouse, dimensions.generate_period_days(spark, Period.year(year))
    )
    first_run_df = warehouse.read(s.DIM_CALENDAR)
    dimensions.load_calendar(
        warehouse, dimensions.generate_active_year_days(warehouse.read(s.TRANSACTIONS))
    )
    return _with_first_run_keys(warehouse, s.DIM_CALENDAR, first_run_df)


def dim_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member dimension, loaded before and after the deliveries."""
    return _run_initial_and_incremental_loads(
        *_prepare_staging_fork(spark, data_dir, s.RAW_MEMBERS),
        s.DIM_MEMBER,
        dimensions.load_members,
    )


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch dimension, loaded before and after the deliveries."""
    return _run_initial_and_incremental_loads(
        *_prepare_staging_fork(spark, data_dir, s.RAW_BRANCHES),
        s.DIM_BRANCH,
        dimensions.load_branches,
    )


def dim_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card dimension, loaded before and after the deliveries."""

    def load_dimension(warehouse: Warehouse, run_time: datetime) -> None:
        dimensions.load_cards(
            warehouse, _get_pending_transactions(warehouse, s.DIM_CARD), run_time
        )

    return _run_initial_and_incremental_loads(
        *_prepare_staging_fork(spark, data_dir), s.DIM_CARD, load_dimension
    )


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city dimension, loaded before and after the deliveries. `run_no` is the run that inserted each city."""

    def load_dimension(warehouse: Warehouse, _: datetime) -> None:
        dimensions.load_cities(
            warehouse, _get_pending_transactions(warehouse, s.DIM_CITY)
        )

    cities = _run_initial_and_incremental_loads(
        *_prepare_staging_fork(spark, data_dir), s.DIM_CITY, load_dimension
    )
    return cities.withColumn("run_no", when(isnull("sk_first_run"), 2).otherwise(1))


def dim_payment_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment modes seeded in a new warehouse, with the staged transaction totals for each."""
    warehouse = Warehouse(spark, data_dir).fork([s.TRANSACTIONS])
    warehouse.create_tables()
    return reports.compute_mode_totals(warehouse)


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every member with the count, volume and latest timestamp of all their staged transactions."""
    return reports.compute_member_totals(Warehouse(spark, data_dir))


def principal_branch(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return each active member's most used branch and their transaction count there for the three months before `as_of`."""
    period = Period.months_before(as_of)
    transactions, branches = read_tables(
        spark, data_dir, s.TRANSACTIONS, s.BRANCHES, period=period
    )
    activity = flat.aggregate_with_principal_branch(
        flat.to_activity_summaries(transactions), branches, [c.MEMBER_ID]
    )
    return activity.select(
        c.MEMBER_ID,
        *flat.PRINCIPAL_BRANCH_COLUMNS,
        "principal_count",
        flat.COUNT_COLUMN,
    )


def _fork_with_star(spark: SparkSession, data_dir: str, year: int) -> Warehouse:
    """Fork `data_dir` and load the star schema for `year` into the fork."""
    warehouse = Warehouse(spark, data_dir).fork(s.STAGING_TABLES)
    star.load_star(warehouse, Period.year(year), start_of_day(REPORT_DAY))
    return warehouse


def _prepare_staging_fork(
    spark: SparkSession, data_dir: str, *feeds: s.Table
) -> tuple[Warehouse, Callable[[], object]]:
    """Return a fork of the staging tables and a callable that loads deliveries from `feeds` (default: all) into it."""
    source_warehouse = Warehouse(spark, data_dir)
    tables_by_feed = {
        s.RAW_MEMBERS: (s.BANDS, s.MEMBERS),
        s.RAW_BRANCHES: (s.BRANCHES,),
    }
    tables = [
        table for feed in feeds for table in tables_by_feed[feed]
    ] or s.STAGING_TABLES
    warehouse = source_warehouse.fork(
        tables
        if source_warehouse.is_new(s.LEDGER)
        else [*tables, s.LEDGER, *s.ARCHIVES.values()]
    )
    return warehouse, partial(
        staging.load_deliveries,
        warehouse,
        Feeds.raw(source_warehouse, *feeds),
        quarantine=True,
    )


def _prepare_quarantine_fork(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, validation.Parents]:
    """Fork the parent tables and quarantine rejected transactions. Return the fork and the parent validation results."""
    source_warehouse = Warehouse(spark, data_dir)
    warehouse = source_warehouse.fork([s.BANDS, s.BRANCHES, s.MEMBERS])
    raw_feeds = Feeds.raw(source_warehouse)
    parents = validation.validate_parents(warehouse, raw_feeds)
    validated_df = validation.validate_transactions(
        warehouse, raw_feeds.transactions, parents
    )
    staging.quarantine_transactions(
        warehouse, staging.with_row_numbers(validated_df.where(validation.REJECTED))
    )
    return warehouse, parents


def _get_pending_transactions(warehouse: Warehouse, dimension: s.Table) -> DataFrame:
    """Return all staged transactions for a dimension's initial load, or only delivered ones for its incremental load."""
    staged_df = warehouse.read(s.TRANSACTIONS)
    return (
        staged_df
        if warehouse.is_new(dimension)
        else staged_df.where(isnotnull(c.BATCH_DATE))
    )


def _run_initial_and_incremental_loads(
    warehouse: Warehouse,
    load_deliveries: Callable[[], object],
    table: s.Table,
    load_dimension: Callable[[Warehouse, datetime], None],
) -> DataFrame:
    load_dimension(warehouse, start_of_day(REPORT_DAY))
    first_run_df = warehouse.read(table)
    load_deliveries()
    load_dimension(warehouse, start_of_day(REPORT_DAY) + timedelta(days=1))
    return _with_first_run_keys(warehouse, table, first_run_df)


def _with_first_run_keys(
    warehouse: Warehouse, table: s.Table, first_run_df: DataFrame
) -> DataFrame:
    """Return the dimension with each row's first-run surrogate key as `sk_first_run`, to show that keys are stable."""
    first_run_keys = first_run_df.select(
        *table.key, col(table.surrogate).alias("sk_first_run")
    )
    joined_df = warehouse.read(table).join(first_run_keys, list(table.key), "left")
    return joined_df.select(
        table.surrogate,
        "sk_first_run",
        *[name for name in table.columns if name != table.surrogate],
    )
