"""Load the star schema: dimensions first, then one fact row per valid card transaction."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, monotonically_increasing_id, to_date

from cardmart import columns as c
from cardmart import schema as s
from cardmart.operators.joins import (
    DIGEST_COLUMN,
    Lookup,
    rekey_by_digest,
    fits_broadcast,
    lookup,
    apply_lookups,
)
from cardmart.operators.keys import highest
from cardmart.periods import Period
from cardmart.plans import dimensions
from cardmart.session import run_concurrently
from cardmart.sources.scratch import materialize, scratch_scope
from cardmart.sources.warehouse import Step, Warehouse, repartition_for_write

logger = logging.getLogger(__name__)

# Join small dimensions first to reduce row count and width before any shuffle.
JOIN_ORDER = (
    s.DIM_MODE,
    s.DIM_CALENDAR,
    s.DIM_BRANCH,
    s.DIM_CITY,
    s.DIM_MEMBER,
    s.DIM_CARD,
)
# A staged row with no match in one of these dimensions is skipped, but may become eligible in a later load.
REQUIRED_DIMENSIONS = (s.DIM_CALENDAR, s.DIM_BRANCH, s.DIM_MEMBER)
JOB = "star"


def load_star(
    warehouse: Warehouse, period: Period, run_time: datetime, locale: str = "en"
) -> None:
    """Build or incrementally update the star schema from staging, with a calendar that includes `period`.

    Staged ids and dimension keys increase monotonically, so each run records their high-water marks and the
    next run reads only rows above them. The marks take effect once the run's facts are committed. That is the
    final step and is atomic, so an interrupted run is safe to retry.
    """
    spark = warehouse.spark
    warehouse.create_tables()
    run_no, watermarks = _get_last_run(warehouse)
    is_new = (
        col(c.TRANSACTION_ID) > watermarks[c.TRANSACTION_ID]
        if watermarks
        else lit(True)
    )
    new_transactions = warehouse.read(s.TRANSACTIONS).where(is_new)

    def prepare_facts() -> DataFrame | None:
        """Load master data dimensions, record the run and return candidate fact rows, or None if nothing is new."""
        load_tasks = dimensions.build_master_data_loads(
            warehouse, period, run_time, locale
        )
        max_id, *_ = run_concurrently(
            spark, partial(highest, new_transactions, c.TRANSACTION_ID), *load_tasks
        )
        max_key_tasks = [
            partial(warehouse.last_number, table) for table in REQUIRED_DIMENSIONS
        ]
        calendar = warehouse.read(s.DIM_CALENDAR)
        in_calendar, *max_keys = run_concurrently(
            spark, partial(_read_staged_for_days, warehouse, calendar), *max_key_tasks
        )
        new_watermarks = {
            table.surrogate: key for table, key in zip(REQUIRED_DIMENSIONS, max_keys)
        }
        new_watermarks[c.TRANSACTION_ID] = max(
            max_id, watermarks.get(c.TRANSACTION_ID, 0)
        )
        if new_watermarks == watermarks:
            return None
        candidates = in_calendar.where(is_new)
        if watermarks:
            candidates = candidates.unionByName(
                materialize(_admitted_since(warehouse, watermarks))
            )
        record_run = partial(
            warehouse.record, s.STAR_RUNS, [{"run_no": run_no + 1, **new_watermarks}]
        )
        # Rows with a delivery date already passed foreign key checks during staging.
        run_concurrently(
            spark,
            record_run,
            partial(hold_orphans, warehouse, candidates.where(isnull(c.BATCH_DATE))),
        )
        return candidates

    with scratch_scope(spark):
        candidates, *_ = run_concurrently(
            spark,
            prepare_facts,
            *dimensions.build_transaction_dimension_loads(
                warehouse, new_transactions, run_time
            ),
        )
        if candidates is not None:
            append_facts(warehouse, candidates, run_time, Step(JOB, run_no + 1))


def hold_orphans(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Copy transactions with no matching member or branch dimension row to `pen_transacoes` for later retry.

    Distinct foreign keys are checked first, so full rows are only read if some key is unmatched.
    """
    lookups = {
        table: Lookup(_read_dimension_keys(warehouse, table), table.key, "left")
        for table in (s.DIM_BRANCH, s.DIM_MEMBER)
    }
    candidates, lookups[s.DIM_MEMBER] = rekey_by_digest(
        transactions.where(col(c.PAYMENT_MODE).isin(*c.PAYMENT_MODES)),
        lookups[s.DIM_MEMBER],
    )
    join_keys = [key for dim_lookup in lookups.values() for key in dim_lookup.keys]
    key_counts = candidates.groupBy(*join_keys).count()
    for dim_lookup in lookups.values():
        key_counts = key_counts.join(
            dim_lookup.table, list(dim_lookup.keys), dim_lookup.how
        )
    unmatched_keys = key_counts.where(
        " OR ".join(f"{table.surrogate} IS NULL" for table in lookups)
    )
    if orphan_count := unmatched_keys.agg(F.sum("count")).first()[0]:
        logger.warning(
            "%d transactions wait for their member or branch in %s",
            orphan_count,
            s.PENDING_TRANSACTIONS.name,
        )
        warehouse.append(
            s.PENDING_TRANSACTIONS,
            lookup(candidates, materialize(unmatched_keys), join_keys, "left_semi"),
        )
        warehouse.merge_recent(s.PENDING_TRANSACTIONS, DataFrame.distinct)


def append_facts(
    warehouse: Warehouse, transactions: DataFrame, run_time: datetime, step: Step
) -> None:
    """Append one fact row for each transaction whose required dimension keys resolve."""
    facts = resolve_keys(warehouse, transactions)
    if not _is_distributed_by_joins(warehouse, transactions):
        facts = repartition_for_write(facts, s.FACTS)
    # Generate surrogate keys after the last shuffle, so that a retried task can't duplicate another task's keys.
    # Allowing gaps in the keys avoids writing the facts twice.
    surrogate_key = monotonically_increasing_id() + (warehouse.last_number(s.FACTS) + 1)
    warehouse.append(
        s.FACTS,
        dimensions.with_load_time(
            facts.withColumn(s.FACTS.surrogate, surrogate_key), run_time
        ),
        step,
    )


def resolve_keys(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Look up dimension surrogate keys, dropping rows that are unmatched in any dimension other than city."""
    join_types = {
        table: "inner" if s.FACTS.field(table.surrogate).required else "left"
        for table in JOIN_ORDER
    }
    lookups = {
        table: Lookup(_read_dimension_keys(warehouse, table), table.key, how)
        for table, how in join_types.items()
    }
    rekeyed, lookups[s.DIM_MEMBER] = rekey_by_digest(
        transactions.withColumn(c.DAY, to_date(c.TRANSACTION_TIME)),
        lookups[s.DIM_MEMBER],
    )
    return (
        apply_lookups(rekeyed, list(lookups.values()))
        .drop(DIGEST_COLUMN)
        .withColumnRenamed(c.TRANSACTION_TIME, "dat_hora_transacao")
    )


def described_facts(warehouse: Warehouse) -> DataFrame:
    """Return facts enriched with dimension natural keys, income band description, branch name and card account."""
    attributes = {
        s.DIM_MEMBER: [c.INCOME_BAND_DESCRIPTION],
        s.DIM_BRANCH: [c.BRANCH_NAME],
        s.DIM_CARD: [c.ACCOUNT],
    }
    # These joins widen the rows, so run the ones that may need a shuffle first.
    lookups = [
        Lookup(
            _read_dimension_keys(warehouse, table, *attributes.get(table, [])),
            [table.surrogate],
            "left",
        )
        for table in reversed(JOIN_ORDER)
    ]
    return apply_lookups(warehouse.read(s.FACTS), lookups)


def _read_dimension_keys(
    warehouse: Warehouse, table: s.Table, *attributes: str
) -> DataFrame:
    return warehouse.read(table).selectExpr(table.surrogate, *table.key, *attributes)


def _is_distributed_by_joins(warehouse: Warehouse, transactions: DataFrame) -> bool:
    """Return whether key resolution ends in a shuffle join where transactions outnumber dimension rows.

    If so, each task has enough rows to write one file per month, and no repartition is needed.
    """
    shuffled_dimensions = [
        keys
        for keys in (
            _read_dimension_keys(warehouse, table) for table in JOIN_ORDER[-2:]
        )
        if not fits_broadcast(keys)
    ]
    return (
        bool(shuffled_dimensions)
        and transactions.count() > shuffled_dimensions[-1].count()
    )


def _read_staged_for_days(warehouse: Warehouse, days: DataFrame) -> DataFrame:
    """Read staged transactions for the given days. The date filter is pushed down to skip other months' files."""
    return warehouse.read_periods(
        s.TRANSACTIONS, Period.runs(day for (day,) in days.select(c.DAY).collect())
    )


def _get_last_run(warehouse: Warehouse) -> tuple[int, dict[str, int]]:
    """Return the run number and high-water marks of the last run that committed its facts."""
    run_no = warehouse.last_step(s.FACTS, JOB)
    if run_no < 0:
        if warehouse.last_number(s.FACTS):
            raise RuntimeError(
                f"{s.FACTS.name} has facts from another job, which a batch load would double"
            )
        return 0, {}
    # A run may have several attempts. The successful one is the last, and has the highest high-water marks.
    attempts = (
        warehouse.read(s.STAR_RUNS)
        .where(col("run_no") == run_no)
        .drop("run_no")
        .collect()
    )
    return run_no, max(attempts).asDict()


def _admitted_since(warehouse: Warehouse, covered: dict[str, int]) -> DataFrame:
    """Return previously skipped rows whose day, branch or member arrived after the `covered` high-water marks.

    Staging is only read for new calendar days. Rows that lacked a branch or member come from the pending table.
    """
    new_days, *new_parents = (
        _read_dimension_keys(warehouse, table).where(
            f"{table.surrogate} > {covered[table.surrogate]}"
        )
        for table in REQUIRED_DIMENSIONS
    )
    on_new_days = _read_staged_for_days(warehouse, new_days)
    pending = (
        warehouse.read(s.PENDING_TRANSACTIONS)
        .distinct()
        .withColumn(c.DAY, to_date(c.TRANSACTION_TIME))
    )
    parent_lookups = [
        Lookup(new_keys, table.key, "left")
        for table, new_keys in zip(REQUIRED_DIMENSIONS[1:], new_parents)
    ]
    retryable = apply_lookups(
        pending, [Lookup(new_days, [c.DAY], "left_anti"), *parent_lookups]
    )
    retryable = retryable.dropna(
        "all", subset=[table.surrogate for table in REQUIRED_DIMENSIONS[1:]]
    )
    candidates = on_new_days.unionByName(
        retryable.select(s.TRANSACTIONS.columns), allowMissingColumns=True
    )
    return candidates.where(col(c.TRANSACTION_ID) <= covered[c.TRANSACTION_ID])
