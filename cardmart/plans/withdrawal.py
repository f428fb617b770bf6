"""Roll back a faulty delivery from staging and the star schema, even after later deliveries were loaded.

Bands, branches and members are restored from their archives. For transactions and facts, only the loads from that
delivery onward are rewritten. Remaining rows keep their surrogate keys, and deleted keys are never reused.

Each step derives its changes from tables that only later steps modify, and the ledger is updated last, so an
interrupted rollback can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, struct

from cardmart import columns as c
from cardmart import schema as s
from cardmart.functions.measures import count_and_volume, zero_if_null
from cardmart.operators.constraints import concat_failure_reasons
from cardmart.operators.joins import (
    DIGEST_COLUMN,
    Lookup,
    key_digest,
    lookup,
    apply_lookups,
)
from cardmart.operators.keys import with_sequential_ids
from cardmart.operators.merge import unseen
from cardmart.operators.sieve import BloomFilter
from cardmart.plans import dimensions, staging
from cardmart.plans.flat import with_band_text
from cardmart.plans.validation import MIN_DATE, REJECTED
from cardmart.session import run_concurrently
from cardmart.sources.scratch import materialize, scratch_scope
from cardmart.sources.warehouse import (
    Step,
    Warehouse,
    create_empty_df,
    repartition_for_write,
)

logger = logging.getLogger(__name__)

# A staged row no longer has its raw text, so it is quarantined in a format that parses back to the same values.
RAW_FORMAT_EXPRESSIONS = {
    c.TRANSACTION_TIME: rf"regexp_replace(string({c.TRANSACTION_TIME}), '^(\\d+)-(\\d+)-(\\d+)', '$3/$2/$1')",
    c.AMOUNT: f"translate(string({c.AMOUNT}), '.', ',')",
}
DIMENSION_LOADS = {
    s.MEMBERS: (s.DIM_MEMBER, dimensions.load_members),
    s.BRANCHES: (s.DIM_BRANCH, dimensions.load_branches),
}


class Correction(NamedTuple):
    """The changes a rollback makes to one parent table.

    `void` holds the invalidated archive rows, and `restored` the versions that their keys revert to.
    `delays` holds the keys whose first-seen date moves from `known_before` to `known_now` (null if deleted).
    """

    void: DataFrame
    restored: DataFrame
    delays: DataFrame


class Removal:
    """Staged `rows` to delete. They are relatively few, so a Bloom filter avoids shuffling the remaining rows."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._sieve = BloomFilter(rows, [c.TRANSACTION_ID])

    def staying(self, stored_df: DataFrame, table: s.Table | None = None) -> DataFrame:
        """Return `stored_df` without the deleted transactions, partitioned for writing to `table` if given."""
        candidates, unaffected = self._sieve.split(stored_df)
        false_positives = unseen(self.rows, candidates, [c.TRANSACTION_ID])
        return unaffected.unionByName(
            repartition_for_write(false_positives, table).select(stored_df.columns)
            if table
            else false_positives
        )


def roll_back_delivery(warehouse: Warehouse, day: date, run_time: datetime) -> None:
    """Roll back the delivery of `day` from staging and the star schema, if it is recorded in the ledger.

    Later rows that lose their band, branch or member are quarantined. The date can then be reused for a corrected
    delivery. The flat table and the member versions are not modified.
    """
    spark = warehouse.spark
    in_delivery = col(c.BATCH_DATE) == day
    if warehouse.read(s.LEDGER).where(in_delivery).isEmpty():
        logger.info("no delivery of %s is loaded", day)
        return
    if day in staging.get_submission_dates(warehouse):
        raise staging.DeliveryConflict(
            f"files without a date were loaded on {day} too, and can't be told from it"
        )
    job = f"withdraw{day:%Y%m%d}"
    step = Step(job, warehouse.last_step(s.LEDGER, job) + 1)

    with scratch_scope(spark):
        corrections = _build_corrections(warehouse, day)
        affected = materialize(_get_affected_transactions(warehouse, day, corrections))
        # Rows with no batch date stay in staging as orphans. Their facts are deleted and they become pending again.
        to_delete = affected.where(isnotnull(c.BATCH_DATE))
        to_requeue = affected.where(isnull(c.BATCH_DATE))
        fact_removal, staging_removal = run_concurrently(
            spark, partial(Removal, affected), partial(Removal, to_delete)
        )
        run_concurrently(
            spark,
            partial(
                _quarantine_orphans,
                warehouse,
                day,
                to_delete,
                corrections[s.MEMBERS].void,
                step,
            ),
            partial(warehouse.append, s.PENDING_TRANSACTIONS, to_requeue, step),
            partial(_remove_transactions, warehouse, s.FACTS, fact_removal),
            partial(_correct_cards, warehouse, staging_removal),
            partial(_correct_cities, warehouse, staging_removal),
        )
        _remove_transactions(warehouse, s.TRANSACTIONS, staging_removal)
        for table in (s.MEMBERS, s.BRANCHES, s.BANDS):
            _restore_parent_table(warehouse, table, corrections[table], run_time)
        quarantine_tables = (
            *staging.QUARANTINE_TABLES.values(),
            s.REJECTED_TRANSACTIONS,
            s.REJECTED_LINES,
        )
        run_concurrently(
            spark,
            *[
                partial(warehouse.rewrite, table, in_delivery)
                for table in quarantine_tables
            ],
        )
        warehouse.replace(s.LEDGER, warehouse.read(s.LEDGER).where(~in_delivery), step)


def compute_member_impact(
    warehouse: Warehouse, members_before: DataFrame, staged_before: DataFrame
) -> DataFrame:
    """Return each pre-rollback member's current attributes, transaction counts before and after, and fact totals."""
    fact_totals = (
        warehouse.read(s.FACTS).groupBy("sk_associado").agg(*count_and_volume())
    )
    members = with_band_text(warehouse.published(s.MEMBERS), warehouse.read(s.BANDS))
    digest = key_digest(c.MEMBER_ID)
    member_dfs = [
        members.select(digest, lit(False).alias("removed"), *s.RAW_MEMBERS.columns[1:]),
        staged_before.groupBy(digest).agg(count("*").alias("count_before")),
        warehouse.read(s.TRANSACTIONS)
        .groupBy(digest)
        .agg(count("*").alias("count_after")),
        fact_totals.join(
            warehouse.read(s.DIM_MEMBER).select("sk_associado", digest), "sk_associado"
        ),
    ]
    impact_df = members_before.select(c.MEMBER_ID, digest)
    for member_df in member_dfs:
        impact_df = impact_df.join(member_df, DIGEST_COLUMN, "left")
    return impact_df.fillna(
        {"removed": True, "count_before": 0, "count_after": 0}
    ).select(
        c.MEMBER_ID,
        "removed",
        *s.RAW_MEMBERS.columns[1:],
        "count_before",
        "count_after",
        zero_if_null(c.TRANSACTION_COUNT).alias("fact_count"),
        zero_if_null(c.VOLUME).alias("fact_volume"),
    )


def _build_corrections(warehouse: Warehouse, day: date) -> dict[s.Table, Correction]:
    def build_correction(
        table: s.Table, band_correction: Correction | None = None
    ) -> Correction:
        archive = warehouse.read(s.ARCHIVES[table])
        is_void = col(c.BATCH_DATE) == day
        flagged = archive
        if band_correction:
            flagged = apply_lookups(
                archive, [_build_delay_lookup(s.BANDS, band_correction)]
            )
            is_void |= isnotnull(c.BATCH_DATE) & _is_orphaned_by_rollback(s.BANDS)
        flagged = flagged.select(
            *archive.columns, is_void.eqNullSafe(True).alias("is_void")
        )
        invalidated = materialize(flagged.where("is_void").drop("is_void").distinct())
        versions = materialize(lookup(flagged, invalidated, table.key, "left_semi"))
        effective_date = f"coalesce({c.BATCH_DATE}, {MIN_DATE})"
        first_seen = versions.groupBy(*table.key).agg(
            expr(f"min({effective_date}) AS known_before"),
            expr(f"min({effective_date}) FILTER (WHERE NOT is_void) AS known_now"),
        )
        restored = staging.get_latest_versions(versions.where("NOT is_void"), table)
        return Correction(
            invalidated,
            restored,
            materialize(first_seen.where("NOT known_before <=> known_now")),
        )

    band_correction, branch_correction = run_concurrently(
        warehouse.spark,
        partial(build_correction, s.BANDS),
        partial(build_correction, s.BRANCHES),
    )
    return {
        s.BANDS: band_correction,
        s.BRANCHES: branch_correction,
        s.MEMBERS: build_correction(s.MEMBERS, band_correction),
    }


def _build_delay_lookup(parent: s.Table, correction: Correction) -> Lookup:
    dates = struct("known_before", "known_now").alias(parent.name)
    return Lookup(correction.delays.select(*parent.key, dates), parent.key, "left")


def _is_orphaned_by_rollback(parent: s.Table) -> Column:
    """Flag rows whose parent is deleted or now arrives too late. Rows released from quarantine already predated it."""
    known_before = f"{parent.name}.known_before"
    known_now = f"{parent.name}.known_now"
    parent_is_late = (
        f"{c.BATCH_DATE} >= {known_before} AND {c.BATCH_DATE} < {known_now}"
    )
    return expr(
        f"({known_before} IS NOT NULL AND {known_now} IS NULL OR {parent_is_late}) IS TRUE"
    )


def _get_affected_transactions(
    warehouse: Warehouse, day: date, corrections: dict[s.Table, Correction]
) -> DataFrame:
    """Return the delivery's staged rows and any others orphaned by the rollback, with a `reasons` column."""
    parents_by_reason = {"unknown_member": s.MEMBERS, "unknown_branch": s.BRANCHES}
    flagged = staged = warehouse.read(s.TRANSACTIONS)
    for reason, parent in parents_by_reason.items():
        flagged = BloomFilter(corrections[parent].delays, parent.key).marked(
            flagged, reason
        )
    candidates = flagged.where(
        (col(c.BATCH_DATE) == day) | expr(" OR ".join(parents_by_reason))
    )
    joined = apply_lookups(
        candidates,
        [
            _build_delay_lookup(parent, corrections[parent])
            for parent in parents_by_reason.values()
        ],
    )
    reasons = concat_failure_reasons(
        {
            reason: _is_orphaned_by_rollback(parent)
            for reason, parent in parents_by_reason.items()
        }
    )
    return joined.select(*staged.columns, reasons.alias(c.REASONS)).where(
        (col(c.BATCH_DATE) == day) | expr(REJECTED)
    )


def _quarantine_orphans(
    warehouse: Warehouse,
    day: date,
    transactions: DataFrame,
    members: DataFrame,
    step: Step,
) -> None:
    in_later_delivery = col(c.BATCH_DATE) != day
    rejected = transactions.where(in_later_delivery).withColumns(
        {name: expr(expression) for name, expression in RAW_FORMAT_EXPRESSIONS.items()}
    )
    last_id = warehouse.last_number(s.REJECTED_TRANSACTIONS, s.QUARANTINE_ID)
    warehouse.append(
        s.REJECTED_TRANSACTIONS,
        with_sequential_ids(rejected, s.QUARANTINE_ID, last_id),
        step,
    )
    warehouse.retire_numbers(s.REJECTED_TRANSACTIONS, s.QUARANTINE_ID)
    orphaned_members = members.where(in_later_delivery).withColumns(
        {c.LINE_ID: lit(None), c.INCOME_BAND_DESCRIPTION: lit(None)}
    )
    warehouse.append(
        s.REJECTED_MEMBERS,
        orphaned_members.withColumn(c.REASONS, lit("unknown_band")),
        step,
    )


def _remove_transactions(
    warehouse: Warehouse, table: s.Table, removal: Removal
) -> None:
    [(first_id,)] = removal.rows.agg(F.min(c.TRANSACTION_ID)).collect()
    warehouse.retire_numbers(table)
    warehouse.rewrite(
        table, col(c.TRANSACTION_ID) >= first_id, partial(removal.staying, table=table)
    )


def _get_affected_values_and_remaining_rows(
    warehouse: Warehouse, removal: Removal, column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct `column` values of the rows to delete, and the remaining staged rows that may match them."""
    affected_values = materialize(removal.rows.select(column).distinct())
    candidates, _ = BloomFilter(affected_values, [column]).split(
        warehouse.read(s.TRANSACTIONS)
    )
    return affected_values, removal.staying(candidates)


def _correct_cards(warehouse: Warehouse, removal: Removal) -> None:
    affected_keys, remaining = _get_affected_values_and_remaining_rows(
        warehouse, removal, c.CARD
    )
    cards = (
        warehouse.read(s.DIM_CARD)
        .drop(*s.DIM_CARD.newest_by)
        .join(affected_keys, c.CARD, "left_semi")
    )
    _replace_rows_by_key(
        warehouse,
        s.DIM_CARD,
        affected_keys,
        cards.join(dimensions.newest_accounts(remaining), c.CARD),
    )


def _correct_cities(warehouse: Warehouse, removal: Removal) -> None:
    affected_keys, remaining = _get_affected_values_and_remaining_rows(
        warehouse, removal, c.CITY
    )
    cities = warehouse.read(s.DIM_CITY).join(affected_keys, c.CITY, "left_semi")
    _replace_rows_by_key(
        warehouse,
        s.DIM_CITY,
        affected_keys,
        cities.join(remaining.select(c.CITY).distinct(), c.CITY),
    )


def _restore_parent_table(
    warehouse: Warehouse, table: s.Table, correction: Correction, run_time: datetime
) -> None:
    """Apply a correction to a parent table, then to its dimension if one exists, and finally to its archive."""
    _replace_rows_by_key(warehouse, table, correction.void, correction.restored)
    dimension, load_dimension = DIMENSION_LOADS.get(table, (None, None))
    if dimension and not warehouse.is_new(dimension):
        load_dimension(warehouse, run_time)
        deleted_keys = correction.delays.where("known_now IS NULL")
        _replace_rows_by_key(
            warehouse,
            dimension,
            deleted_keys,
            create_empty_df(warehouse.spark, dimension),
        )
    archive = s.ARCHIVES[table]
    warehouse.replace(archive, warehouse.read(archive).subtract(correction.void))


def _replace_rows_by_key(
    warehouse: Warehouse, table: s.Table, affected_keys: DataFrame, rows: DataFrame
) -> None:
    """Delete the table's rows whose key is in `affected_keys` and insert `rows`."""
    if table.surrogate:
        warehouse.retire_numbers(table)
    unaffected = unseen(
        affected_keys.select(*table.key).distinct(), warehouse.read(table), table.key
    )
    warehouse.replace(table, unaffected.unionByName(rows))
