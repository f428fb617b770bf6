"""Maintain member history (SCD Type 2) and link each transaction to its point-in-time member version.

The star schema stores only current member attributes, so an income band change reattributes all past spending
to the new band. These two tables preserve the historical attribution. Both are append-only, unless a new version
takes effect before transactions that are already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from cardmart import columns as c
from cardmart import schema as s
from cardmart.operators.dedup import last_per_key
from cardmart.operators.joins import lookup
from cardmart.operators.keys import with_sequential_ids
from cardmart.operators.merge import unseen
from cardmart.plans.validation import MIN_DATE
from cardmart.sources.scratch import scratch_scope
from cardmart.sources.warehouse import Step, Warehouse, repartition_for_write

VERSION_KEY = "sk_versao"
TRACKED_ATTRIBUTES = (c.MEMBER_NAME, c.JOIN_DATE, c.INCOME_BAND)
MEMBER_VERSIONS = s.Table(
    "ver_associados",
    (
        s.Field(VERSION_KEY, "bigint", required=True),
        *s.MEMBERS.fields,
        s.Field("valid_from", "timestamp_ntz"),
    ),
    surrogate=VERSION_KEY,
    lineage=(s.Field(c.BATCH_DATE, "date"),),
)
VERSIONED_TRANSACTIONS = s.Table(
    "ver_transacoes",
    (*s.TRANSACTIONS.fields, s.Field(VERSION_KEY, "bigint")),
    surrogate=c.TRANSACTION_ID,
    by_month_of=c.TRANSACTION_TIME,
)
JOB = "versions"


def load_member_history(warehouse: Warehouse) -> None:
    """Incrementally load both history tables from staging and the member archive.

    The load is idempotent and version keys are stable, so a delivery dated before a member's latest
    stored version is ignored.
    """
    warehouse.declare(MEMBER_VERSIONS, VERSIONED_TRANSACTIONS)
    with scratch_scope(warehouse.spark):
        changes = _detect_new_versions(
            warehouse.read(MEMBER_VERSIONS), _build_daily_snapshots(warehouse)
        )
        new_versions = with_sequential_ids(
            changes,
            VERSION_KEY,
            warehouse.last_number(MEMBER_VERSIONS),
            [c.MEMBER_ID, c.BATCH_DATE],
        )
        if not new_versions.isEmpty():
            warehouse.append(MEMBER_VERSIONS, new_versions)
        _update_versioned_transactions(warehouse)


def dated_versions(warehouse: Warehouse) -> DataFrame:
    """Return the stored versions with `version_no`, an exclusive `valid_to` and the member's `current_band`."""
    version_window = Window.partitionBy(c.MEMBER_ID).orderBy("valid_from")
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return warehouse.published(MEMBER_VERSIONS).withColumns(
        {
            "version_no": row_number().over(version_window),
            "valid_to": lead("valid_from").over(version_window),
            "current_band": last(c.INCOME_BAND).over(unbounded_window),
        }
    )


def described_history(warehouse: Warehouse) -> DataFrame:
    """Return stored transactions with point-in-time member attributes, which are null if the member has no versions."""
    versions = dated_versions(warehouse).drop(c.MEMBER_ID)
    enriched_df = lookup(
        warehouse.read(VERSIONED_TRANSACTIONS), versions, [VERSION_KEY], "left"
    )
    version_columns = (
        VERSION_KEY,
        "version_no",
        "valid_from",
        "valid_to",
        *TRACKED_ATTRIBUTES,
        "current_band",
    )
    return enriched_df.select(
        c.MEMBER_ID, c.CARD, c.TRANSACTION_TIME, c.AMOUNT, *version_columns
    )


def _build_daily_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return each member's snapshot before any delivery and after each batch date that includes the member."""
    baseline_members = (
        warehouse.read(s.MEMBERS)
        .where(isnull(c.LAST_BATCH_DATE))
        .select(s.MEMBERS.columns)
    )
    snapshots = warehouse.read(s.ARCHIVES[s.MEMBERS]).unionByName(
        baseline_members, allowMissingColumns=True
    )
    dated_snapshots = snapshots.withColumn(
        c.BATCH_DATE, expr(f"coalesce({c.BATCH_DATE}, {MIN_DATE})")
    )
    return last_per_key(
        dated_snapshots, [c.MEMBER_ID, c.BATCH_DATE], [c.SUBMISSION_NO]
    ).drop(c.SUBMISSION_NO)


def _detect_new_versions(
    existing_versions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return new snapshots that differ from their predecessor. A member's first version also covers all earlier dates."""
    valid_from = when(isnotnull("before"), col(c.BATCH_DATE).cast("timestamp_ntz"))
    member_window = Window.partitionBy(c.MEMBER_ID)
    latest_version_date = F.max(when(isnotnull(VERSION_KEY), col(c.BATCH_DATE))).over(
        member_window
    )
    return (
        existing_versions.unionByName(snapshots, allowMissingColumns=True)
        .withColumn("is_later", col(c.BATCH_DATE) > latest_version_date)
        .where(f"{VERSION_KEY} IS NOT NULL OR is_later IS NOT FALSE")
        .withColumn(
            "before",
            lag(struct(*TRACKED_ATTRIBUTES)).over(member_window.orderBy(c.BATCH_DATE)),
        )
        .where(
            isnull(VERSION_KEY) & ~struct(*TRACKED_ATTRIBUTES).eqNullSafe(col("before"))
        )
        .select(*snapshots.columns, valid_from.alias("valid_from"))
    )


def _update_versioned_transactions(warehouse: Warehouse) -> None:
    """Rekey existing transactions affected by new member versions, then append newly staged transactions.

    The step number is a high-water mark: the highest version key the stored transactions have been checked against.
    """
    table = VERSIONED_TRANSACTIONS
    staged_df = warehouse.published(s.TRANSACTIONS)
    versions = warehouse.read(MEMBER_VERSIONS)
    step = Step(JOB, warehouse.last_number(MEMBER_VERSIONS))
    high_water_mark = warehouse.last_step(table, JOB)
    if high_water_mark < 0:
        warehouse.append(
            table,
            repartition_for_write(_with_version_keys(staged_df, versions), table),
            step,
        )
        return

    target_df = warehouse.read(table)
    if step.number > high_water_mark:
        new_versions = versions.where(col(VERSION_KEY) > high_water_mark)
        [(min_valid_from,)] = new_versions.agg(
            expr(f"min(coalesce(date(valid_from), {MIN_DATE}))")
        ).collect()
        affected_df = lookup(
            warehouse.read_since(table, min_valid_from),
            new_versions,
            [c.MEMBER_ID],
            "left_semi",
        )
        rekeyed_df = _with_version_keys(
            affected_df.withColumnRenamed(VERSION_KEY, "before"), versions
        )
        updates = rekeyed_df.where(f"NOT before <=> {VERSION_KEY}").drop("before")
        if updates.isEmpty():
            warehouse.append(table, updates.limit(0), step)
        else:
            warehouse.replace(
                table,
                unseen(updates, target_df, [c.TRANSACTION_ID]).unionByName(updates),
                step,
            )

    [(last_id,)] = target_df.agg(F.max(c.TRANSACTION_ID)).collect()
    inserts = (
        staged_df
        if last_id is None
        else staged_df.where(col(c.TRANSACTION_ID) > last_id)
    )
    if not inserts.isEmpty():
        warehouse.append(
            table, repartition_for_write(_with_version_keys(inserts, versions), table)
        )


def _with_version_keys(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the key of the member version in effect at each transaction's timestamp.

    A member has at most one version per delivery, so the versions fit in one array per member, avoiding join fan-out.
    """
    timelines = versions.groupBy(c.MEMBER_ID).agg(
        collect_list(struct("valid_from", VERSION_KEY)).alias("timeline")
    )
    eligible_versions_sql = f"filter(timeline, version -> (version.valid_from > {c.TRANSACTION_TIME}) IS NOT TRUE)"
    joined_df = lookup(transactions, timelines, [c.MEMBER_ID], "left")
    return joined_df.withColumn(
        VERSION_KEY, expr(f"array_max({eligible_versions_sql}).{VERSION_KEY}")
    ).drop("timeline")
