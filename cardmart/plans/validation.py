"""Validate delivered rows against the staging constraints, without writing to staging.

Each `validate_` function adds a `reasons` column: a comma-separated list of failed checks, empty for valid rows.

A row may only reference a parent that arrived on or before its own delivery date. Parent keys therefore carry
their first delivery date, so validating a backlog in one pass gives the same result as validating each
delivery in order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, struct

from cardmart import columns as c
from cardmart.operators.constraints import (
    build_column_rules,
    concat_failure_reasons,
    is_out_of_range,
    exceeds_max_length,
)
from cardmart.operators.joins import DIGEST_COLUMN, fits_broadcast, key_digest, lookup
from cardmart.operators.sieve import BloomFilter
from cardmart.plans.cleaning import (
    Feeds,
    clean_branches,
    clean_members,
    clean_values,
    extract_income_bands,
)
from cardmart.schema import (
    AUDIT_COUNTS,
    BANDS,
    BRANCHES,
    MEMBERS,
    TRANSACTIONS,
    Field,
    Table,
)
from cardmart.session import run_concurrently
from cardmart.sources.scratch import materialize
from cardmart.sources.warehouse import Warehouse

# A transaction with a null in any of these columns can't be attributed. It is dropped without failing the load.
TRANSACTION_KEYS = (c.MEMBER_ID, *c.BRANCH_KEY, c.TRANSACTION_TIME)
NULL_KEY = "null_key"

ACCEPTED = f"{c.REASONS} = ''"
REJECTED = f"{c.REASONS} != ''"
DROPPED = f"startswith({c.REASONS}, '{NULL_KEY}')"

KNOWN_SINCE = "known_since"
# Sentinel `known_since` value for parent rows that have no delivery date.
MIN_DATE = "DATE '1600-01-01'"

# Validated band, branch and member rows, keyed by target table.
Parents = Mapping[Table, DataFrame]


def get_known_keys(warehouse: Warehouse, table: Table, parents: Parents) -> DataFrame:
    """Return a table's stored keys and those accepted in `parents`, with their first delivery date as `known_since`."""
    stored = warehouse.read(table).selectExpr(
        *table.key, f"coalesce({c.FIRST_BATCH_DATE}, {MIN_DATE}) AS {KNOWN_SINCE}"
    )
    if table not in parents:
        return stored
    accepted = parents[table].where(ACCEPTED).select(*table.key, c.BATCH_DATE)
    return (
        stored.union(accepted)
        .groupBy(*table.key)
        .agg(F.min(KNOWN_SINCE).alias(KNOWN_SINCE))
    )


def validate_bands(members: DataFrame) -> DataFrame:
    """Extract and validate the income bands of cleaned members."""
    return extract_income_bands(members).withColumn(
        c.REASONS, concat_failure_reasons(_build_violation_conditions(*BANDS.fields))
    )


def validate_branches(branches: DataFrame) -> DataFrame:
    """Check all four columns of cleaned branches against their not-null, length and range constraints."""
    return branches.withColumn(
        c.REASONS, concat_failure_reasons(_build_violation_conditions(*BRANCHES.fields))
    )


def validate_members(members: DataFrame, known_bands: DataFrame) -> DataFrame:
    """Check that cleaned members have a valid id and name, and that any income band they reference is known."""
    violations = _build_violation_conditions(
        MEMBERS.field(c.MEMBER_ID), MEMBERS.field(c.MEMBER_NAME)
    )
    reasons = concat_failure_reasons(
        {**violations, "unknown_band": is_orphan(BANDS, KNOWN_SINCE)}
    )
    return lookup(members, known_bands, BANDS.key, "left").select(
        *members.columns, reasons.alias(c.REASONS)
    )


def validate_parents(warehouse: Warehouse, raw: Feeds) -> Parents:
    """Clean the member and branch feeds present in `raw`, and validate them against the warehouse."""
    parents = {}

    def validate_member_feed() -> None:
        members = materialize(clean_members(raw.members))
        parents[BANDS] = materialize(validate_bands(members))
        parents[MEMBERS] = materialize(
            validate_members(members, get_known_keys(warehouse, BANDS, parents))
        )

    def validate_branch_feed() -> None:
        parents[BRANCHES] = materialize(validate_branches(clean_branches(raw.branches)))

    tasks = [(raw.members, validate_member_feed), (raw.branches, validate_branch_feed)]
    run_concurrently(
        warehouse.spark, *[task for feed, task in tasks if feed is not None]
    )
    return parents


def with_parent_dates(
    warehouse: Warehouse, transactions: DataFrame, parents: Parents
) -> DataFrame:
    """Add the parents' first delivery dates as `member_since` and `branch_since`, null for unknown parents."""
    rows = transactions
    for table, since_column in ((BRANCHES, "branch_since"), (MEMBERS, "member_since")):
        known_keys = get_known_keys(warehouse, table, parents).withColumnRenamed(
            KNOWN_SINCE, since_column
        )
        rows = lookup(rows, known_keys, table.key, "left", probe=transactions)
    return rows


def validate_transactions(
    warehouse: Warehouse, raw: DataFrame, parents: Parents
) -> DataFrame:
    """Clean and validate raw transactions. Rejected rows keep their original values in the `raw` struct."""
    cleaned = clean_values(raw.withColumn("raw", struct(*c.TRANSACTION_VALUE_COLUMNS)))
    violations = {
        NULL_KEY: expr(" OR ".join(f"{name} IS NULL" for name in TRANSACTION_KEYS)),
        "bad_account": isnull(c.ACCOUNT)
        | is_out_of_range(TRANSACTIONS.field(c.ACCOUNT)),
        "null_card": isnull(c.CARD),
        "long_city": exceeds_max_length(TRANSACTIONS.field(c.CITY)),
        "unknown_member": is_orphan(MEMBERS, "member_since"),
        "unknown_branch": is_orphan(BRANCHES, "branch_since"),
    }
    members = get_known_keys(warehouse, MEMBERS, parents).withColumnRenamed(
        KNOWN_SINCE, "member_since"
    )
    branches = get_known_keys(warehouse, BRANCHES, parents).withColumnRenamed(
        KNOWN_SINCE, "branch_since"
    )
    joined = lookup(
        _with_member_dates(cleaned, members),
        branches,
        BRANCHES.key,
        "left",
        probe=cleaned,
    )
    validated = joined.withColumn(c.REASONS, concat_failure_reasons(violations))
    return validated.selectExpr(
        c.BATCH_DATE,
        *c.TRANSACTION_VALUE_COLUMNS,
        c.REASONS,
        f"IF({REJECTED}, raw, NULL) AS raw",
    )


def is_orphan(parent: Table, since_column: str) -> Column:
    """Flag rows whose parent was unknown as of their delivery date. Rows with a null foreign key aren't orphans."""
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in parent.key)
    return expr(
        f"{key_not_null} AND ({since_column} IS NULL OR {since_column} > {c.BATCH_DATE})"
    )


def build_outcome_aggregates(feed: Table) -> list[Column]:
    """Build aggregates that count rows by validation outcome. `invalid_modes` overlaps with the other counts."""
    conditions = {
        "rows_dropped": DROPPED,
        "rows_rejected": f"{REJECTED} AND NOT {DROPPED}",
        "rows_loaded": ACCEPTED,
        "invalid_modes": (
            f"{c.PAYMENT_MODE} IS NULL" if c.PAYMENT_MODE in feed.columns else "false"
        ),
    }
    return [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def build_audit_report(raw: Feeds, validated: Feeds) -> DataFrame:
    """Reconcile row counts per delivery and feed. Each input row is counted under exactly one outcome."""
    read_counts = raw.report(
        lambda _, rows: rows.groupBy(c.BATCH_DATE).agg(count("*").alias("rows_read"))
    )
    outcome_counts = validated.report(
        lambda feed, rows: rows.groupBy(c.BATCH_DATE).agg(
            *build_outcome_aggregates(feed)
        )
    )
    duplicate_count = expr("rows_read - rows_dropped - rows_rejected - rows_loaded")
    counts = read_counts.join(outcome_counts, [c.BATCH_DATE, "feed"]).withColumn(
        "duplicates_removed", duplicate_count
    )
    return counts.select(c.BATCH_DATE, "feed", *AUDIT_COUNTS)


def _with_member_dates(transactions: DataFrame, known_members: DataFrame) -> DataFrame:
    """Add `member_since` for `is_orphan`. Members with no orphaned rows may get `MIN_DATE` instead of their actual date.

    Rows are wide here because they include the raw values. So when the members are too large to broadcast, distinct
    member keys are checked first, and a Bloom filter limits the shuffle to rows whose member may be unknown or late.
    """
    if fits_broadcast(known_members):
        return lookup(transactions, known_members, MEMBERS.key, "left")
    first_references = transactions.groupBy(key_digest(c.MEMBER_ID)).agg(
        F.min(c.BATCH_DATE).alias(c.BATCH_DATE)
    )
    member_dates = first_references.join(
        known_members.select(key_digest(c.MEMBER_ID), "member_since"),
        DIGEST_COLUMN,
        "left",
    )
    late_members = materialize(
        member_dates.where(f"(member_since <= {c.BATCH_DATE}) IS NOT TRUE").drop(
            c.BATCH_DATE
        )
    )
    possible_orphans, non_orphans = BloomFilter(late_members, [DIGEST_COLUMN]).split(
        transactions.withColumn(DIGEST_COLUMN, key_digest(c.MEMBER_ID))
    )
    joined = lookup(
        possible_orphans,
        late_members.withColumn("is_late", lit(True)),
        [DIGEST_COLUMN],
        "left",
    )
    rows = joined.unionByName(non_orphans, allowMissingColumns=True)
    return rows.selectExpr(
        *transactions.columns, f"IF(is_late, member_since, {MIN_DATE}) AS member_since"
    )


def _build_violation_conditions(*fields: Field) -> dict[str, Column]:
    return {
        f"{rule.name}:{rule.column}": rule.broken for rule in build_column_rules(fields)
    }
