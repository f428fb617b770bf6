"""Load deliveries into the staging tables.

A load validates all rows before writing any. It then writes parent tables before child tables, and records the
delivery in the ledger last. Every step is idempotent, so an interrupted load can be resumed by resubmitting
it. Deliveries already in the ledger are skipped.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, to_date

from cardmart import columns as c
from cardmart import schema as s
from cardmart.operators.keys import with_sequential_ids
from cardmart.operators.merge import upsert
from cardmart.plans import validation
from cardmart.plans.cleaning import Feeds
from cardmart.plans.validation import ACCEPTED, REJECTED, Parents
from cardmart.session import run_concurrently
from cardmart.sources.csv_feeds import ENCODING, Extract, open_feed, parse_feed
from cardmart.sources.csv_records import CsvFiles
from cardmart.sources.scratch import scratch_scope
from cardmart.sources.warehouse import Step, Warehouse, repartition_for_write

logger = logging.getLogger(__name__)

QUARANTINE_TABLES = {
    s.BANDS: s.REJECTED_BANDS,
    s.BRANCHES: s.REJECTED_BRANCHES,
    s.MEMBERS: s.REJECTED_MEMBERS,
}
ROW_NUMBER = "row_no"


class ConstraintViolation(Exception):
    """Raised before any rows are written when a delivery violates staging constraints and quarantine is disabled."""


class DeliveryConflict(Exception):
    """Raised before any rows are written when a delivery conflicts with a same-date or interrupted load."""


@dataclass(frozen=True)
class FeedPaths:
    """CSV input path for each feed: a file, a directory or a glob."""

    members: str
    branches: str
    transactions: str
    encoding: str = ENCODING

    @property
    def all(self) -> tuple[str, str, str]:
        return self.members, self.branches, self.transactions


class Fingerprint(NamedTuple):
    """Row count and order-independent checksum for one feed of a delivery."""

    rows_read: int
    checksum: Decimal


# Keyed by (delivery date, feed name).
Fingerprints = dict[tuple[date, str], Fingerprint]


class LedgerEntry(NamedTuple):
    """Audit counts and checksum for one feed of a delivery."""

    dat_lote: date
    feed: str
    rows_read: int
    duplicates_removed: int
    rows_dropped: int
    rows_rejected: int
    rows_loaded: int
    invalid_modes: int
    checksum: Decimal


@dataclass(frozen=True)
class PreparedLoad:
    """Deliveries that have been validated but not yet written."""

    parents: Parents
    transactions: DataFrame | None
    entries: list[LedgerEntry]


class FileSet:
    """The files of all three feeds, read but not yet parsed."""

    def __init__(self, spark: SparkSession, paths: FeedPaths) -> None:
        self._spark = spark
        read_tasks = [
            partial(open_feed, spark, path, paths.encoding) for path in paths.all
        ]
        self._feeds: list[CsvFiles] = run_concurrently(spark, *read_tasks)

    def digest(self) -> str:
        """Return a content digest for the file set, combining the digests of each feed's raw bytes."""
        return " ".join(
            run_concurrently(self._spark, *[files.digest for files in self._feeds])
        )

    def extracts(self) -> dict[str, Extract]:
        """Parse the feeds and return them keyed by feed name."""
        parse_tasks = [
            partial(parse_feed, files, table.columns)
            for files, table in zip(self._feeds, s.FEEDS.values())
        ]
        return dict(zip(s.FEEDS, run_concurrently(self._spark, *parse_tasks)))


def extract_feeds(spark: SparkSession, paths: FeedPaths) -> dict[str, Extract]:
    """Read and parse the three feeds, and return them keyed by feed name."""
    return FileSet(spark, paths).extracts()


def build_raw_feeds(
    extracts: dict[str, Extract], delivery_date: date, quarantine: bool
) -> Feeds:
    """Tag the extracted rows with their delivery date. Raise on malformed lines unless `quarantine` is set."""
    malformed_count = sum(extract.set_aside_count for extract in extracts.values())
    if malformed_count and not quarantine:
        raise ConstraintViolation(
            f"{malformed_count} line(s) have surplus fields or an open quote"
        )
    dated_feeds = {
        name: extract.rows.withColumn(c.BATCH_DATE, lit(delivery_date))
        for name, extract in extracts.items()
    }
    return Feeds.named(
        {
            name: rows.select(s.FEEDS[name].stored_columns)
            for name, rows in dated_feeds.items()
        }
    )


def load_csv_delivery(
    warehouse: Warehouse,
    paths: FeedPaths,
    delivery_date: date,
    quarantine: bool = False,
) -> list[LedgerEntry]:
    """Load CSV files as the delivery for `delivery_date`, even if identical files were loaded for another date."""
    with scratch_scope(warehouse.spark):
        files = FileSet(warehouse.spark, paths)
        extracts, digest = run_concurrently(
            warehouse.spark, files.extracts, files.digest
        )
        entries = load_deliveries(
            warehouse,
            build_raw_feeds(extracts, delivery_date, quarantine),
            quarantine,
            digest,
        )
        quarantine_malformed_lines(warehouse, extracts, delivery_date)
        return entries


def quarantine_malformed_lines(
    warehouse: Warehouse,
    extracts: dict[str, Extract],
    delivery_date: date,
    step: Step | None = None,
) -> None:
    """Write CSV lines that couldn't be parsed to `rej_linhas`."""
    malformed_feeds = Feeds.named(
        {
            name: extract.set_aside
            for name, extract in extracts.items()
            if extract.set_aside_count
        }
    )
    if malformed_feeds.items():
        lines = malformed_feeds.report(
            lambda _, rows: rows.withColumn(c.BATCH_DATE, lit(delivery_date))
        )
        _append_idempotently(warehouse, s.REJECTED_LINES, lines, step)


def load_deliveries(
    warehouse: Warehouse,
    raw: Feeds,
    quarantine: bool = False,
    digest: str | None = None,
) -> list[LedgerEntry]:
    """Load any number of raw deliveries, as if sequentially in date order, and return their ledger entries.

    Rejected rows fail the load unless `quarantine` is set, in which case they go to the `rej_` tables.
    """
    warehouse.create_tables()
    with scratch_scope(warehouse.spark):
        load = prepare_load(warehouse, raw)
        _require_same_staged_rows(warehouse, load)
        if not quarantine:
            require_no_rejects(load)
        store_parents(warehouse, load.parents)
        if load.transactions is not None:
            store_transactions(warehouse, load.transactions)
        if load.entries:
            warehouse.record(
                s.LEDGER,
                [{**entry._asdict(), "digest": digest} for entry in load.entries],
            )
        return load.entries


def prepare_load(warehouse: Warehouse, raw: Feeds) -> PreparedLoad:
    """Validate the deliveries that aren't in the ledger yet."""
    return validate_deliveries(
        warehouse, raw, _get_unloaded_fingerprints(warehouse, raw)
    )


def compute_fingerprints(raw: Feeds) -> Fingerprints:
    """Compute a fingerprint per delivery and feed. At most three per date are collected to the driver."""

    def compute_feed_fingerprints(feed: s.Table, rows: DataFrame) -> DataFrame:
        row_hash = f"CAST(xxhash64({', '.join(feed.columns)}) AS decimal(28,0))"
        return rows.groupBy(c.BATCH_DATE).agg(
            expr("count(*) AS rows_read"), expr(f"sum({row_hash}) AS checksum")
        )

    return _collect_fingerprints(raw.report(compute_feed_fingerprints))


def validate_deliveries(
    warehouse: Warehouse, raw: Feeds, fingerprints: Fingerprints
) -> PreparedLoad:
    """Validate the deliveries and feeds listed in `fingerprints`, and log the results."""
    dates_by_feed = {
        name: [day for day, feed in fingerprints if feed == name] for name in s.FEEDS
    }
    pending = Feeds.named(
        {
            name: rows.where(col(c.BATCH_DATE).isin(dates_by_feed[name]))
            for name, rows in raw.items()
            if dates_by_feed[name]
        }
    )

    parents = validation.validate_parents(warehouse, pending)
    transactions = None
    if pending.transactions is not None:
        transactions = with_row_numbers(
            validation.validate_transactions(warehouse, pending.transactions, parents)
        )
    validated = Feeds(parents.get(s.MEMBERS), parents.get(s.BRANCHES), transactions)
    entries = run_concurrently(
        warehouse.spark,
        *[
            partial(_build_ledger_entries, *feed, fingerprints)
            for feed in validated.items()
        ],
    )
    return PreparedLoad(parents, transactions, sorted(chain.from_iterable(entries)))


def require_no_rejects(load: PreparedLoad) -> None:
    entries_with_rejects = [entry for entry in load.entries if entry.rows_rejected]
    violations = [
        f"{entry.rows_rejected} in {entry.feed} of {entry.dat_lote}"
        for entry in entries_with_rejects
    ]
    if s.BANDS in load.parents and (
        rejected_band_count := load.parents[s.BANDS].where(REJECTED).count()
    ):
        violations.append(f"{rejected_band_count} in the income bands")
    if violations:
        raise ConstraintViolation(
            f"rows break the staging constraints: {', '.join(violations)}"
        )


def store_parents(
    warehouse: Warehouse, parents: Parents, step: Step | None = None
) -> None:
    """Archive and upsert the accepted bands, branches and members, and quarantine the rejected ones.

    For each key, the row from the latest delivery is kept, whether incoming or already stored. Bands are written
    before the members that reference them.
    """

    def upsert_in_order(*tables: s.Table) -> None:
        for table in [table for table in tables if table in parents]:
            incoming = get_latest_versions(parents[table].where(ACCEPTED), table)
            update_columns = [*table.columns, c.LAST_BATCH_DATE]
            warehouse.replace(
                table,
                upsert(
                    warehouse.read(table),
                    incoming,
                    table.key,
                    update_columns,
                    [c.LAST_BATCH_DATE],
                ),
            )

    def quarantine_rejects(table: s.Table) -> None:
        _append_idempotently(
            warehouse, QUARANTINE_TABLES[table], parents[table].where(REJECTED), step
        )

    run_concurrently(
        warehouse.spark,
        *[
            partial(_archive_rows, warehouse, *parent, step)
            for parent in parents.items()
        ],
    )
    upsert_tasks = [
        partial(upsert_in_order, s.BANDS, s.MEMBERS),
        partial(upsert_in_order, s.BRANCHES),
    ]
    run_concurrently(
        warehouse.spark,
        *upsert_tasks,
        *[partial(quarantine_rejects, table) for table in parents],
    )


def get_latest_versions(versions: DataFrame, table: s.Table) -> DataFrame:
    """Return the latest row for each key, with the key's first and last delivery dates. Null dates sort first.

    Only bands can have duplicate keys within a delivery; those ties go to the description that sorts last.
    """
    order_columns = [
        name
        for name in (c.SUBMISSION_NO, *table.columns)
        if name in versions.columns and name not in table.key
    ]
    earliest = F.min(struct(col(c.BATCH_DATE).alias(c.FIRST_BATCH_DATE)))
    latest = F.max(struct(col(c.BATCH_DATE).alias(c.LAST_BATCH_DATE), *order_columns))
    aggregated = versions.groupBy(*table.key).agg(
        earliest.alias("first"), latest.alias("newest")
    )
    return aggregated.select(*table.key, "first.*", "newest.*").drop(c.SUBMISSION_NO)


def get_submission_dates(warehouse: Warehouse) -> set[date]:
    """Return the dates of submissions (loads without an explicit delivery date), excluding skipped ones."""
    submissions = warehouse.read(s.SUBMISSIONS).where("status != 'skipped'")
    return {
        day for (day,) in submissions.select(to_date(c.SUBMISSION)).distinct().collect()
    }


def with_row_numbers(assessed: DataFrame) -> DataFrame:
    """Materialize validated transactions and add the row numbers from which their ids are derived."""
    return with_sequential_ids(assessed, ROW_NUMBER)


def store_transactions(
    warehouse: Warehouse, assessed: DataFrame, step: Step | None = None
) -> None:
    """Append accepted transactions with new ids and quarantine rejected ones. Requires row numbers.

    Deliveries already in a target table are skipped. For partial deliveries, pass a `step`, which replaces
    the delivery date as the idempotency key.
    """
    run_concurrently(
        warehouse.spark,
        partial(
            _append_with_ids,
            warehouse,
            s.TRANSACTIONS,
            c.TRANSACTION_ID,
            assessed.where(ACCEPTED),
            step,
        ),
        partial(quarantine_transactions, warehouse, assessed, step),
    )


def quarantine_transactions(
    warehouse: Warehouse, assessed: DataFrame, step: Step | None = None
) -> None:
    """Quarantine rejected transactions with their raw values and failure reasons. Requires row numbers."""
    rejected = assessed.where(REJECTED).select(
        ROW_NUMBER, c.BATCH_DATE, "raw.*", c.REASONS
    )
    _append_with_ids(
        warehouse, s.REJECTED_TRANSACTIONS, s.QUARANTINE_ID, rejected, step
    )


def _archive_rows(
    warehouse: Warehouse, table: s.Table, assessed: DataFrame, step: Step | None
) -> None:
    """Archive accepted rows and the externally loaded rows they overwrite. A retry only adds duplicates."""
    accepted = assessed.where(ACCEPTED).withColumn(
        c.SUBMISSION_NO, lit(step and step.number)
    )
    overwritten = (
        warehouse.read(table)
        .where(isnull(c.LAST_BATCH_DATE))
        .join(accepted, list(table.key), "left_semi")
    )
    warehouse.append(
        s.ARCHIVES[table], accepted.unionByName(overwritten, allowMissingColumns=True)
    )


def _append_with_ids(
    warehouse: Warehouse,
    table: s.Table,
    id_column: str,
    rows: DataFrame,
    step: Step | None,
) -> None:
    new_id = col(ROW_NUMBER) + warehouse.last_number(table, id_column)
    _append_idempotently(
        warehouse,
        table,
        repartition_for_write(rows.withColumn(id_column, new_id), table),
        step,
    )


def _append_idempotently(
    warehouse: Warehouse, table: s.Table, rows: DataFrame, step: Step | None
) -> None:
    warehouse.append(
        table,
        (
            rows
            if step
            else rows.where(~col(c.BATCH_DATE).isin(warehouse.deliveries(table)))
        ),
        step,
    )


def _collect_fingerprints(rows: DataFrame) -> Fingerprints:
    return {
        (row[c.BATCH_DATE], row.feed): Fingerprint(row.rows_read, row.checksum)
        for row in rows.collect()
    }


def _get_unloaded_fingerprints(warehouse: Warehouse, raw: Feeds) -> Fingerprints:
    """Return fingerprints for the submitted deliveries and feeds that aren't in the ledger yet."""
    submitted = compute_fingerprints(raw)
    loaded = _collect_fingerprints(warehouse.read(s.LEDGER))
    if conflicting_dates := {
        day for day, _ in submitted.keys() - loaded.keys()
    } & get_submission_dates(warehouse):
        raise DeliveryConflict(
            f"files of {min(conflicting_dates)} were loaded without a date; submit these without one too"
        )
    for day, feed in sorted(submitted.keys() & loaded.keys()):
        if submitted.pop((day, feed)) != loaded[day, feed]:
            raise DeliveryConflict(
                f"{feed} of {day} was loaded before with different rows"
            )
        logger.info("%s %s: loaded before, skipped", day, feed)
    return submitted


def _build_ledger_entries(
    feed: str, assessed: DataFrame, fingerprints: Fingerprints
) -> list[LedgerEntry]:
    """Build a ledger entry for each delivery of a feed, and log its outcome and null counts."""
    table = s.FEEDS[feed]
    null_counts_expr = expr(
        f"struct({', '.join(f'count_if({name} IS NULL) AS {name}' for name in table.columns)})"
    )
    summaries = assessed.groupBy(c.BATCH_DATE).agg(
        F.count("*"),
        struct(validation.build_outcome_aggregates(table)),
        null_counts_expr,
    )
    entries = []
    for day, validated_count, outcomes, null_counts in sorted(summaries.collect()):
        rows_read, checksum = fingerprints[day, feed]
        counts = {
            "rows_read": rows_read,
            "duplicates_removed": rows_read - validated_count,
            **outcomes.asDict(),
        }
        nonzero_null_counts = {
            name: count for name, count in null_counts.asDict().items() if count
        }
        logger.info("%s %s: %s, nulls %s", day, feed, counts, nonzero_null_counts)
        entries.append(LedgerEntry(day, feed, checksum=checksum, **counts))
    return entries


def _require_same_staged_rows(warehouse: Warehouse, load: PreparedLoad) -> None:
    """Check that the counts of already staged transactions match this load.

    A delivery that is staged but not in the ledger is assumed to be an interrupted attempt at the same load.
    """
    staged_dates = warehouse.deliveries(s.TRANSACTIONS)
    for entry in load.entries:
        if entry.feed == s.TRANSACTION_FEED and entry.dat_lote in staged_dates:
            staged_count = (
                warehouse.read(s.TRANSACTIONS)
                .where(col(c.BATCH_DATE) == entry.dat_lote)
                .count()
            )
            if staged_count != entry.rows_loaded:
                raise DeliveryConflict(
                    f"{staged_count} transactions of {entry.dat_lote} are staged, not {entry.rows_loaded}"
                )
