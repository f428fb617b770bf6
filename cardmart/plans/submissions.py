"""Load sets of CSV files as they are fetched, any number of times a day.

A submission is identified only by a digest of its file contents, so byte-identical files are skipped when
fetched again, regardless of their names and dates. Any other submission is treated as a delivery and loaded
in full, even if some of its rows or files were seen before.

A submission is recorded in `ctl_remessas` before its first write and after its last. Its number is the
idempotency key for its appends, so an interrupted submission can be resumed by resubmitting the same files.
"""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.functions import col, desc

from cardmart import columns as c
from cardmart import schema as s
from cardmart.functions.calendar import timestamp_ntz_literal
from cardmart.plans import staging
from cardmart.plans.staging import DeliveryConflict, FeedPaths, FileSet
from cardmart.sources.csv_feeds import get_last_modified
from cardmart.sources.scratch import scratch_scope
from cardmart.sources.warehouse import Step, Warehouse

logger = logging.getLogger(__name__)

STARTED = "started"
LOADED = "loaded"
SKIPPED = "skipped"


class Submission(NamedTuple):
    """A row of `ctl_remessas`. Row counts are totals across all three feeds."""

    num_remessa: int
    dat_remessa: datetime
    digest: str
    status: str
    rows_read: int = 0
    rows_loaded: int = 0


def load_submission(
    warehouse: Warehouse,
    paths: FeedPaths,
    fetched_at: datetime | None = None,
    quarantine: bool = False,
) -> Submission:
    """Load the files unless identical ones were already loaded, and return the submission record.

    The delivery date comes from `fetched_at`, which defaults to the latest file modification time. Members and
    branches overwrite those from earlier submissions that day, and can be referenced from this submission onward.
    """
    spark = warehouse.spark
    with scratch_scope(spark):
        files = FileSet(spark, paths)
        digest = files.digest()
        fetched_at = fetched_at or max(
            get_last_modified(spark, path) for path in paths.all
        )
        warehouse.create_tables()
        records = warehouse.read(s.SUBMISSIONS)
        matching_records = {
            Submission(*row) for row in records.where(col("digest") == digest).collect()
        }
        for record in matching_records:
            if record.status != STARTED and record.dat_remessa == fetched_at:
                return record

        submission_no = warehouse.last_number(s.SUBMISSIONS, c.SUBMISSION_NO) + 1
        submission = Submission(submission_no, fetched_at, digest, STARTED)
        if unfinished := _unfinished(warehouse):
            if unfinished.digest != digest:
                raise DeliveryConflict(
                    f"the submission of {unfinished.dat_remessa} stopped; submit it again first"
                )
            submission = _load_submission_files(
                warehouse, unfinished, files, quarantine, noted=True
            )
        elif matching_records:
            submission = submission._replace(
                status=SKIPPED,
                rows_read=max(record.rows_read for record in matching_records),
            )
        elif (
            ledger_entries := warehouse.read(s.LEDGER)
            .where(col("digest") == digest)
            .dropDuplicates(["feed"])
            .collect()
        ):
            submission = submission._replace(
                status=SKIPPED,
                rows_read=sum(entry.rows_read for entry in ledger_entries),
            )
        else:
            submission = _load_submission_files(
                warehouse, submission, files, quarantine, noted=False
            )
        warehouse.record(s.SUBMISSIONS, [submission._asdict()])
        logger.info("submission of %s: %s", fetched_at, submission.status)
        return submission


def _unfinished(warehouse: Warehouse) -> Submission | None:
    latest = (
        warehouse.read(s.SUBMISSIONS)
        .orderBy(desc(c.SUBMISSION_NO), col("status") == STARTED)
        .first()
    )
    return Submission(*latest) if latest and latest.status == STARTED else None


def _load_submission_files(
    warehouse: Warehouse,
    submission: Submission,
    files: FileSet,
    quarantine: bool,
    noted: bool,
) -> Submission:
    delivery_date = submission.dat_remessa.date()
    step = Step("submission", submission.num_remessa)
    extracts = files.extracts()
    raw = staging.build_raw_feeds(extracts, delivery_date, quarantine)
    load = staging.validate_deliveries(
        warehouse, raw, staging.compute_fingerprints(raw)
    )
    if not quarantine:
        staging.require_no_rejects(load)
    if not noted:
        warehouse.record(s.SUBMISSIONS, [submission._asdict()])

    staging.store_parents(warehouse, load.parents, step)
    if load.transactions is not None:
        transactions = load.transactions.withColumn(
            c.SUBMISSION, timestamp_ntz_literal(submission.dat_remessa)
        )
        staging.store_transactions(warehouse, transactions, step)
    staging.quarantine_malformed_lines(warehouse, extracts, delivery_date, step)
    counts = {
        name: sum(getattr(entry, name) for entry in load.entries)
        for name in ("rows_read", "rows_loaded")
    }
    return submission._replace(status=LOADED, **counts)
