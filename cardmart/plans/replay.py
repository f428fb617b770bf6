"""Replay quarantined transactions once their late-arriving member or branch is available.

The quarantine table is never rewritten. Each release is first recorded in `lib_transacoes` and then appended to
staging under its release number, so if a run fails between the two writes, the next run completes the release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from cardmart import columns as c
from cardmart import schema as s
from cardmart.operators.keys import with_sequential_ids
from cardmart.operators.merge import unseen
from cardmart.plans.cleaning import clean_values
from cardmart.plans.validation import with_parent_dates
from cardmart.sources.scratch import scratch_scope
from cardmart.sources.warehouse import Step, Warehouse, repartition_for_write

RECOVERABLE_REASONS = (
    "unknown_member",
    "unknown_branch",
    "unknown_member,unknown_branch",
)


def get_quarantined_transactions(warehouse: Warehouse) -> DataFrame:
    """Return rejected transactions that haven't been released, with their raw values and rejection reasons."""
    return unseen(
        warehouse.read(s.RELEASED_TRANSACTIONS),
        warehouse.read(s.REJECTED_TRANSACTIONS),
        [s.QUARANTINE_ID],
    )


def get_releasable_transactions(warehouse: Warehouse) -> DataFrame:
    """Return cleaned transactions that were rejected only for missing parent records and now have both.

    `released_on` is the latest arrival date of the member, the branch and the transaction itself.
    """
    recoverable_df = clean_values(
        get_quarantined_transactions(warehouse).where(
            col(c.REASONS).isin(*RECOVERABLE_REASONS)
        )
    )
    matched_df = with_parent_dates(warehouse, recoverable_df, parents={}).dropna(
        subset=["member_since", "branch_since"]
    )
    return matched_df.withColumn(
        "released_on", greatest("member_since", "branch_since", c.BATCH_DATE)
    )


def replay_quarantine(warehouse: Warehouse) -> None:
    """Load each quarantined transaction that is now valid into staging exactly once."""
    next_release_no = warehouse.last_number(s.RELEASED_TRANSACTIONS, "release_no") + 1
    releasable_df = get_releasable_transactions(warehouse).withColumn(
        "release_no", lit(next_release_no)
    )
    warehouse.append(s.RELEASED_TRANSACTIONS, releasable_df)

    released_df = warehouse.read(s.RELEASED_TRANSACTIONS)
    last_staged_release_no = max(warehouse.last_step(s.TRANSACTIONS, "release"), 0)
    for release_no in range(
        last_staged_release_no + 1,
        warehouse.last_number(s.RELEASED_TRANSACTIONS, "release_no") + 1,
    ):
        with scratch_scope(warehouse.spark):
            last_id = warehouse.last_number(s.TRANSACTIONS)
            transactions = with_sequential_ids(
                released_df.where(col("release_no") == release_no),
                c.TRANSACTION_ID,
                after=last_id,
            )
            warehouse.append(
                s.TRANSACTIONS,
                repartition_for_write(transactions, s.TRANSACTIONS),
                Step("release", release_no),
            )
