"""Fact row selection from staging, for reports that must match the star schema without depending on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cardmart import columns as c
from cardmart.operators.joins import lookup
from cardmart.periods import Period


def is_fact_candidate(period: Period) -> Column:
    """Return the row-level fact predicate: a date within `period` and a valid payment mode."""
    return period.covers(c.TRANSACTION_TIME) & col(c.PAYMENT_MODE).isin(
        *c.PAYMENT_MODES
    )


def select_fact_rows(
    transactions: DataFrame, members: DataFrame, branches: DataFrame, period: Period
) -> DataFrame:
    """Select the transactions that qualify as facts for `period`, enriched with cooperative name and income band."""
    candidates = transactions.where(is_fact_candidate(period))
    enriched = lookup(
        candidates, branches.select(*c.BRANCH_KEY, c.COOPERATIVE_NAME), c.BRANCH_KEY
    )
    return lookup(
        enriched,
        members.select(c.MEMBER_ID, c.INCOME_BAND),
        [c.MEMBER_ID],
        probe=candidates,
    )
