"""Build the flat table: one row per member with their activity over the last complete calendar months.

Activity is modeled as mergeable summaries: each transaction becomes a single-row summary, and any group of
summaries can be merged with `build_summary_aggregates`. The monthly refresh, backfill and streaming job
share this logic, and every aggregate supports partial aggregation before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    when,
)

from cardmart import columns as c
from cardmart import schema as s
from cardmart.functions.calendar import month_index, timestamp_ntz_literal
from cardmart.functions.measures import (
    amount_for_mode,
    has_payment_mode,
    zero_if_null,
    total,
)
from cardmart.operators.joins import lookup
from cardmart.operators.merge import upsert
from cardmart.periods import Period
from cardmart.sources.warehouse import Warehouse

COUNT_COLUMN = "qtd_transacoes_3m"
FLAG_COLUMNS = ("flg_ativo_credito", "flg_ativo_debito")
SUM_COLUMNS = ("vlr_total_3m", "vlr_credito_3m", "vlr_debito_3m")
PRINCIPAL_BRANCH_COLUMNS = (
    "cod_cooperativa_principal",
    "cod_agencia_principal",
    "des_agencia_principal",
)
INDICATORS = tuple(field.name for field in s.INDICATOR_FIELDS)
REFRESHED_COLUMNS = (*INDICATORS, "dat_geracao_flat")

# Track active months in a bitmap of bigint words to avoid the extra shuffle of a distinct count.
MONTH_BITMAP_PREFIX = "active_months_"
WORD_BITS = 64


def build_month_bitmap(months: int) -> dict[str, Column]:
    """Encode the transaction month as one set bit, using enough words to distinguish `months` consecutive months."""
    num_words = math.ceil(months / WORD_BITS)
    word_index, bit_offset = _get_month_bit_position(
        month_index(c.TRANSACTION_TIME), num_words
    )
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    return {
        f"{MONTH_BITMAP_PREFIX}{i}": when(word_index == i, mask).otherwise(0)
        for i in range(num_words)
    }


def is_month_set(bitmap_columns: Sequence[str], index: Column) -> Column:
    """Check whether the bit for the given `month_index` value is set in the bitmap."""
    word_index, bit_offset = _get_month_bit_position(index, len(bitmap_columns))
    return bit_get(array(*bitmap_columns)[word_index], bit_offset) == 1


def to_activity_summaries(transactions: DataFrame, months: int = 3) -> DataFrame:
    """Convert each transaction to a single-row activity summary for aggregation over periods of `months` months."""
    return transactions.select(
        c.MEMBER_ID,
        *c.BRANCH_KEY,
        *[word.alias(name) for name, word in build_month_bitmap(months).items()],
        has_payment_mode(c.CREDIT).alias("flg_ativo_credito"),
        has_payment_mode(c.DEBIT).alias("flg_ativo_debito"),
        lit(1).alias(COUNT_COLUMN),
        col(c.AMOUNT).alias("vlr_total_3m"),
        amount_for_mode(c.CREDIT).alias("vlr_credito_3m"),
        amount_for_mode(c.DEBIT).alias("vlr_debito_3m"),
        col(c.TRANSACTION_TIME).alias(c.LAST_TRANSACTION_TIME),
    )


def build_summary_aggregates(summaries: DataFrame) -> list[Column]:
    """Return the aggregate expressions that merge activity summaries."""
    return [
        *[
            bit_or(name).alias(name)
            for name in summaries.columns
            if name.startswith(MONTH_BITMAP_PREFIX)
        ],
        *[bool_or(name).alias(name) for name in FLAG_COLUMNS],
        F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
        *[total(name).alias(name) for name in SUM_COLUMNS],
        F.max(c.LAST_TRANSACTION_TIME).alias(c.LAST_TRANSACTION_TIME),
    ]


def build_indicator_columns(months: int) -> list[Column]:
    """Return the published indicator columns for a summary over `months` months. A null summary means no activity."""
    active_month_count = sum(map(bit_count, build_month_bitmap(months)))
    return [
        active_month_count.eqNullSafe(months).alias("flg_associado_frequente"),
        *[coalesce(name, lit(False)).alias(name) for name in FLAG_COLUMNS],
        *[zero_if_null(name).alias(name) for name in (COUNT_COLUMN, *SUM_COLUMNS)],
        col(c.LAST_TRANSACTION_TIME),
    ]


def aggregate_with_principal_branch(
    summaries: DataFrame, branches: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate summaries by `group_keys`, adding the principal branch and its `principal_count`.

    The principal branch is the one in `branches` with the most transactions, with ties broken by lowest
    branch key. Transactions at branches missing from `branches` still count toward the totals.
    """
    branch_totals = summaries.groupBy(*group_keys, *c.BRANCH_KEY).agg(
        *build_summary_aggregates(summaries)
    )
    enriched_df = lookup(
        branch_totals,
        branches.select(*c.BRANCH_KEY, c.BRANCH_NAME),
        c.BRANCH_KEY,
        "left",
        probe=summaries,
    )
    branch_columns = [
        col(name).alias(alias)
        for name, alias in zip((*c.BRANCH_KEY, c.BRANCH_NAME), PRINCIPAL_BRANCH_COLUMNS)
    ]
    candidate = struct(
        -col(COUNT_COLUMN), *branch_columns, col(COUNT_COLUMN).alias("principal_count")
    )
    top_branch = F.min(when(isnotnull(c.BRANCH_NAME), candidate)).alias("top")
    aggregated_df = enriched_df.groupBy(*group_keys).agg(
        *build_summary_aggregates(summaries), top_branch
    )
    return aggregated_df.selectExpr(
        "* EXCEPT (top)",
        *[f"top.{name}" for name in (*PRINCIPAL_BRANCH_COLUMNS, "principal_count")],
    )


def with_band_text(members: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the income band description (`des_faixa_renda`), or null if the band code is missing or unmatched."""
    return lookup(members, bands.select(s.BANDS.columns), s.BANDS.key, "left").select(
        *members.columns, c.INCOME_BAND_DESCRIPTION
    )


def member_activity(
    transactions: DataFrame,
    members: DataFrame,
    branches: DataFrame,
    bands: DataFrame,
    as_of: date,
    run_time: datetime,
    months: int = 3,
) -> DataFrame:
    """Compute the flat table rows for the `months` complete months before `as_of`.

    The current month is excluded because a partial month would distort the frequent-member flag, which
    requires a transaction in every month of the period.
    """
    period_transactions = transactions.where(
        Period.months_before(as_of, months).covers(c.TRANSACTION_TIME)
    )
    activity = aggregate_with_principal_branch(
        to_activity_summaries(period_transactions, months), branches, [c.MEMBER_ID]
    )
    enriched_members = with_band_text(members.select(s.MEMBERS.columns), bands)
    return enriched_members.join(activity, c.MEMBER_ID, "left").select(
        *enriched_members.columns,
        *PRINCIPAL_BRANCH_COLUMNS,
        *build_indicator_columns(months),
        timestamp_ntz_literal(run_time).alias("dat_geracao_flat"),
    )


def refresh_flat_table(
    warehouse: Warehouse,
    as_of: date,
    run_time: datetime,
    months: int = 3,
    update: Sequence[str] = REFRESHED_COLUMNS,
) -> None:
    """Upsert current member activity into `flat_associados`.

    New members are inserted with all columns. For existing members, only the `update` columns are overwritten,
    so by default their name, band and principal branch are unchanged. Pass `FLAT.columns` to update all columns.
    """
    transactions = warehouse.read(s.TRANSACTIONS, Period.months_before(as_of, months))
    parent_dfs = [warehouse.read(table) for table in (s.MEMBERS, s.BRANCHES, s.BANDS)]
    activity = member_activity(transactions, *parent_dfs, as_of, run_time, months)
    warehouse.replace(
        s.FLAT, upsert(warehouse.read(s.FLAT), activity, s.FLAT.key, update)
    )


def _get_month_bit_position(index: Column, num_words: int) -> tuple[Column, Column]:
    return (index / WORD_BITS).cast("int") % num_words, index % WORD_BITS
