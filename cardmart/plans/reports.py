"""Standard reports over the warehouse tables.

Reports aggregate by key before joining descriptive attributes, so a high-volume branch or member is
reduced to a few rows and doesn't skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from cardmart import columns as c
from cardmart import schema as s
from cardmart.functions.measures import (
    MONEY_TOTAL_TYPE,
    count_and_volume,
    mean_amount,
    sum_count_and_volume,
)
from cardmart.operators.joins import Lookup, apply_lookups
from cardmart.plans.flat import with_band_text
from cardmart.sources.warehouse import Warehouse

_count = s.Field(c.TRANSACTION_COUNT, "bigint")
_volume = s.Field(c.VOLUME, MONEY_TOTAL_TYPE)

MONTHLY_VOLUME = s.Table(
    "monthly_volume",
    (
        s.DIM_BRANCH.field(c.COOPERATIVE),
        s.DIM_BRANCH.field(c.COOPERATIVE_NAME),
        s.DIM_CALENDAR.field("num_ano"),
        s.DIM_CALENDAR.field("des_mes"),
        _count,
        _volume,
    ),
    key=(c.COOPERATIVE, c.COOPERATIVE_NAME, "num_ano", "des_mes"),
)
AVERAGE_TICKET = s.Table(
    "average_ticket",
    (
        s.DIM_MEMBER.field(c.INCOME_BAND_DESCRIPTION),
        s.DIM_MODE.field(c.PAYMENT_MODE),
        _count,
        s.Field("ticket_medio", "decimal(15,2)"),
        _volume,
    ),
)


def monthly_volume(warehouse: Warehouse) -> DataFrame:
    """Return transaction count and volume, grouped and sorted by cooperative and month.

    The cooperative name comes from each fact's branch, so a cooperative with two spellings produces two rows.
    """
    daily_totals = (
        warehouse.read(s.FACTS)
        .groupBy("sk_agencia", "sk_tempo")
        .agg(*count_and_volume())
    )
    return (
        daily_totals.join(warehouse.read(s.DIM_BRANCH), "sk_agencia")
        .join(warehouse.read(s.DIM_CALENDAR), "sk_tempo")
        .groupBy(*MONTHLY_VOLUME.key, "num_mes")
        .agg(*sum_count_and_volume())
        .orderBy(c.COOPERATIVE, "num_ano", "num_mes", c.COOPERATIVE_NAME)
        .select(MONTHLY_VOLUME.columns)
    )


def average_ticket(warehouse: Warehouse) -> DataFrame:
    """Return transaction count, average amount and volume per income band and payment mode.

    Bands are grouped and sorted by their code, which is omitted from the output. Null bands sort last.
    """
    member_totals = (
        warehouse.read(s.FACTS)
        .groupBy("sk_associado", "sk_modalidade")
        .agg(*count_and_volume(), count(c.AMOUNT).alias("amount_count"))
    )
    return (
        member_totals.join(warehouse.read(s.DIM_MEMBER), "sk_associado")
        .groupBy(c.INCOME_BAND, c.INCOME_BAND_DESCRIPTION, "sk_modalidade")
        .agg(*sum_count_and_volume(), F.sum("amount_count").alias("amount_count"))
        .join(warehouse.read(s.DIM_MODE), "sk_modalidade")
        .withColumn("ticket_medio", mean_amount(col(c.VOLUME), col("amount_count")))
        .orderBy(asc_nulls_last(c.INCOME_BAND), c.PAYMENT_MODE)
        .select(AVERAGE_TICKET.columns)
    )


def compute_member_totals(warehouse: Warehouse) -> DataFrame:
    """Return every staged member with the count, volume and latest timestamp of all their staged transactions."""
    last_transaction_time = F.max(c.TRANSACTION_TIME).alias(c.LAST_TRANSACTION_TIME)
    totals = (
        warehouse.read(s.TRANSACTIONS)
        .groupBy(c.MEMBER_ID)
        .agg(*count_and_volume(), last_transaction_time)
    )
    members = with_band_text(warehouse.published(s.MEMBERS), warehouse.read(s.BANDS))
    return members.join(totals, c.MEMBER_ID, "left").fillna(0, c.TRANSACTION_COUNT)


def compute_mode_totals(warehouse: Warehouse) -> DataFrame:
    """Return the payment mode dimension with the count and volume of staged transactions for each mode."""
    totals = (
        warehouse.read(s.TRANSACTIONS).groupBy(c.PAYMENT_MODE).agg(*count_and_volume())
    )
    modes = (
        warehouse.read(s.DIM_MODE)
        .join(totals, c.PAYMENT_MODE, "left")
        .fillna(0, c.TRANSACTION_COUNT)
    )
    return modes.select(*s.DIM_MODE.columns, c.TRANSACTION_COUNT, c.VOLUME)


def enrich_transactions(warehouse: Warehouse, *lineage_columns: str) -> DataFrame:
    """Return the staged transactions with the given `lineage_columns` and member, band and branch attributes."""
    transactions = warehouse.read(s.TRANSACTIONS).select(
        c.TRANSACTION_ID, *lineage_columns, *c.TRANSACTION_VALUE_COLUMNS
    )
    member_lookup = Lookup(
        with_band_text(warehouse.published(s.MEMBERS), warehouse.read(s.BANDS)),
        s.MEMBERS.key,
        "left",
    )
    enriched_df = apply_lookups(
        transactions,
        [member_lookup, Lookup(warehouse.published(s.BRANCHES), c.BRANCH_KEY, "left")],
    )
    return enriched_df.select(
        *dict.fromkeys(transactions.columns + enriched_df.columns)
    )


# Reports persisted by a full build.
REPORTS = {MONTHLY_VOLUME: monthly_volume, AVERAGE_TICKET: average_ticket}
