"""Running aggregates over a stream of staged transactions. There is no watermark, so late data is never dropped.

Member and card summaries are streaming aggregations with one state row per key. Each micro-batch appends
the rows it updated, and `current_rows` selects the latest version per key, so the cost of a batch scales with
its input rather than with the table size.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, year
from pyspark.sql.streaming import StreamingQuery

from cardmart import columns as c
from cardmart import schema as s
from cardmart.analytics.facts import is_fact_candidate, select_fact_rows
from cardmart.functions.calendar import month_name, trunc_to_month
from cardmart.functions.measures import count_and_volume, sum_count_and_volume
from cardmart.operators.dedup import last_per_key
from cardmart.periods import Period
from cardmart.plans import flat
from cardmart.plans.dimensions import newest_accounts
from cardmart.plans.reports import MONTHLY_VOLUME
from cardmart.sources.warehouse import Warehouse
from cardmart.streaming.arrivals import FileStreamSource, Batch, pin_period

VERSION = s.Field("batch_no", "bigint")
# Number of micro-batches between compactions, which remove superseded row versions from a summary table.
COMPACTION_INTERVAL = 50

MEMBER_INDICATORS = s.Table(
    "ind_associados",
    (s.FLAT.field(c.MEMBER_ID), *s.INDICATOR_FIELDS),
    key=(c.MEMBER_ID,),
    lineage=(VERSION,),
)
CARD_ACCOUNTS = s.Table(
    "ind_cartoes",
    tuple(map(s.DIM_CARD.field, (c.CARD, c.ACCOUNT, c.LAST_TRANSACTION_TIME))),
    key=(c.CARD,),
    lineage=(VERSION,),
)


def track_member_activity(
    warehouse: Warehouse, arrivals: FileStreamSource, as_of: date, months: int = 3
) -> StreamingQuery:
    """Maintain the flat table's indicators in `ind_associados` for the `months` months before `as_of`.

    The streaming state is tied to that period, and resuming with a different one raises `PeriodMismatchError`.
    To process the next period, start the job in a new warehouse directory.
    """
    period = Period.months_before(as_of, months)
    recent_df = flat.to_activity_summaries(
        arrivals.read(warehouse.spark, s.TRANSACTIONS).where(
            period.covers(c.TRANSACTION_TIME)
        ),
        months,
    )
    pin_period(warehouse, MEMBER_INDICATORS.name, period)
    activity_df = recent_df.groupBy(c.MEMBER_ID).agg(
        *flat.build_summary_aggregates(recent_df)
    )
    return _start_summary_stream(
        warehouse,
        arrivals,
        MEMBER_INDICATORS,
        activity_df.select(c.MEMBER_ID, *flat.build_indicator_columns(months)),
    )


def track_card_accounts(
    warehouse: Warehouse, arrivals: FileStreamSource
) -> StreamingQuery:
    """Maintain the account of each card's latest transaction in `ind_cartoes`, even if rows arrive out of order."""
    return _start_summary_stream(
        warehouse,
        arrivals,
        CARD_ACCOUNTS,
        newest_accounts(arrivals.read(warehouse.spark, s.TRANSACTIONS)),
    )


def current_rows(warehouse: Warehouse, table: s.Table) -> DataFrame:
    """Return the latest version of each row in a member or card summary table."""
    return last_per_key(warehouse.read(table), table.key, [VERSION.name]).select(
        table.columns
    )


def track_monthly_volume(
    warehouse: Warehouse, arrivals: FileStreamSource, period: Period
) -> StreamingQuery:
    """Incrementally update the monthly volume report with incoming rows that qualify as facts.

    The report is small and its measures are additive, so the stored table serves as the aggregation state.
    """

    def process_batch(batch: Batch) -> None:
        facts_df = select_fact_rows(
            batch.rows, warehouse.read(s.MEMBERS), warehouse.read(s.BRANCHES), period
        )
        batch_totals_df = (
            facts_df.groupBy(
                c.COOPERATIVE,
                c.COOPERATIVE_NAME,
                trunc_to_month(c.TRANSACTION_TIME).alias(c.MONTH),
            )
            .agg(*count_and_volume())
            .withColumns({"num_ano": year(c.MONTH), "des_mes": month_name(c.MONTH)})
            .drop(c.MONTH)
        )
        grouped_totals = (
            warehouse.read(MONTHLY_VOLUME)
            .unionByName(batch_totals_df)
            .groupBy(*MONTHLY_VOLUME.key)
        )
        warehouse.replace(
            MONTHLY_VOLUME, grouped_totals.agg(*sum_count_and_volume()), batch.step
        )

    warehouse.declare(MONTHLY_VOLUME)
    candidates_df = arrivals.read(warehouse.spark, s.TRANSACTIONS).where(
        is_fact_candidate(period)
    )
    pin_period(warehouse, MONTHLY_VOLUME.name, period)
    projected_df = candidates_df.select(
        c.MEMBER_ID, *c.BRANCH_KEY, c.TRANSACTION_TIME, c.PAYMENT_MODE, c.AMOUNT
    )
    return arrivals.start(projected_df, warehouse, MONTHLY_VOLUME.name, process_batch)


def _start_summary_stream(
    warehouse: Warehouse,
    arrivals: FileStreamSource,
    table: s.Table,
    summary_df: DataFrame,
) -> StreamingQuery:
    warehouse.declare(table)
    return arrivals.start(
        summary_df,
        warehouse,
        table.name,
        partial(_store_versions, warehouse, table),
        mode="update",
    )


def _store_versions(warehouse: Warehouse, table: s.Table, batch: Batch) -> None:
    """Write updated rows versioned by batch ID. A replay writes identical versions, which are deduplicated on read."""
    updates_df = batch.rows.withColumn(VERSION.name, lit(batch.step.number))
    if (batch.step.number + 1) % COMPACTION_INTERVAL:
        warehouse.append(table, updates_df)
    else:
        warehouse.replace(
            table,
            last_per_key(
                warehouse.read(table).unionByName(updates_df), table.key, [VERSION.name]
            ),
        )
