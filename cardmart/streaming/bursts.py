"""Detect bursts of transactions on a card, which can indicate duplicate charges or misuse.

A burst is a session of three or more transactions, each at most ten minutes after the previous one. A row may
arrive arbitrarily late and extend a burst or merge two, so a session window would have to keep all history
in executor state. Instead, history is stored in a table, aggregated by card and ten-minute slot. All rows in
a slot belong to the same session, so even the busiest card adds at most 144 slots a day.

Both tables are append-only. An extended burst is written as a new version that supersedes the earlier ones,
which compaction later removes. Each micro-batch reads only the dates near its own rows from either table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardmart import columns as c
from cardmart.functions.calendar import epoch_seconds, timestamp_ntz_literal
from cardmart.functions.measures import (
    MONEY_TOTAL_TYPE,
    count_and_volume,
    sum_count_and_volume,
)
from cardmart.periods import Period, any_of
from cardmart.schema import TRANSACTIONS, Field, Table
from cardmart.sources.scratch import materialize
from cardmart.sources.warehouse import Warehouse, repartition_for_write
from cardmart.streaming.arrivals import FileStreamSource, Batch

MAX_GAP_SECONDS = 600
MIN_TRANSACTIONS = 3
# A session that is still below the burst threshold can extend at most this many slots from a new row.
NEIGHBOR_RADIUS = MIN_TRANSACTIONS - 1

START, END = "burst_start", "burst_end"
_SPAN_FIELDS = (
    TRANSACTIONS.field(c.CARD),
    Field(START, "timestamp_ntz"),
    Field(END, "timestamp_ntz"),
    Field(c.TRANSACTION_COUNT, "bigint"),
    Field(c.VOLUME, MONEY_TOTAL_TYPE),
)
CARD_SLOTS = Table(
    "mov_cartoes", (*_SPAN_FIELDS, Field("slot", "bigint")), by_month_of=START
)
CARD_BURSTS = Table("ind_rajadas", _SPAN_FIELDS, by_month_of=END)


def detect_bursts(warehouse: Warehouse, arrivals: FileStreamSource) -> StreamingQuery:
    """Update `ind_rajadas` from a stream of staged transactions. Use `current_bursts` to read the results."""
    warehouse.declare(CARD_SLOTS, CARD_BURSTS)
    transactions_df = arrivals.read(warehouse.spark, TRANSACTIONS).select(
        c.CARD, c.TRANSACTION_TIME, c.AMOUNT
    )
    return arrivals.start(
        transactions_df, warehouse, CARD_BURSTS.name, partial(_process_batch, warehouse)
    )


def current_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of every burst detected so far."""
    return _drop_superseded_bursts(warehouse.read(CARD_BURSTS))


def read_overlapping_bursts(warehouse: Warehouse, periods: list[Period]) -> DataFrame:
    """Read all stored burst versions that overlap any of `periods`, which must be sorted chronologically."""
    overlap_conditions = [
        (col(END) >= timestamp_ntz_literal(period.start))
        & (col(START) < timestamp_ntz_literal(period.end))
        for period in periods
    ]
    return warehouse.read_since(CARD_BURSTS, periods[0].start).where(
        any_of(overlap_conditions)
    )


def _process_batch(warehouse: Warehouse, batch: Batch) -> None:
    slot = (
        floor(epoch_seconds(c.TRANSACTION_TIME) / MAX_GAP_SECONDS)
        .cast("bigint")
        .alias("slot")
    )
    time_bounds = [
        F.min(c.TRANSACTION_TIME).alias(START),
        F.max(c.TRANSACTION_TIME).alias(END),
    ]
    new_slots_df = materialize(
        batch.rows.groupBy(c.CARD, slot).agg(*time_bounds, *count_and_volume())
    )
    if not (periods := _get_neighboring_periods(new_slots_df)):
        return
    bursts_df = _drop_superseded_bursts(
        read_overlapping_bursts(warehouse, periods).join(
            new_slots_df.select(c.CARD).distinct(), c.CARD, "left_semi"
        )
    )
    neighbor_keys_df = new_slots_df.selectExpr(
        c.CARD,
        f"explode(sequence(slot - {NEIGHBOR_RADIUS}, slot + {NEIGHBOR_RADIUS})) AS slot",
    )
    neighbor_slots_df = warehouse.read_periods(CARD_SLOTS, periods).join(
        neighbor_keys_df, [c.CARD, "slot"], "left_semi"
    )
    # Write bursts first: they must be computed from the slots as they were before this batch.
    warehouse.append(
        CARD_BURSTS,
        repartition_for_write(
            _extend_bursts(bursts_df, neighbor_slots_df, new_slots_df), CARD_BURSTS
        ),
        batch.step,
    )
    warehouse.append(
        CARD_SLOTS, repartition_for_write(new_slots_df, CARD_SLOTS), batch.step
    )
    warehouse.merge_recent(CARD_BURSTS, _drop_superseded_bursts)
    warehouse.merge_recent(CARD_SLOTS)


def _get_neighboring_periods(new_slots_df: DataFrame) -> list[Period]:
    margin = expr(f"INTERVAL {(NEIGHBOR_RADIUS + 1) * MAX_GAP_SECONDS} SECONDS")
    boundary_dates = array(to_date(col(START) - margin), to_date(col(END) + margin))
    return Period.runs(
        day
        for (day,) in new_slots_df.select(explode(boundary_dates)).distinct().collect()
    )


def _extend_bursts(
    bursts_df: DataFrame, neighbor_slots_df: DataFrame, new_slots_df: DataFrame
) -> DataFrame:
    """Sessionize existing bursts, neighboring stored slots and new slots, and return the bursts with new rows."""
    bursts_df, neighbor_slots_df, new_slots_df = (
        df.select(*CARD_BURSTS.columns, lit(kind).alias("kind"))
        for kind, df in (
            ("burst", bursts_df),
            ("stored", neighbor_slots_df),
            ("new", new_slots_df),
        )
    )
    card_window = Window.partitionBy(c.CARD).orderBy(START, "kind")
    preceding_window = card_window.rowsBetween(Window.unboundedPreceding, -1)

    inside_burst = col(START) <= F.max(when(col("kind") == "burst", col(END))).over(
        preceding_window
    )
    continues_session = col(START) <= F.max(END).over(preceding_window) + expr(
        f"INTERVAL {MAX_GAP_SECONDS} SECONDS"
    )
    return (
        bursts_df.union(neighbor_slots_df)
        .union(new_slots_df)
        .withColumn("inside_burst", inside_burst)
        .where("kind != 'stored' OR inside_burst IS NOT TRUE")
        .withColumn("continues", continues_session)
        .withColumn("run", expr("count_if(continues IS NOT TRUE)").over(card_window))
        .groupBy(c.CARD, "run")
        .agg(
            F.min(START).alias(START),
            F.max(END).alias(END),
            *sum_count_and_volume(),
            expr("any(kind = 'new')").alias("grew"),
        )
        .where(f"grew AND {c.TRANSACTION_COUNT} >= {MIN_TRANSACTIONS}")
    )


def _drop_superseded_bursts(bursts: DataFrame) -> DataFrame:
    """Drop burst versions whose time range is contained in a later, larger version."""
    card_window = Window.partitionBy(c.CARD).orderBy(START, desc(c.TRANSACTION_COUNT))
    is_superseded = col(END) <= F.max(END).over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn("covered", is_superseded)
        .where("covered IS NOT TRUE")
        .drop("covered")
    )
