"""Build and load the star schema dimensions.

Dimensions store only current attributes (SCD Type 1). A row's surrogate key and load time never change.
The sixth dimension, payment mode, is seeded when the warehouse is created.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    dayofmonth,
    explode,
    isnotnull,
    isnull,
    month,
    quarter,
    weekofyear,
    year,
)

from cardmart import columns as c
from cardmart import schema as s
from cardmart.functions import calendar
from cardmart.operators.dedup import last_per_key
from cardmart.operators.keys import with_sequential_ids
from cardmart.operators.merge import unseen, upsert
from cardmart.periods import Period
from cardmart.plans.flat import with_band_text
from cardmart.sources.scratch import materialize
from cardmart.sources.warehouse import Warehouse


def generate_period_days(spark: SparkSession, period: Period) -> DataFrame:
    return spark.range(1, numPartitions=1).select(explode(period.days()).alias(c.DAY))


def generate_active_year_days(transactions: DataFrame) -> DataFrame:
    """Generate every date in each calendar year that has a transaction."""
    years = transactions.select(year(c.TRANSACTION_TIME).alias("year")).distinct()
    return years.selectExpr(
        f"explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS {c.DAY}"
    )


def build_calendar_rows(days: DataFrame, locale: str = "en") -> DataFrame:
    """Add calendar attributes for each `dat_completa`. Weeks are ISO weeks, but the year is the calendar year."""
    date_part_fns = {
        "num_ano": year,
        "num_semestre": calendar.semester,
        "num_trimestre": quarter,
        "num_mes": month,
        "num_semana_ano": weekofyear,
        "num_dia_mes": dayofmonth,
        "num_dia_semana": calendar.iso_weekday,
    }
    return days.withColumns(
        {
            **{name: fn(c.DAY) for name, fn in date_part_fns.items()},
            "des_mes": calendar.month_name(c.DAY, locale),
            "des_dia_semana": calendar.weekday_name(c.DAY, locale),
            "flg_fim_semana": calendar.is_weekend(c.DAY),
        }
    )


def newest_accounts(transactions: DataFrame) -> DataFrame:
    """Return the account and timestamp of each card's latest transaction, breaking ties by highest account."""
    card_usage = transactions.selectExpr(
        c.CARD, c.ACCOUNT, f"{c.TRANSACTION_TIME} AS {c.LAST_TRANSACTION_TIME}"
    )
    # Comparing (timestamp, account) pairs requires a sort, so pre-aggregate batch input by card and account.
    # Streaming queries can't chain the two aggregations.
    if not card_usage.isStreaming:
        card_usage = card_usage.groupBy(c.CARD, c.ACCOUNT).agg(
            F.max(c.LAST_TRANSACTION_TIME).alias(c.LAST_TRANSACTION_TIME)
        )
    return last_per_key(card_usage, [c.CARD], [c.LAST_TRANSACTION_TIME, c.ACCOUNT])


def merge_dimension(
    warehouse: Warehouse,
    table: s.Table,
    source_df: DataFrame,
    update: Sequence[str] = (),
) -> None:
    """Upsert by natural key, inserting new rows and overwriting the `update` columns of matched rows.

    New surrogate keys continue the existing sequence in natural-key order, so builds are deterministic.
    The table is rewritten only if an existing row changes. Versioned tables (`newest_by`) append updates instead.
    """
    if warehouse.is_new(table):
        warehouse.append(
            table, with_sequential_ids(source_df, table.surrogate, order=table.key)
        )
        return

    target_df = warehouse.read(table)
    changes = materialize(
        upsert(
            target_df, source_df, table.key, update, table.newest_by, changes_only=True
        )
    )
    change_count, update_count = changes.agg(count("*"), count(table.surrogate)).first()
    updates = changes.where(isnotnull(table.surrogate))
    inserts = changes.where(isnull(table.surrogate))
    if change_count > update_count:
        changes = updates.unionByName(
            with_sequential_ids(
                inserts, table.surrogate, warehouse.last_number(table), table.key
            )
        )
    if update_count and not table.newest_by:
        warehouse.replace(
            table, unseen(updates, target_df, [table.surrogate]).unionByName(changes)
        )
    elif change_count:
        warehouse.append(table, changes)
        warehouse.merge_recent(table)


def load_calendar(warehouse: Warehouse, days: DataFrame, locale: str = "en") -> None:
    """Insert any `days` missing from the calendar dimension."""
    merge_dimension(warehouse, s.DIM_CALENDAR, build_calendar_rows(days, locale))


def load_members(warehouse: Warehouse, run_time: datetime) -> None:
    """Upsert all staged members with their income band description, so band renames propagate to every member."""
    members = with_band_text(warehouse.published(s.MEMBERS), warehouse.read(s.BANDS))
    merge_dimension(
        warehouse,
        s.DIM_MEMBER,
        with_load_time(members, run_time),
        update=members.columns,
    )


def load_branches(warehouse: Warehouse, run_time: datetime) -> None:
    """Upsert all staged branches."""
    branches = warehouse.published(s.BRANCHES)
    merge_dimension(
        warehouse,
        s.DIM_BRANCH,
        with_load_time(branches, run_time),
        update=branches.columns,
    )


def load_cards(
    warehouse: Warehouse, transactions: DataFrame, run_time: datetime
) -> None:
    """Upsert the cards in `transactions`, which may be any subset of staging, including already processed rows."""
    cards = with_load_time(newest_accounts(transactions), run_time)
    merge_dimension(warehouse, s.DIM_CARD, cards, update=s.DIM_CARD.newest_by)


def load_cities(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Insert new cities from `transactions`. Empty strings are kept and nulls are dropped."""
    merge_dimension(
        warehouse, s.DIM_CITY, transactions.select(c.CITY).dropna().distinct()
    )


def build_master_data_loads(
    warehouse: Warehouse, period: Period, run_time: datetime, locale: str
) -> list[Callable[[], None]]:
    """Return independent load tasks for the dimensions that don't depend on transactions."""
    return [
        partial(
            load_calendar,
            warehouse,
            generate_period_days(warehouse.spark, period),
            locale,
        ),
        partial(load_members, warehouse, run_time),
        partial(load_branches, warehouse, run_time),
    ]


def build_transaction_dimension_loads(
    warehouse: Warehouse, transactions: DataFrame, run_time: datetime
) -> list[Callable[[], None]]:
    """Return independent load tasks for the dimensions derived from transactions, even those not loaded as facts."""
    return [
        partial(load_cards, warehouse, transactions, run_time),
        partial(load_cities, warehouse, transactions),
    ]


def with_load_time(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumn(c.LOAD_TIME, calendar.timestamp_ntz_literal(run_time))
