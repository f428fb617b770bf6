"""Volumes and amounts by branch, time, city and account. `facts` is the output of `facts.select_fact_rows`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    hour,
    isnull,
    lag,
    when,
)

from cardmart import columns as c
from cardmart.functions import calendar
from cardmart.functions.measures import (
    MONEY_TOTAL_TYPE,
    amount_for_mode,
    count_and_volume,
    mean_amount,
    zero_if_null,
    sum_count_and_volume,
    total,
)
from cardmart.operators.dedup import top_n_per_key
from cardmart.operators.joins import lookup
from cardmart.operators.percentiles import exact_percentiles
from cardmart.plans.dimensions import newest_accounts
from cardmart.sources.scratch import materialize

MODE_VOLUMES = {"volume_credito": c.CREDIT, "volume_debito": c.DEBIT}
MONTHS_PER_LEVEL = {"year": 12, "semester": 6, "quarter": 3, "month": 1}


def volume_rollup(facts: DataFrame, year: int) -> DataFrame:
    """Roll up one year's count, volume and distinct members at every level of the branch and calendar hierarchies.

    A member's active months in each organizational unit are encoded as a bitmap. Members are grouped by bitmap,
    so only those few aggregated rows are exploded into months, quarters, semesters and the year.
    """
    grouping_sets = [
        [*org_keys, column]
        for org_keys in (c.BRANCH_KEY, [c.COOPERATIVE], [])
        for column in (c.MEMBER_ID, "month_bit")
    ]
    subtotals = (
        facts.groupBy(
            *c.BRANCH_KEY,
            c.MEMBER_ID,
            expr(f"shiftleft(1, month({c.TRANSACTION_TIME}) - 1) AS month_bit"),
        )
        .agg(*count_and_volume())
        .groupingSets(grouping_sets, *c.BRANCH_KEY, c.MEMBER_ID, "month_bit")
        .agg(*sum_count_and_volume(), bit_or("month_bit").alias("months"))
    )
    # Distinct counts come from the per-member rows, and totals come from the per-month rows.
    bitmap_totals = subtotals.groupBy(*c.BRANCH_KEY, "months").agg(
        count(c.MEMBER_ID).alias("member_count"),
        *[
            F.sum(when(isnull(c.MEMBER_ID), col(name))).alias(name)
            for name in (c.TRANSACTION_COUNT, c.VOLUME)
        ],
    )
    period_structs = [
        f"('{level}', {year if num_months == 12 else month_offset // num_months + 1}, {(2**num_months - 1) << month_offset})"
        for level, num_months in MONTHS_PER_LEVEL.items()
        for month_offset in range(0, 12, num_months)
    ]
    org_level = (
        when(isnull(c.COOPERATIVE), "all")
        .when(isnull(c.BRANCH_NUMBER), "cooperative")
        .otherwise("branch")
    )
    return (
        bitmap_totals.selectExpr(
            "*",
            f"inline(array({', '.join(period_structs)})) AS (time_level, period_no, period_months)",
        )
        .where("months & period_months != 0")
        .groupBy(org_level.alias("org_level"), *c.BRANCH_KEY, "time_level", "period_no")
        .agg(*sum_count_and_volume(), F.sum("member_count").alias("member_count"))
    )


def compute_branch_monthly_growth(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute each branch's volume by payment mode, year-to-date volume and growth for all twelve months of a year.

    Growth is month over month, and is null unless the previous month's volume was positive.
    """
    volume_columns = [c.VOLUME, *MODE_VOLUMES]
    monthly_totals = facts.groupBy(
        *c.BRANCH_KEY, F.month(c.TRANSACTION_TIME).alias("num_mes")
    ).agg(
        *count_and_volume(),
        *[
            total(amount_for_mode(mode)).alias(name)
            for name, mode in MODE_VOLUMES.items()
        ],
    )
    month_spine = branches.selectExpr(
        *c.BRANCH_KEY, "explode(sequence(1, 12)) AS num_mes"
    )
    filled_totals = month_spine.join(
        monthly_totals, [*c.BRANCH_KEY, "num_mes"], "left"
    ).select(
        *c.BRANCH_KEY,
        col("num_mes").cast("smallint"),
        *[
            zero_if_null(name).alias(name)
            for name in (c.TRANSACTION_COUNT, *volume_columns)
        ],
    )
    branch_window = Window.partitionBy(*c.BRANCH_KEY).orderBy("num_mes")
    previous_volume = lag(c.VOLUME).over(branch_window)
    growth = when(
        previous_volume > 0,
        (col(c.VOLUME) - previous_volume).cast("double")
        / previous_volume.cast("double"),
    )
    return filled_totals.withColumns(
        {
            "volume_ytd": F.sum(c.VOLUME).over(branch_window).cast(MONEY_TOTAL_TYPE),
            "growth": growth,
        }
    )


def weekday_hour_profile(facts: DataFrame) -> DataFrame:
    """Compute the count, volume and mean amount per payment mode, weekday and wall-clock hour."""
    return facts.groupBy(
        c.PAYMENT_MODE,
        calendar.iso_weekday(c.TRANSACTION_TIME)
        .cast("smallint")
        .alias("num_dia_semana"),
        hour(c.TRANSACTION_TIME).cast("smallint").alias("num_hora"),
        calendar.is_weekend(c.TRANSACTION_TIME).alias("flg_fim_semana"),
    ).agg(
        *count_and_volume(), mean_amount(total(), count(c.AMOUNT)).alias("ticket_medio")
    )


def city_volume(facts: DataFrame) -> DataFrame:
    """Compute totals, distinct members and cooperatives, and transaction share per quarter and merchant city."""
    quarter = F.quarter(c.TRANSACTION_TIME).cast("smallint").alias("num_trimestre")
    city_totals = materialize(
        facts.groupBy(quarter, c.CITY).agg(
            *count_and_volume(),
            count_distinct(c.MEMBER_ID).alias("member_count"),
            count_distinct(c.COOPERATIVE).alias("cooperative_count"),
        )
    )
    quarter_totals = city_totals.groupBy("num_trimestre").agg(
        F.sum(c.TRANSACTION_COUNT).alias("quarter_count")
    )
    share = col(c.TRANSACTION_COUNT) / col("quarter_count")
    return city_totals.join(broadcast(quarter_totals), "num_trimestre").select(
        *city_totals.columns, share.alias("transaction_share")
    )


def get_top_members_per_branch(
    facts: DataFrame, members: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each branch's `top_n` members by volume, along with the branch's total volume."""
    per_member = facts.groupBy(*c.BRANCH_KEY, c.MEMBER_ID).agg(*count_and_volume())
    member_totals = materialize(per_member.withColumn(c.VOLUME, zero_if_null(c.VOLUME)))
    top_members = top_n_per_key(
        member_totals, c.BRANCH_KEY, [desc(c.VOLUME), c.MEMBER_ID], top_n
    )
    branch_volumes = member_totals.groupBy(*c.BRANCH_KEY).agg(
        total(c.VOLUME).alias("branch_volume")
    )
    return (
        top_members.join(branch_volumes, list(c.BRANCH_KEY))
        .join(members.select(c.MEMBER_ID, c.MEMBER_NAME), c.MEMBER_ID)
        .select(
            *c.BRANCH_KEY,
            "rank_no",
            c.MEMBER_ID,
            c.MEMBER_NAME,
            c.TRANSACTION_COUNT,
            c.VOLUME,
            "branch_volume",
        )
    )


def compute_account_monthly_volume(
    facts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute monthly totals per account, attributing each fact to its card's latest account in `transactions`.

    This matches the card dimension. `moved_count` is the number of facts reattributed by a card reissue.
    """
    month = F.month(c.TRANSACTION_TIME).cast("smallint").alias("num_mes")
    card_usage = facts.groupBy(
        c.CARD, c.MEMBER_ID, col(c.ACCOUNT).alias("own_account"), month
    ).agg(
        count("*").alias("count"),
        *[
            total(amount_for_mode(mode)).alias(name)
            for name, mode in MODE_VOLUMES.items()
        ],
    )
    with_latest_account = lookup(
        card_usage,
        newest_accounts(transactions).select(c.CARD, c.ACCOUNT),
        [c.CARD],
        probe=transactions,
    )
    return with_latest_account.groupBy(c.ACCOUNT, "num_mes").agg(
        F.sum("count").alias(c.TRANSACTION_COUNT),
        count_distinct(c.CARD).alias("card_count"),
        count_distinct(c.MEMBER_ID).alias("member_count"),
        *[zero_if_null(total(name)).alias(name) for name in MODE_VOLUMES],
        expr(f"sum(IF(own_account != {c.ACCOUNT}, count, 0))").alias("moved_count"),
    )


def compute_ticket_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile amounts per income band and payment mode."""
    percentiles = exact_percentiles(
        facts, [c.INCOME_BAND, c.PAYMENT_MODE], c.AMOUNT, p50=50, p90=90, p99=99
    )
    return percentiles.withColumnRenamed("value_count", "amount_count")
