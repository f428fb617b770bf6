"""Analytics over the transaction sequence of each member or card.

A single member or card can account for a large share of all rows, so sliced windows are used to handle the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, negative, struct, when

from cardmart import columns as c
from cardmart.functions.measures import MONEY_TOTAL_TYPE, amount_for_mode
from cardmart.operators.joins import lookup
from cardmart.operators.percentiles import exact_percentiles
from cardmart.operators.slices import (
    lead_value,
    apply_sliced_windows,
    lag_value,
    with_running_totals,
    sum_preceding,
    sum_over_partition,
)
from cardmart.sources.scratch import materialize


def compute_rolling_spend(transactions: DataFrame, days: int = 90) -> DataFrame:
    """Compute the member's rolling count and totals over the `days` days up to and including each transaction's time.

    Each transaction is added to the running totals at its timestamp, where its result is read, and subtracted `days`
    days later. The cost is independent of window length, whereas a sliding frame re-sums the window for every row.
    """
    entry_event = f"struct({c.TRANSACTION_TIME} AS at, 1 AS sign)"
    expiry_event = (
        f"struct({c.TRANSACTION_TIME} + INTERVAL {days} DAYS AS at, -1 AS sign)"
    )
    events = transactions.selectExpr(
        c.TRANSACTION_ID,
        c.MEMBER_ID,
        c.AMOUNT,
        c.PAYMENT_MODE,
        f"inline(array({entry_event}, {expiry_event}))",
    )
    events = events.withColumn(c.AMOUNT, expr(f"IF(sign = 1, {c.AMOUNT}, -{c.AMOUNT})"))
    count_column = f"qtd_{days}d"
    amount_columns = {
        f"vlr_total_{days}d": c.AMOUNT,
        f"vlr_credito_{days}d": amount_for_mode(c.CREDIT),
        f"vlr_debito_{days}d": amount_for_mode(c.DEBIT),
    }
    running_totals = with_running_totals(
        events, [c.MEMBER_ID], "at", **{count_column: "sign"}, **amount_columns
    )
    total_columns = [col(name).cast(MONEY_TOTAL_TYPE) for name in amount_columns]
    return running_totals.where("sign = 1").select(
        c.TRANSACTION_ID,
        c.MEMBER_ID,
        col("at").alias(c.TRANSACTION_TIME),
        count_column,
        *total_columns,
    )


def build_card_account_history(transactions: DataFrame) -> DataFrame:
    """Build each card's SCD Type 2 account history: one row per run of consecutive transactions on one account."""
    card_transactions = transactions.select(
        c.CARD, c.TRANSACTION_TIME, c.ACCOUNT, c.TRANSACTION_ID
    )
    with_previous_account = apply_sliced_windows(
        card_transactions,
        [c.CARD],
        [c.TRANSACTION_TIME, c.ACCOUNT, c.TRANSACTION_ID],
        previous_account=lag_value(c.ACCOUNT),
        rows_before=sum_preceding(lit(1)),
        card_rows=sum_over_partition(lit(1)),
    )
    interval_starts = materialize(
        with_previous_account.where(~col(c.ACCOUNT).eqNullSafe(col("previous_account")))
    )
    intervals = apply_sliced_windows(
        interval_starts,
        [c.CARD],
        ["rows_before"],
        spells_before=sum_preceding(lit(1)),
        valid_to=lead_value(c.TRANSACTION_TIME),
        rows_through=lead_value("rows_before"),
    )
    return intervals.selectExpr(
        c.CARD,
        "spells_before + 1 AS spell_no",
        c.ACCOUNT,
        f"{c.TRANSACTION_TIME} AS valid_from",
        "valid_to",
        f"coalesce(rows_through, card_rows) - rows_before AS {c.TRANSACTION_COUNT}",
    )


def find_amount_outliers(
    transactions: DataFrame, factor: int = 20, min_count: int = 10
) -> DataFrame:
    """Find purchases above `factor` times the member's exact median, for members with at least `min_count` purchases.

    This also catches amounts exported with a dot as the decimal separator, which are parsed 100 times too high.
    """
    purchases = transactions.where(col(c.AMOUNT) > 0).select(
        c.TRANSACTION_ID, c.MEMBER_ID, c.TRANSACTION_TIME, c.AMOUNT
    )
    member_stats = exact_percentiles(
        purchases, [c.MEMBER_ID], c.AMOUNT, median_amount=50, largest=100
    )
    # Few members have outliers, so the join can usually avoid shuffling the purchases again.
    members_with_outliers = materialize(
        member_stats.where(
            f"value_count >= {min_count} AND largest > {factor} * median_amount"
        )
    )
    outliers = lookup(purchases, members_with_outliers, [c.MEMBER_ID]).where(
        f"{c.AMOUNT} > {factor} * median_amount"
    )
    return outliers.select(
        *purchases.columns, "median_amount", col("value_count").alias("amount_count")
    )


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match each refund to the latest unrefunded purchase with the same card and amount (LIFO).

    The feed does not link a negative amount to the purchase it reverses. `status` is 'matched', 'over_refunded' if
    all candidate purchases up to the refund's timestamp are already refunded, or 'no_purchase' if there were none.

    `level` is the stack depth per card and amount: a purchase increments it and a refund decrements it. Purchases
    and refunds alternate within a level, so each refund matches the previous row at its level.
    """
    nonzero_transactions = transactions.where(col(c.AMOUNT) != 0).selectExpr(
        c.TRANSACTION_ID,
        c.CARD,
        c.TRANSACTION_TIME,
        f"abs({c.AMOUNT}) AS size",
        f"{c.AMOUNT} < 0 AS is_refund",
    )
    match_keys = [c.CARD, "size"]
    order_by = [c.TRANSACTION_TIME, "is_refund", c.TRANSACTION_ID]
    refund_keys = materialize(
        nonzero_transactions.where("is_refund").select(match_keys).distinct()
    )
    with_counts = apply_sliced_windows(
        materialize(lookup(nonzero_transactions, refund_keys, match_keys, "left_semi")),
        match_keys,
        order_by,
        purchases=sum_preceding(expr("int(NOT is_refund)")),
        refunds=sum_preceding(expr("int(is_refund)")),
    )
    with_levels = materialize(
        with_counts.withColumn(
            "level", expr("purchases - refunds + int(NOT is_refund)")
        )
    )
    paired = apply_sliced_windows(
        with_levels,
        [*match_keys, "level"],
        order_by,
        purchase=lag_value(struct(c.TRANSACTION_ID, c.TRANSACTION_TIME)),
    )
    status = when(isnotnull("purchase"), "matched").when(
        col("purchases") > 0, "over_refunded"
    )
    return paired.where("is_refund").select(
        c.TRANSACTION_ID,
        c.CARD,
        c.TRANSACTION_TIME,
        negative("size").alias(c.AMOUNT),
        col("purchase")[c.TRANSACTION_ID].alias("purchase_id"),
        col("purchase")[c.TRANSACTION_TIME].alias("purchased_at"),
        status.otherwise("no_purchase").alias("status"),
    )
