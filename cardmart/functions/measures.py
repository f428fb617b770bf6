"""Transaction aggregates. Amounts stay decimal throughout, so totals are exact regardless of summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log, try_divide, when

from cardmart.columns import AMOUNT, PAYMENT_MODE, TRANSACTION_COUNT, VOLUME

MONEY_TOTAL_TYPE = "decimal(25,2)"


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(amount: Column | str = AMOUNT) -> Column:
    """Sum the non-null amounts, or return null if there are none. Re-aggregating totals preserves the type."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def has_payment_mode(mode: str) -> Column:
    """Check whether a transaction's payment mode equals `mode`. The result is never null."""
    return col(PAYMENT_MODE).eqNullSafe(mode)


def amount_for_mode(mode: str) -> Column:
    """Return the transaction amount if its payment mode equals `mode`, otherwise null."""
    return when(has_payment_mode(mode), col(AMOUNT))


def count_and_volume() -> list[Column]:
    """Return aggregates for the transaction count (including null amounts) and the total amount."""
    return [count("*").alias(TRANSACTION_COUNT), total().alias(VOLUME)]


def sum_count_and_volume() -> list[Column]:
    """Return aggregates that roll up `count_and_volume` results to a coarser grain."""
    return [
        F.sum(TRANSACTION_COUNT).alias(TRANSACTION_COUNT),
        total(VOLUME).alias(VOLUME),
    ]


def mean_amount(volume: Column, amount_count: Column) -> Column:
    """Return the mean amount rounded to the cent, with ties rounded away from zero.

    `avg` would first round to six decimal places, and that double rounding can round up a value just below half a cent.
    """
    return try_divide(volume, amount_count).cast("decimal(15,2)")


def log_amount() -> Column:
    """Return the natural log of a purchase amount, or null for refunds, zeros and missing amounts."""
    return log(when(col(AMOUNT) > 0, col(AMOUNT)))
