"""Predict which active members are about to stop using their cards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    log,
    log1p,
    to_date,
)

from cardmart import columns as c
from cardmart.functions.calendar import month_index
from cardmart.models.logistic import fit_logistic_regression
from cardmart.periods import Period, shift_month
from cardmart.plans.flat import COUNT_COLUMN
from cardmart.sources.scratch import materialize

HORIZON_MONTHS = 3
# Train on cutoffs this many months earlier, for which the labels are already known.
TRAINING_LAGS = (3, 4, 5, 6)


def predict_inactivity(
    transactions: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Predict the probability that members active in the three months before `as_of` are inactive in the next three.

    `became_inactive` is the label observed in `transactions`. The probability depends only on
    transactions before the month of `as_of`.
    """
    cutoff = shift_month(as_of, 0)
    cutoffs = [cutoff, *[shift_month(as_of, -lag) for lag in TRAINING_LAGS]]
    examples = materialize(
        _build_examples(transactions, cutoffs).join(
            members.select(c.MEMBER_ID, c.JOIN_DATE), c.MEMBER_ID
        )
    )

    days_idle = datediff("cutoff", "last_day")
    features = {
        "frequency": log(COUNT_COLUMN),
        "earlier_frequency": log1p("earlier_count"),
        "active_months": col("active_months"),
        "months_idle": days_idle / 30,
        # Expected number of transactions since the last one, at the member's usual rate.
        "missed": log1p(days_idle * col(COUNT_COLUMN) / (HORIZON_MONTHS * 30)),
        "newcomer": coalesce(datediff("cutoff", c.JOIN_DATE) < 365, lit(False)).cast(
            "int"
        ),
    }
    probability = fit_logistic_regression(
        examples.where(col("cutoff") < cutoff), features, col("became_inactive")
    )
    scoring_examples = examples.where(col("cutoff") == cutoff)
    return scoring_examples.select(
        c.MEMBER_ID, COUNT_COLUMN, "became_inactive", probability.alias("probability")
    )


def _build_examples(transactions: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build one example per cutoff and member active in the preceding horizon.

    Features cover the previous two horizons, and the label is whether the member was inactive in the next one.
    """
    period = Period(
        shift_month(min(cutoffs), -2 * HORIZON_MONTHS),
        shift_month(max(cutoffs), HORIZON_MONTHS),
    )
    monthly = (
        transactions.where(period.covers(c.TRANSACTION_TIME))
        .groupBy(c.MEMBER_ID, month_index(c.TRANSACTION_TIME).alias("month"))
        .agg(
            count("*").alias("count"),
            to_date(F.max(c.TRANSACTION_TIME)).alias("last_day"),
        )
    )
    is_recent = f"offset BETWEEN -{HORIZON_MONTHS} AND -1"
    return (
        monthly.withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("offset", col("month") - month_index("cutoff"))
        .where(f"offset BETWEEN -{2 * HORIZON_MONTHS} AND {HORIZON_MONTHS - 1}")
        .groupBy(c.MEMBER_ID, "cutoff")
        .agg(
            expr(f"sum(IF({is_recent}, count, 0))").alias(COUNT_COLUMN),
            expr(f"sum(IF(offset < -{HORIZON_MONTHS}, count, 0))").alias(
                "earlier_count"
            ),
            expr(f"count_if({is_recent})").alias("active_months"),
            expr(f"max(IF({is_recent}, last_day, NULL))").alias("last_day"),
            expr("every(offset < 0)").alias("became_inactive"),
        )
        .where(f"{COUNT_COLUMN} > 0")
    )
