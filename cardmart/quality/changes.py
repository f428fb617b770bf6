"""Compare deliveries with stored data to report changes, duplicates, restatements and distribution drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lag, lit, struct, when

from cardmart import columns as c
from cardmart.analytics.facts import is_fact_candidate
from cardmart.functions.calendar import trunc_to_month
from cardmart.functions.measures import MONEY_TOTAL_TYPE, zero_if_null, total
from cardmart.operators.joins import lookup
from cardmart.periods import Period
from cardmart.plans.validation import TRANSACTION_KEYS

LOGGED_ATTRIBUTES = {
    "name": c.MEMBER_NAME,
    "join_date": c.JOIN_DATE,
    "band": c.INCOME_BAND,
}
# Bucket expressions for drift detection. Amounts are bucketed by sign and number of integer digits.
DRIFT_FEATURES = {
    "amount": f"translate(string(bigint({c.AMOUNT})), '012345678', '999999999')",
    "mode": f"CASE WHEN {c.PAYMENT_MODE} IN {c.PAYMENT_MODES} THEN {c.PAYMENT_MODE} END",
    "hour": f"hour({c.TRANSACTION_TIME})",
    "weekday": f"weekday({c.TRANSACTION_TIME}) + 1",
}


def build_member_change_log(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the inserts and updates produced by accepted member rows, with their old and new values.

    The member table keeps no history, so this log is the only record of the values a delivery overwrote.
    """
    attributes = struct(*LOGGED_ATTRIBUTES.values()).alias("new")
    versions = accepted.select(c.BATCH_DATE, c.MEMBER_ID, attributes).unionByName(
        stored.select(c.MEMBER_ID, attributes), True
    )
    # A member has one stored row, which sorts first, and at most one row per delivery.
    transitions = versions.withColumn(
        "old", lag("new").over(Window.partitionBy(c.MEMBER_ID).orderBy(c.BATCH_DATE))
    )
    return transitions.where(
        f"{c.BATCH_DATE} IS NOT NULL AND NOT old <=> new"
    ).selectExpr(
        c.BATCH_DATE,
        c.MEMBER_ID,
        "IF(old IS NULL, 'insert', 'update') AS change_type",
        *[
            f"{prefix}.{column} AS {prefix}_{name}"
            for name, column in LOGGED_ATTRIBUTES.items()
            for prefix in ("old", "new")
        ],
    )


def repeated_transactions(
    stored: DataFrame, incoming: DataFrame, delivery_dates: Sequence[date]
) -> DataFrame:
    """Find transactions duplicated on all nine value columns across the stored and cleaned incoming rows.

    Transactions have no natural key, so a duplicate may be a redelivery or a second purchase. No rows are removed.
    Incoming rows with no member, branch or timestamp are ignored. `delivery_dates` lists the dates in `incoming`.
    """
    combined = stored.select(
        *c.TRANSACTION_VALUE_COLUMNS, c.TRANSACTION_ID
    ).unionByName(
        incoming.select(*c.TRANSACTION_VALUE_COLUMNS, c.BATCH_DATE),
        allowMissingColumns=True,
    )
    counts = combined.groupBy(*c.TRANSACTION_VALUE_COLUMNS).agg(
        F.count(c.TRANSACTION_ID).alias("stored_count"),
        F.count(c.BATCH_DATE).alias("feed_count"),
        _count_distinct_deliveries(delivery_dates).alias("delivery_count"),
        F.min(c.TRANSACTION_ID).alias("first_id"),
    )
    # Check after aggregating, since filtering the incoming rows would make Spark parse their keys twice.
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in TRANSACTION_KEYS)
    return counts.where(f"stored_count + IF({keys_not_null}, feed_count, 0) > 1")


def find_restated_months(
    stored: DataFrame,
    appended: DataFrame,
    members: DataFrame,
    branches: DataFrame,
    period: Period,
) -> DataFrame:
    """Return the cooperatives and months that a load adds facts to, with their totals before and after.

    `members` and `branches` hold the keys after the load, with `was_stored` flagging pre-existing ones. Besides
    the `appended` transactions, `stored` ones can also become facts once a late-arriving parent is loaded.
    """
    required_columns = [
        c.MEMBER_ID,
        *c.BRANCH_KEY,
        c.TRANSACTION_TIME,
        c.PAYMENT_MODE,
        c.AMOUNT,
    ]
    combined = stored.select(*required_columns, lit(True).alias("old_row")).union(
        appended.select(*required_columns, lit(False))
    )
    facts = combined.where(is_fact_candidate(period))
    facts = lookup(
        facts,
        branches.withColumnRenamed("was_stored", "old_branch"),
        c.BRANCH_KEY,
        probe=combined,
    )
    facts = lookup(
        facts,
        members.withColumnRenamed("was_stored", "old_member"),
        [c.MEMBER_ID],
        probe=combined,
    )

    was_fact = expr("old_row AND old_branch AND old_member")
    monthly_totals = facts.groupBy(
        c.COOPERATIVE, trunc_to_month(c.TRANSACTION_TIME).alias(c.MONTH)
    ).agg(
        count_if(was_fact).alias("count_before"),
        F.count("*").alias("count_after"),
        zero_if_null(total(when(was_fact, col(c.AMOUNT)))).alias("volume_before"),
        zero_if_null(total()).alias("volume_after"),
    )
    volume_change = expr("volume_after - volume_before").cast(MONEY_TOTAL_TYPE)
    return monthly_totals.where("count_after > count_before").withColumn(
        "volume_change", volume_change
    )


def compute_distribution_drift(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Measure the drift of each delivery's cleaned transactions from the stored ones for each of `DRIFT_FEATURES`.

    `drift` is the total variation distance (0 to 1): the share of the delivery's rows that would have to change
    bucket for the distributions to match. It detects issues that constraints miss, such as a changed decimal
    separator or a clock offset. `grown_bucket` is the bucket with the largest increase in share.
    """
    features = [
        expr(f"coalesce(string({bucket_expr}), 'null')").alias(name)
        for name, bucket_expr in DRIFT_FEATURES.items()
    ]
    combined = incoming.select(c.BATCH_DATE, *features).unionByName(
        stored.select(features), allowMissingColumns=True
    )
    counts = (
        combined.unpivot(c.BATCH_DATE, list(DRIFT_FEATURES), "trait", "bucket")
        .groupBy(c.BATCH_DATE, "trait", "bucket")
        .count()
    )

    # Window partitions are small: a few dozen buckets per delivery and feature.
    share = col("count") / F.sum("count").over(
        Window.partitionBy(c.BATCH_DATE, "trait")
    )
    baseline_share = zero_if_null(
        expr(f"max(IF({c.BATCH_DATE} IS NULL, share, NULL))").over(
            Window.partitionBy("trait", "bucket")
        )
    )
    return (
        counts.withColumn("share", share)
        .withColumn("excess", col("share") - baseline_share)
        .where(isnotnull(c.BATCH_DATE))
        .groupBy(c.BATCH_DATE, "trait")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(greatest(excess, 0))").alias("drift"),
            expr("min_by(bucket, struct(-excess, bucket))").alias("grown_bucket"),
        )
    )


def _count_distinct_deliveries(delivery_dates: Sequence[date]) -> Column:
    """Count distinct deliveries with bitmasks. `count_distinct` would shuffle the nearly unique rows a second time."""
    count = lit(0).cast("bigint")
    for offset in range(0, len(delivery_dates), 64):
        chunk = delivery_dates[offset : offset + 64]
        when_clauses = [
            f"WHEN DATE '{day}' THEN shiftleft(1L, {bit})"
            for bit, day in enumerate(chunk)
        ]
        count += expr(
            f"bit_count(bit_or(CASE {c.BATCH_DATE} {' '.join(when_clauses)} ELSE 0 END))"
        )
    return count
