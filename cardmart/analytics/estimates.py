"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cardmart import columns as c
from cardmart.functions.calendar import trunc_to_month

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A percentile's rank error is at most 1/5,000 of the group size.
PERCENTILE_ACCURACY = 5_000
# With this many counters, the error in a card's count is below 1/4,500 of the total row count.
MAX_TRACKED_CARDS = 12_000
# Per-task sketches are first merged into this many groups, so no single task has to read all of them.
MERGE_GROUPS = 256


def estimate_active_members(transactions: DataFrame, months: int = 3) -> DataFrame:
    """Estimate distinct members per branch for each active month and the `months`-month window ending with it."""
    # Hash the IDs because HLL sketches ignore the empty string, which is a valid ID.
    sketch = hll_sketch_agg(xxhash64(c.MEMBER_ID), DISTINCT_SKETCH_BITS)
    monthly_sketches = transactions.groupBy(
        *c.BRANCH_KEY, trunc_to_month(c.TRANSACTION_TIME).alias("month")
    ).agg(sketch.alias("members"))
    return (
        monthly_sketches.withColumn("later", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(*c.BRANCH_KEY, add_months("month", "later").alias(c.MONTH))
        .agg(
            F.max(when(col("later") == 0, hll_sketch_estimate("members"))).alias(
                "members_1m"
            ),
            hll_sketch_estimate(hll_union_agg("members")).alias(f"members_{months}m"),
        )
        .dropna(subset=["members_1m"])
    )


def estimate_ticket_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per cooperative and month."""
    percents = (50, 90, 99)
    # The sketch stores doubles, which represent whole cents exactly.
    cents = (col(c.AMOUNT) * 100).cast("bigint")
    quantiles = percentile_approx(
        cents, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    monthly_quantiles = (
        transactions.where(isnotnull(c.AMOUNT))
        .groupBy(c.COOPERATIVE, trunc_to_month(c.TRANSACTION_TIME).alias(c.MONTH))
        .agg(count("*").alias("amount_count"), quantiles.alias("cents"))
    )
    amount_exprs = [
        f"CAST(cents[{index}] * 0.01 AS decimal(15,2)) AS p{percent}"
        for index, percent in enumerate(percents)
    ]
    return monthly_quantiles.selectExpr(
        c.COOPERATIVE, c.MONTH, "amount_count", *amount_exprs
    )


def find_heavy_hitter_cards(transactions: DataFrame) -> DataFrame:
    """Return every card with more than 1/1,000 of all transactions, and none with less than 1/2,000."""
    partial_sketches = transactions.groupBy(
        (spark_partition_id() % MERGE_GROUPS).alias("group")
    ).agg(
        expr(f"approx_top_k_accumulate({c.CARD}, {MAX_TRACKED_CARDS})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_CARDS})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    card_counts = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_CARDS}))", "total_rows"
    )
    # The threshold is midway between the two shares, so the margin on each side exceeds the sketch's error bound.
    return card_counts.toDF(c.CARD, "estimated_count", "total_rows").where(
        "estimated_count * 4000 >= total_rows * 3"
    )
