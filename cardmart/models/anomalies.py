"""Score transactions by how far they deviate from the member's baseline behavior.

Each member has a baseline for four features: amount, time of day, city and time between transactions. Each
feature yields a surprisal in nats, where 0 is typical and every additional 2.3 is about ten times less likely,
so the four sum to a single score. Baselines are leave-one-out: a transaction is compared only with the member's
other transactions. Short histories are smoothed toward the baseline of the member's income band.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    nullif,
    sqrt,
    struct,
)

from cardmart import columns as c
from cardmart.functions.calendar import epoch_seconds
from cardmart.functions.measures import log_amount, zero_if_null
from cardmart.operators.joins import lookup
from cardmart.operators.slices import apply_sliced_windows, lag_value
from cardmart.session import run_concurrently
from cardmart.sources.scratch import materialize

# Weight of the income band prior, as an equivalent number of the member's own transactions.
PEER_WEIGHT = 5
# Variance floor, so a few cents or seconds don't look anomalous for members with near-identical purchases.
MIN_VARIANCE = 0.05
DAY_PARTS = 8
# Pseudocount added to a member's visit count for each city.
CITY_PRIOR = 0.5

SCORE_COLUMNS = ("amount_score", "hour_score", "city_score", "pace_score")


def score_transactions(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Return four component scores per transaction, their sum (`anomaly_score`) and the top one (`main_reason`)."""
    rows = materialize(_extract_features(transactions))
    baselines, city_scores = run_concurrently(
        rows.sparkSession,
        partial(_compute_baseline_stats, rows, members),
        partial(_compute_city_scores, rows),
    )
    enriched = lookup(
        lookup(rows, city_scores, [c.MEMBER_ID, c.CITY], "left"),
        baselines,
        [c.MEMBER_ID],
        probe=rows,
    )

    n_other = col("own.rows") - 1
    peer_share = col("peers.day_parts")[col("day_part")] / col("peers.rows")
    hour_share = (
        col("own.day_parts")[col("day_part")] - 1 + PEER_WEIGHT * peer_share
    ) / (n_other + PEER_WEIGHT)
    score_exprs = {
        "amount_score": _leave_one_out_z_score("size") ** 2 / 2,
        "hour_score": greatest(-log(hour_share * DAY_PARTS), lit(0.0)),
        "city_score": greatest("city_surprise", lit(0.0)),
        # Only shorter-than-usual gaps between transactions count as anomalous.
        "pace_score": least(_leave_one_out_z_score("pause"), lit(0.0)) ** 2 / 2,
    }
    scores = [zero_if_null(expr).alias(name) for name, expr in score_exprs.items()]
    reasons = [
        F.expr(f"struct({name} AS score, '{name.removesuffix('_score')}' AS name)")
        for name in SCORE_COLUMNS
    ]
    return enriched.select(
        c.TRANSACTION_ID, c.MEMBER_ID, c.TRANSACTION_TIME, c.AMOUNT, *scores
    ).withColumns(
        {
            "anomaly_score": F.expr(" + ".join(SCORE_COLUMNS)),
            "main_reason": greatest(*reasons)["name"],
        }
    )


def _extract_features(transactions: DataFrame) -> DataFrame:
    """Derive log amount, time-of-day bucket, city (null if empty) and log time since the previous transaction."""
    selected = transactions.select(
        c.TRANSACTION_ID, c.MEMBER_ID, c.TRANSACTION_TIME, c.AMOUNT, c.CITY
    )
    lagged = apply_sliced_windows(
        selected,
        [c.MEMBER_ID],
        [c.TRANSACTION_TIME, c.TRANSACTION_ID],
        before=lag_value(c.TRANSACTION_TIME),
    )
    return lagged.withColumns(
        {
            "size": log_amount(),
            "pause": log1p(epoch_seconds(c.TRANSACTION_TIME) - epoch_seconds("before")),
            "day_part": F.expr(
                f"CAST(hour({c.TRANSACTION_TIME}) DIV {24 // DAY_PARTS} AS int)"
            ),
            c.CITY: nullif(c.CITY, lit("")),
        }
    ).drop("before")


def _compute_baseline_stats(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the same aggregates for each member (`own`) and for the member's income band (`peers`)."""
    stat_exprs = {"rows": "1"}
    for name in ("size", "pause"):
        stat_exprs[f"{name}_count"] = f"int({name} IS NOT NULL)"
        stat_exprs[f"{name}_sum"] = name
        stat_exprs[f"{name}_squares"] = f"{name} * {name}"
    day_part_exprs = {
        f"part_{part}": f"int(day_part = {part})" for part in range(DAY_PARTS)
    }
    stats_struct = f"struct({', '.join(stat_exprs)}, array({', '.join(day_part_exprs)}) AS day_parts)"

    sums = rows.groupBy(c.MEMBER_ID).agg(
        *[
            F.expr(f"sum({expr}) AS {name}")
            for name, expr in (stat_exprs | day_part_exprs).items()
        ]
    )
    sums_with_band = sums.join(
        members.select(c.MEMBER_ID, c.INCOME_BAND), c.MEMBER_ID, "left"
    )
    # Wrap the income band in a struct to make the join key null-safe.
    member_stats = materialize(
        sums_with_band.withColumn("peer_group", struct(c.INCOME_BAND))
    )
    peer_stats = member_stats.groupBy("peer_group").agg(
        *[F.sum(name).alias(name) for name in stat_exprs | day_part_exprs]
    )
    peer_stats = materialize(
        peer_stats.selectExpr("peer_group", f"{stats_struct} AS peers")
    )
    return materialize(
        lookup(
            member_stats.selectExpr(
                c.MEMBER_ID, "peer_group", f"{stats_struct} AS own"
            ),
            peer_stats,
            ["peer_group"],
        )
    )


def _compute_city_scores(rows: DataFrame) -> DataFrame:
    """Compute each city's leave-one-out surprisal relative to the member's average, one row per member and city.

    Centering on the average keeps scores low for members whose transactions are spread over many cities.
    """
    visits = rows.dropna(subset=[c.CITY]).groupBy(c.MEMBER_ID, c.CITY).count()
    count = col("count")
    member_window = Window.partitionBy(c.MEMBER_ID)
    log_count = log(count - 1 + CITY_PRIOR)
    mean_log_count = F.sum(count * log_count).over(member_window) / F.sum(count).over(
        member_window
    )
    return materialize(
        visits.select(
            c.MEMBER_ID, c.CITY, (mean_log_count - log_count).alias("city_surprise")
        )
    )


def _leave_one_out_z_score(feature: str) -> Column:
    """Return the z-score of `feature` against the member's other rows, smoothed with peer group statistics."""

    def smoothed_moment(stat: str, row_term: str) -> Column:
        prior = (
            f"{PEER_WEIGHT} * try_divide(peers.{feature}_{stat}, peers.{feature}_count)"
        )
        return F.expr(
            f"(own.{feature}_{stat} - {row_term} + {prior}) / (own.{feature}_count - 1 + {PEER_WEIGHT})"
        )

    mean = smoothed_moment("sum", feature)
    variance = greatest(
        smoothed_moment("squares", f"{feature} * {feature}") - mean * mean,
        lit(MIN_VARIANCE),
    )
    return (col(feature) - mean) / sqrt(variance)
