"""Impute payment mode and income band, two attributes that are often missing from the source feeds."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    log,
    struct,
    transform,
    try_divide,
    var_samp,
    when,
)

from cardmart import columns as c
from cardmart.functions.calendar import is_weekend, timestamp_ntz_literal
from cardmart.functions.measures import has_payment_mode, log_amount, zero_if_null
from cardmart.models.logistic import fit_logistic_regression
from cardmart.operators.joins import lookup
from cardmart.session import run_concurrently
from cardmart.sources.scratch import materialize

# Pseudocount added to each payment mode to limit the influence of short histories.
PRIOR_TRANSACTIONS = 1.0
# Shrink each band's variance toward a prior, weighted as this many members, so small bands aren't overconfident.
PRIOR_MEMBERS, PRIOR_VARIANCE = 5, 0.25


def impute_payment_modes(transactions: DataFrame, learn_before: date) -> DataFrame:
    """Predict the probability that a transaction used credit, from its amount and its card and member history.

    Trains on rows with a valid mode before `learn_before` and returns the remaining rows. `subset` is 'unknown'
    for rows without a valid mode and 'test' for rows with one, which can be used to evaluate the predictions.
    """
    is_valid = has_payment_mode(c.CREDIT) | has_payment_mode(c.DEBIT)
    subset = (
        when(~is_valid, "unknown")
        .when(col(c.TRANSACTION_TIME) < timestamp_ntz_literal(learn_before), "train")
        .otherwise("test")
    )
    mode_flags = {
        mode: (has_payment_mode(mode) & (col("subset") == "train")).cast("int")
        for mode in c.PAYMENT_MODES
    }
    examples = transactions.withColumn("subset", subset).withColumns(
        {**mode_flags, "size": log_amount()}
    )

    def compute_stats(key: str) -> DataFrame:
        stats = struct(
            *[F.sum(mode).alias(mode) for mode in c.PAYMENT_MODES],
            avg("size").alias("size"),
        )
        return materialize(examples.groupBy(key).agg(stats.alias(f"{key}_habits")))

    def credit_log_odds(key: str) -> Column:
        # Exclude the row's own label to prevent target leakage.
        credit, debit = (
            col(f"{key}_habits.{mode}") - col(mode) + PRIOR_TRANSACTIONS
            for mode in c.PAYMENT_MODES
        )
        return log(credit / debit)

    card_stats, member_stats = run_concurrently(
        examples.sparkSession,
        partial(compute_stats, c.CARD),
        partial(compute_stats, c.MEMBER_ID),
    )

    def filter_and_join_stats(condition: str) -> DataFrame:
        filtered = examples.where(condition)
        return lookup(
            lookup(filtered, member_stats, [c.MEMBER_ID]),
            card_stats,
            [c.CARD],
            probe=filtered,
        )

    features = {
        "card_odds": credit_log_odds(c.CARD),
        "member_odds": credit_log_odds(c.MEMBER_ID),
        "amount": zero_if_null("size"),
        "amount_for_card": zero_if_null(col("size") - col(f"{c.CARD}_habits.size")),
        "no_amount": isnull("size").cast("int"),
        "weekend": is_weekend(c.TRANSACTION_TIME).cast("int"),
    }
    probability = fit_logistic_regression(
        filter_and_join_stats("subset = 'train'"), features, has_payment_mode(c.CREDIT)
    )
    return (
        filter_and_join_stats("subset != 'train'")
        .select(
            c.TRANSACTION_ID,
            "subset",
            c.PAYMENT_MODE,
            probability.alias("credit_probability"),
        )
        .withColumn(
            "predicted_mode",
            when(col("credit_probability") >= 0.5, c.CREDIT).otherwise(c.DEBIT),
        )
    )


def impute_income_bands(
    transactions: DataFrame, members: DataFrame, test_joined_from: date
) -> DataFrame:
    """Predict the most probable income band for each member with transactions, from their mean log amount.

    Uses a Gaussian classifier that gives a member's mean less weight when it is based on fewer purchases.
    Members with no amounts get the most common band. Members with a known band who joined on or after
    `test_joined_from` are held out as `subset` 'test'.
    """
    spending = transactions.groupBy(c.MEMBER_ID).agg(
        count(log_amount()).alias("purchases"),
        avg(log_amount()).alias("level"),
        var_samp(log_amount()).alias("noise"),
    )
    subset = (
        when(isnull(c.INCOME_BAND), "unknown")
        .when(col(c.JOIN_DATE) >= test_joined_from, "test")
        .otherwise("train")
    )
    examples = materialize(
        members.select(c.MEMBER_ID, subset.alias("subset"), c.INCOME_BAND).join(
            spending, c.MEMBER_ID
        )
    )

    # Between-member variance within a band is the variance of the member means minus their sampling variance.
    between_var = expr(
        "greatest(var_pop(level) - coalesce(avg(noise) * avg(try_divide(1, purchases)), 0), 0)"
    )
    smoothed_var = (between_var * count("level") + PRIOR_MEMBERS * PRIOR_VARIANCE) / (
        count("level") + PRIOR_MEMBERS
    )
    band_stats = (
        examples.where("subset = 'train'")
        .groupBy(c.INCOME_BAND)
        .agg(
            count("*").alias("members"),
            avg("level").alias("mean"),
            smoothed_var.alias("spread"),
            coalesce(avg("noise"), lit(PRIOR_VARIANCE)).alias("noise"),
        )
    )
    # Safe to collect into one array: there is one entry per band code, and the codes are 16-bit.
    model = band_stats.agg(collect_list(struct(*band_stats.columns))).scalar()

    def score_band(band: Column) -> Column:
        variance = band["spread"] + try_divide(band["noise"], col("purchases"))
        neg_log_likelihood = (
            log(variance) + (col("level") - band["mean"]) ** 2 / variance
        ) / 2
        loss = when(isnull("level"), 0.0).otherwise(
            coalesce(neg_log_likelihood, lit(float("inf")))
        )
        return struct(
            (loss - log(band["members"])).alias("cost"),
            band[c.INCOME_BAND].alias(c.INCOME_BAND),
        )

    best_band = array_min(transform("model", score_band))[c.INCOME_BAND]
    return examples.withColumn("model", model).select(
        c.MEMBER_ID, "subset", c.INCOME_BAND, best_band.alias("predicted_band")
    )
