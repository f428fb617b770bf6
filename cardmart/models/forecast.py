"""Forecast daily transaction counts per cooperative.

The model multiplies three components. Seasonality (weekday and payday effects, plus trend) is fitted on all
cooperatives pooled, since most are too small to estimate it alone. The level is estimated per cooperative. A
per-cooperative weekday adjustment is shrunk toward the shared pattern when data is sparse.

The full history is used. Older days are down-weighted, as are spikes, such as a day whose file was loaded
several times.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofmonth,
    exp,
    expr,
    least,
    lit,
    tanh,
    to_date,
)

from cardmart import columns as c
from cardmart.functions.calendar import timestamp_ntz_literal
from cardmart.sources.scratch import materialize

# Start days of the day-of-month buckets, each with its own factor; wages are paid from the 5th on.
MONTH_PARTS = (1, 5, 11, 21)
# Number of transactions at which a cooperative's own weekday factor gets 50% weight.
WEEKDAY_PRIOR = 500
# Days above this multiple of the 90th-percentile daily count are down-weighted quadratically.
SPIKE_FACTOR = 2
# The trend saturates over about this many days, so that an outlier with a very early date can't cause overflow.
GROWTH_DAYS = 365


def forecast_daily_counts(
    transactions: DataFrame,
    start: date,
    days: int = 28,
    seasonality_half_life: float = 91,
    level_half_life: float = 21,
) -> DataFrame:
    """Forecast `days` days from `start`, training only on transactions before `start`.

    Each half-life is the age in days at which an observation's weight halves. For evaluation, `actual_count` is
    the day's count in `transactions`, and `baseline_count` is the year-to-date daily mean as of the last
    training day.
    """
    day_offset = datediff(to_date(c.TRANSACTION_TIME), lit(start)).alias("day")
    in_range = transactions.where(
        col(c.TRANSACTION_TIME) < timestamp_ntz_literal(start + timedelta(days))
    )
    p90_count = expr("percentile(IF(day < 0, actual, NULL), 0.9)").over(
        Window.partitionBy(c.COOPERATIVE)
    )
    daily = in_range.groupBy(c.COOPERATIVE, day_offset).agg(
        F.count("*").alias("actual")
    )
    daily = materialize(
        daily.withColumn(
            "trust", least(lit(1), SPIKE_FACTOR * p90_count / col("actual")) ** 2
        )
    )

    ytd_days = (start - timedelta(1)).timetuple().tm_yday
    baseline = expr(f"sum(IF(day >= -{ytd_days}, actual, 0)) / {ytd_days}").alias(
        "baseline_count"
    )
    date_spine = (
        daily.where("day < 0")
        .groupBy(c.COOPERATIVE)
        .agg(baseline, F.min("day").alias("first_day"))
        .selectExpr("*", f"explode(sequence(first_day, {days - 1})) AS day")
        .withColumn("forecast_date", date_add(lit(start), "day"))
        .withColumn(
            "rhythm", _fit_shared_seasonality(daily, start, seasonality_half_life)
        )
        .join(daily, [c.COOPERATIVE, "day"], "left")
        .fillna({"actual": 0, "trust": 1})
    )

    def decayed_sum(column: str, half_life: float, *partition_exprs: str) -> Column:
        window = Window.partitionBy(c.COOPERATIVE, *map(expr, partition_exprs))
        return expr(
            f"sum(IF(day < 0, {column} * trust * pow(2, day / {half_life}), 0))"
        ).over(window)

    weekday = "pmod(day, 7)"
    weekday_half_life = seasonality_half_life
    level = decayed_sum("actual", level_half_life) / decayed_sum(
        "rhythm", level_half_life
    )
    expected = (
        decayed_sum("actual", weekday_half_life)
        * decayed_sum("rhythm", weekday_half_life, weekday)
        / decayed_sum("rhythm", weekday_half_life)
    )
    weekday_factor = (
        decayed_sum("actual", weekday_half_life, weekday) + WEEKDAY_PRIOR
    ) / (expected + WEEKDAY_PRIOR)
    return (
        date_spine.withColumn("forecast_count", col("rhythm") * level * weekday_factor)
        .where("day >= 0")
        .selectExpr(
            c.COOPERATIVE,
            "forecast_date",
            "actual AS actual_count",
            "baseline_count",
            "forecast_count",
        )
    )


def _fit_shared_seasonality(daily: DataFrame, start: date, half_life: float) -> Column:
    """Fit a Poisson regression on historical daily totals and return the multiplier for `day` and `forecast_date`."""
    per_day = (
        daily.where("day < 0")
        .groupBy("day")
        .agg(F.sum("actual"), expr("sum(actual * trust) / sum(actual)"))
    )
    totals = {
        day: (count, spike_weight) for day, count, spike_weight in per_day.collect()
    }
    offsets = np.arange(min(totals, default=-1), 0)
    dates = [start + timedelta(int(offset)) for offset in offsets]
    weekdays = np.eye(7)[[day.weekday() for day in dates]]
    month_parts = np.eye(len(MONTH_PARTS))[
        np.digitize([day.day for day in dates], MONTH_PARTS) - 1
    ]
    design = np.column_stack([weekdays, month_parts, np.tanh(offsets / GROWTH_DAYS)])

    counts, spike_weights = np.array(
        [totals.get(offset, (0, 1)) for offset in offsets], float
    ).T
    sample_weights = spike_weights * 2 ** (offsets / half_life)
    ridge = np.eye(design.shape[1]) * 10
    mean = max(np.average(counts, weights=sample_weights), 1e-3)
    fitted = (counts + mean) / 2
    for _ in range(25):
        weighted = design.T * (sample_weights * fitted)
        coefs = np.linalg.solve(
            weighted @ design + ridge,
            weighted @ (np.log(fitted / mean) + counts / fitted - 1),
        )
        fitted = mean * np.exp(design @ coefs)

    weekday_coefs, month_part_coefs, [trend_coef] = np.split(coefs, [7, -1])
    day_coefs = month_part_coefs[np.digitize(range(1, 32), MONTH_PARTS) - 1]
    calendar_effect = (
        lit(weekday_coefs)[F.weekday("forecast_date")]
        + lit(day_coefs)[dayofmonth("forecast_date") - 1]
    )
    return exp(calendar_effect + float(trend_coef) * tanh(col("day") / GROWTH_DAYS))
