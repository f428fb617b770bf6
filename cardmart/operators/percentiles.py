"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

from cardmart.operators.slices import (
    apply_sliced_windows,
    sum_preceding,
    sum_over_partition,
)
from cardmart.sources.scratch import materialize


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return, per key, the non-null count n as `value_count` and one column per entry of `percentiles`.

    Uses the nearest-rank method: percentile P is the value at position ceil(P * n / 100) in ascending order,
    so it is always one of the group's values. Spark's `percentile_disc` would hold all distinct values of a
    group in memory.
    """
    histogram = materialize(
        rows.where(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
    )
    ranked = apply_sliced_windows(
        histogram,
        keys,
        [value_col],
        _lower=sum_preceding("_count"),
        _all=sum_over_partition("_count"),
    )
    return ranked.groupBy(*keys).agg(
        F.max("_all").alias("value_count"),
        *[
            expr(
                f"min(IF((_lower + _count) * 100 >= _all * {percentile}, {value_col}, NULL))"
            ).alias(name)
            for name, percentile in percentiles.items()
        ],
    )
