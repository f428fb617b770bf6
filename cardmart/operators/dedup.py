"""Deduplication and top-N selection per key. Both reduce each group map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest `order` values per key. Nulls sort lowest; null keys compare equal."""
    return _deduplicate_by_key(df, keys, min_by, order)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest `order` values per key. Nulls sort lowest; null keys compare equal."""
    return _deduplicate_by_key(df, keys, max_by, order)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, numbered in `rank_no`.

    Spark applies the limit in every task before the shuffle, as long as `n` is within
    `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= n)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func, order: Sequence[Column | str]
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(agg_func(values, struct(*order)).alias("_row"))
    return deduplicated.selectExpr(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
