"""Data skew detection: finds hot keys that have too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

# Minimum row count for a key to be considered hot.
HOT_KEY_ROWS = 50_000
# Only the N most frequent keys are split, where N is the larger of this and the shuffle partition count.
# Any remaining key then has fewer rows than an average task.
MIN_SPLIT_KEYS = 1_000
PROBE_FRACTION = 0.01


def build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a condition on `keys` that matches the hot keys of `rows`, or return None if there are none.

    Counts are estimated from a sample. That is sufficient because the condition only affects partitioning,
    never results.
    """
    return hot_key_tests(rows, [keys])[0]


def hot_key_tests(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[Column | None]:
    """Build a hot key condition per key set in a single pass over `rows`. See `build_hot_key_condition`."""
    if not key_sets:
        return []
    hash_exprs = [f"xxhash64({', '.join(keys)})" for keys in key_sets]
    sample = rows.selectExpr(f"array({', '.join(hash_exprs)}) AS hashes").sample(
        PROBE_FRACTION, seed=0
    )
    counts = (
        sample.selectExpr("posexplode(hashes) AS (key_set, hash)")
        .groupBy("key_set", "hash")
        .count()
    )
    max_keys = max(
        MIN_SPLIT_KEYS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ) * len(key_sets)
    hot_keys = (
        counts.where(f"count >= {HOT_KEY_ROWS * PROBE_FRACTION}")
        .orderBy(desc("count"))
        .take(max_keys)
    )
    in_lists = [
        ", ".join(f"{row.hash}L" for row in hot_keys if row.key_set == i)
        for i in range(len(hash_exprs))
    ]
    return [
        expr(f"{key_hash} IN ({values})") if values else None
        for key_hash, values in zip(hash_exprs, in_lists)
    ]
