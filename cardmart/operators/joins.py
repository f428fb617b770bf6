"""Skew-tolerant many-to-one joins against lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    when,
)

from cardmart.operators.skew import hot_key_tests

DIGEST_COLUMN = "_digest"


class Lookup(NamedTuple):
    table: DataFrame
    keys: Sequence[str]
    how: str = "inner"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run `rows.join(table, keys, how)` with skew handling. Supports inner, left, semi and anti joins.

    Spark broadcasts a table under the session's broadcast threshold. Otherwise both sides are shuffled and
    hot keys are salted: their rows are spread over many tasks, and the matching lookup row is replicated to each.
    The result is the same either way.

    If given, `probe` is used for hot key detection. It should have the same keys as `rows` and be cheaper to scan.
    """
    return apply_lookups(rows, [Lookup(table, keys, how)], probe)


def apply_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], probe: DataFrame | None = None
) -> DataFrame:
    """Apply the lookups in order, detecting the hot keys for all of them in a single pass."""
    tables = [
        table.select(*keys) if how in ("left_semi", "left_anti") else table
        for table, keys, how in lookups
    ]
    shuffle_keys = [
        tuple(spec.keys)
        for spec, table in zip(lookups, tables)
        if not fits_broadcast(table)
    ]
    hot_key_conditions = dict(
        zip(shuffle_keys, hot_key_tests(rows if probe is None else probe, shuffle_keys))
    )
    for spec, table in zip(lookups, tables):
        rows = salted_join(
            rows, table, spec.keys, spec.how, hot_key_conditions.get(tuple(spec.keys))
        )
    return rows


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Join like `lookup`, salting the keys that match a precomputed `is_hot` condition."""
    if is_hot is None:
        return rows.join(table, list(keys), how)
    spark = rows.sparkSession
    parallelism = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_salts = when(is_hot, parallelism).otherwise(1)
    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def key_digest(key: str) -> Column:
    """Return the first 128 bits of a string key's SHA-256, for use as a compact shuffle key. Nulls are preserved.

    The collision probability among 10^10 keys is below 10^-18.
    """
    return unhex(substring(sha2(key, 256), 1, 32)).alias(DIGEST_COLUMN)


def rekey_by_digest(rows: DataFrame, spec: Lookup) -> tuple[DataFrame, Lookup]:
    """Rewrite a lookup on a single long string key to join on its digest, if the join requires a shuffle.

    `rows` keeps the original key, but Spark prunes it from the shuffle unless it is used downstream.
    """
    if fits_broadcast(spec.table):
        return rows, spec
    [key] = spec.keys
    table = spec.table.withColumn(DIGEST_COLUMN, key_digest(key)).drop(key)
    return rows.withColumn(DIGEST_COLUMN, key_digest(key)), Lookup(
        table, [DIGEST_COLUMN], spec.how
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether Spark's size estimate, as shown by `explain("cost")`, is within the broadcast threshold."""
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        size_bytes
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
