"""Sequential ID generation without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from cardmart.sources.scratch import TABLE_COMPRESSION, materialize

MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def with_sequential_ids(
    rows: DataFrame, id_col: str, after: int = 0, order: Sequence[str] = ()
) -> DataFrame:
    """Add `id_col` with consecutive IDs starting at `after + 1`, assigned in `order` if given.

    The rows are materialized, so the IDs are stable across repeated reads of the result.
    """
    ordered = rows.orderBy(*order) if order else rows
    indexed = ordered.withColumns(
        {"_task": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    materialized = materialize(indexed, TABLE_COMPRESSION)
    # Positions are consecutive within each written partition, so only one offset per partition is collected.
    stats = (
        materialized.groupBy("_task")
        .agg(F.min("_position").alias("first"), count("*").alias("size"))
        .toArrow()
    )
    stats = stats.sort_by("_task")
    sizes = stats["size"].to_numpy()
    starts = stats["first"].to_numpy()
    arrow_offsets = stats.select(["_task"]).append_column(
        "_shift", pa.array(after + 1 + sizes.cumsum() - sizes - starts)
    )
    offsets = materialized.sparkSession.createDataFrame(arrow_offsets)
    if arrow_offsets.nbytes <= MAX_BROADCAST_BYTES:
        offsets = broadcast(offsets)
    row_id = expr("_position + _shift")
    return (
        materialized.join(offsets, "_task")
        .withColumn(id_col, row_id)
        .drop("_task", "_position", "_shift")
    )


def highest(rows: DataFrame, column: str) -> int:
    """Return the high-water mark for new keys: the maximum of `column`, or 0 if it has no positive values."""
    return max(rows.agg(F.max(column)).first()[0] or 0, 0)
