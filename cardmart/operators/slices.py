"""Ordered window functions that stay parallel on skewed keys.

A standard `Window.partitionBy(key)` sorts all rows of a key in one task. Here the rows of hot keys are first
range-partitioned into consecutive slices. The window runs per slice, and each slice is then corrected with
a one-row aggregate of the others, which gives exactly the same result as the standard window. All other keys
use the standard window's single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from cardmart.functions.measures import zero_if_null
from cardmart.operators.joins import lookup
from cardmart.operators.skew import build_hot_key_condition
from cardmart.sources.scratch import materialize


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be computed slice by slice.

    `summarize` reduces each slice to a partial aggregate. `apply` runs over the rows of a slice and again
    over the key's partial aggregates. `combine` merges the two results.
    """

    value: Column | str
    apply: Callable[[Column | str, WindowSpec], Column]
    summarize: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]


Outputs = Mapping[str, WindowFunction]


def sum_preceding(value: Column | str) -> WindowFunction:
    """Sum `value` over the key's preceding rows, defaulting to 0."""
    return WindowFunction(
        value,
        apply=lambda column, window: zero_if_null(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        summarize=lambda column, sort_key: F.sum(column),
        combine=lambda within_slice, across_slices: within_slice
        + zero_if_null(across_slices),
    )


def sum_over_partition(value: Column | str) -> WindowFunction:
    """Sum `value` over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowFunction(
        value,
        apply=lambda column, window: F.sum(column).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarize=lambda column, sort_key: F.sum(column),
        combine=lambda within_slice, across_slices: coalesce(
            across_slices, within_slice
        ),
    )


def lag_value(value: Column | str) -> WindowFunction:
    """Get `value` from the key's previous row. `value` must not be null."""
    return WindowFunction(
        value, lambda column, window: lag(column).over(window), max_by, coalesce
    )


def last_non_null_preceding(value: Column | str) -> WindowFunction:
    """Get the last non-null `value` from the key's preceding rows, like an as-of self-join."""
    preceding_frame = (Window.unboundedPreceding, -1)
    return WindowFunction(
        value,
        apply=lambda column, window: last(column, ignorenulls=True).over(
            window.rowsBetween(*preceding_frame)
        ),
        summarize=lambda column, sort_key: max_by(
            column, when(isnotnull(column), sort_key)
        ),
        combine=coalesce,
    )


def lead_value(value: Column | str) -> WindowFunction:
    """Get `value` from the key's next row. `value` must not be null."""
    return WindowFunction(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


def apply_sliced_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **outputs: WindowFunction,
) -> DataFrame:
    """Add one window column per entry of `outputs`, partitioned by `keys` and sorted ascending by `order`.

    `order` must be unique within a key. `rows` is scanned several times, so materialize it first if it is
    expensive to compute.
    """
    return apply_sliced_window_steps(rows, keys, order, [outputs])


def apply_sliced_window_steps(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], steps: Sequence[Outputs]
) -> DataFrame:
    """Apply windows like `apply_sliced_windows`, in steps that may depend on the outputs of earlier steps.

    If there are no hot keys, all steps share one shuffle.
    """
    is_hot = build_hot_key_condition(rows, keys)
    for step_index, outputs in enumerate(steps):
        if is_hot is None:
            rows = _apply_window_functions(
                rows, Window.partitionBy(*keys).orderBy(*order), outputs
            )
        else:
            rows = _apply_windows_by_slice(
                materialize(rows) if step_index else rows, keys, order, outputs, is_hot
            )
    return rows


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], time_col: str, **values: Column | str
) -> DataFrame:
    """Add a per-key running total of each of `values`, up to and including the row's `time_col`, defaulting to 0.

    Rows with the same time get the same totals. Any number of ties is supported: hot key rows are pre-aggregated
    by time before the window is applied, and the totals are then joined back.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    window_exprs = {
        name: zero_if_null(F.sum(value).over(window)) for name, value in values.items()
    }
    is_hot = build_hot_key_condition(rows, keys)
    if is_hot is None:
        return rows.withColumns(window_exprs)

    hot_df = rows.where(is_hot)
    join_key = struct(*keys, time_col).alias("_place")
    sum_exprs = [
        zero_if_null(F.sum(value)).alias(f"_{name}") for name, value in values.items()
    ]
    sums_by_time = materialize(hot_df.groupBy(*keys, time_col).agg(*sum_exprs))
    preceding_sums = _apply_windows_by_slice(
        sums_by_time,
        keys,
        [time_col],
        {name: sum_preceding(f"_{name}") for name in values},
        lit(True),
    )
    totals = materialize(
        preceding_sums.select(
            join_key, *[(col(name) + col(f"_{name}")).alias(name) for name in values]
        )
    )
    hot_with_totals = lookup(hot_df.select("*", join_key), totals, ["_place"]).drop(
        "_place"
    )
    return rows.where(~is_hot).withColumns(window_exprs).unionByName(hot_with_totals)


def _apply_window_functions(
    rows: DataFrame, window: WindowSpec, outputs: Outputs
) -> DataFrame:
    return rows.withColumns(
        {name: func.apply(func.value, window) for name, func in outputs.items()}
    )


def _apply_windows_by_slice(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    outputs: Outputs,
    is_hot: Column,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them consistent across reads.
    hot_df = materialize(
        rows.where(is_hot)
        .repartitionByRange(*keys, *order)
        .withColumn("_slice", spark_partition_id())
    )
    sliced = hot_df.unionByName(rows.where(~is_hot), allowMissingColumns=True)
    windowed = _apply_window_functions(
        sliced, Window.partitionBy(*keys, "_slice").orderBy(*order), outputs
    )

    sort_key = struct(*order)
    partial_aggs = hot_df.groupBy(*keys, "_slice").agg(
        *[
            func.summarize(func.value, sort_key).alias(name)
            for name, func in outputs.items()
        ]
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    corrections = struct(
        *[
            func.apply(name, cross_slice_window).alias(name)
            for name, func in outputs.items()
        ]
    )
    # Null struct fields compare equal, so a struct key makes the join null-safe.
    join_key = struct(*keys, "_slice")
    # Small enough to broadcast: one row per shuffle partition, plus at most one per hot key.
    corrections_df = broadcast(
        partial_aggs.select(join_key.alias("_place"), corrections.alias("_across"))
    )
    return windowed.join(corrections_df, join_key == col("_place"), "left").select(
        *rows.columns,
        *[
            func.combine(col(name), col(f"_across.{name}")).alias(name)
            for name, func in outputs.items()
        ],
    )
