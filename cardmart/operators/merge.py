"""Upserts and insert-only merges. Merge keys must be unique and non-null on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    version_cols: Sequence[str] = (),
    changes_only: bool = False,
) -> DataFrame:
    """Merge `incoming` into `stored`, inserting new keys and overwriting `update_cols` for matched keys.

    Nulls overwrite like any other value, and no rows are deleted. Columns missing from `incoming` are null in
    inserted rows. With `version_cols`, a stored row that sorts higher on those columns is left unchanged.
    With `changes_only`, only inserted rows and rows whose values changed are returned.
    """
    old = stored.withColumn("_present", lit(True)).alias("old")
    new = incoming.withColumn("_present", lit(True)).alias("new")

    def build_comparison(columns: Sequence[str], operator: str) -> str:
        new_values, old_values = (
            ", ".join(f"{side}.{name}" for name in columns) for side in ("new", "old")
        )
        return f"struct({new_values}) {operator} struct({old_values})"

    is_insert = "old._present IS NULL"
    should_update = "new._present IS NOT NULL" + (
        f" AND {build_comparison(version_cols, '>=')}" if version_cols else ""
    )
    update_cols = [name for name in update_cols if name not in keys]

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return name
        if name not in incoming.columns:
            return f"old.{name}"
        return f"IF({should_update if name in update_cols else is_insert}, new.{name}, old.{name}) AS {name}"

    joined = old.join(new, list(keys), "right" if changes_only else "full")
    if changes_only:
        joined = joined.where(
            f"{is_insert} OR {should_update} AND {build_comparison(update_cols, '!=')}"
            if update_cols
            else is_insert
        )
    return joined.selectExpr(*map(build_merge_expr, stored.columns))


def unseen(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the incoming rows whose key is not in `stored`, for an insert-only merge to append."""
    return incoming.join(stored.select(*keys), list(keys), "left_anti").select(
        incoming.columns
    )
