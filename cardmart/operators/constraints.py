"""Relational constraint checks, implemented as queries that return the violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    split,
    when,
)

from cardmart.schema import Field


class Rule(NamedTuple):
    """A constraint on one column. `broken` is true for the rows that violate it."""

    column: str
    name: str
    broken: Column


def exceeds_max_length(field: Field) -> Column:
    return expr(f"length({field.name}) > {field.max_length}")


def is_out_of_range(field: Field) -> Column:
    limit = 2 ** (field.bits - 1)
    return expr(f"{field.name} < {-limit} OR {field.name} >= {limit}")


def build_column_rules(fields: Iterable[Field]) -> list[Rule]:
    """Build validation rules from the field definitions. A null can only violate `not_null`."""
    rules = []
    for field in fields:
        if field.required:
            rules.append(Rule(field.name, "not_null", isnull(field.name)))
        if field.max_length:
            rules.append(Rule(field.name, "max_length", exceeds_max_length(field)))
        if field.bits:
            rules.append(Rule(field.name, "int_range", is_out_of_range(field)))
        if field.allowed:
            rules.append(
                Rule(
                    field.name, "allowed_values", ~col(field.name).isin(*field.allowed)
                )
            )
    return rules


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each invalid row once per violated rule, with `column_name` and `rule_name` added."""
    labels = [when(rule.broken, lit(f"{rule.column} {rule.name}")) for rule in rules]
    violations = df.select(
        "*", explode(split(concat_ws(",", *labels), ",")).alias("_rule")
    ).where("_rule != ''")
    return violations.selectExpr(
        *df.columns,
        "split_part(_rule, ' ', 1) AS column_name",
        "split_part(_rule, ' ', 2) AS rule_name",
    )


def concat_failure_reasons(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the failed checks in the order given, or an empty string if none fail."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in failure_conditions.items()]
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate keys with their `row_count` and `version_count` (distinct combinations of `value_cols`).

    As in a unique index, keys containing a null are never considered duplicates.
    """
    versions = df.dropna(subset=list(keys)).groupBy(*keys, *value_cols).count()
    counts = versions.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), count("*").alias("version_count")
    )
    return counts.where("row_count > 1")


def count_foreign_key_values(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the `row_count` per foreign key value. Keys containing a null reference nothing and are excluded."""
    return (
        df.groupBy(*by, *keys)
        .agg(count("*").alias("row_count"))
        .dropna(subset=list(keys))
    )


def find_orphan_keys(
    df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the foreign key values missing from `parent_df`, each with its `row_count`."""
    return count_foreign_key_values(df, keys).join(
        parent_df.select(*keys), list(keys), "left_anti"
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `column_name`, `null_count` and the group's `row_count` for each column that contains nulls."""
    null_counts = [expr(f"count_if({name} IS NULL) AS {name}") for name in columns]
    wide_df = df.groupBy(*by).agg(count("*").alias("row_count"), *null_counts)
    long_df = wide_df.unpivot(
        [*by, "row_count"], list(columns), "column_name", "null_count"
    )
    return long_df.where("null_count > 0").select(
        *by, "column_name", "null_count", "row_count"
    )
