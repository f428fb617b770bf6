"""Integrity checks on warehouse tables. Parquet enforces no constraints, so they are verified by queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from cardmart import columns as c
from cardmart.functions.calendar import trunc_to_month
from cardmart.functions.measures import count_and_volume, zero_if_null
from cardmart.operators.constraints import (
    build_column_rules,
    find_orphan_keys,
    find_duplicate_keys,
)
from cardmart.operators.joins import lookup
from cardmart.periods import Period
from cardmart.schema import WAREHOUSE_TABLES, Table
from cardmart.sources.scratch import materialize
from cardmart.sources.warehouse import Warehouse


def build_constraint_report(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return one row per declared constraint of `tables`, with the number of rows that violate it."""
    reports = [
        counts.select(
            lit(table.name).alias("table_name"),
            "column_names",
            "rule_name",
            "row_count",
        )
        for table in tables
        for counts in _count_violations(warehouse, table)
    ]
    return reduce(DataFrame.union, reports)


def summarize_fact_outcomes(
    transactions: DataFrame, members: DataFrame, branches: DataFrame, period: Period
) -> DataFrame:
    """Aggregate staged rows by cooperative, month and outcome: `in_fact` or the first reason for exclusion."""
    joined = lookup(
        transactions,
        branches.select(*c.BRANCH_KEY, lit(True).alias("has_branch")),
        c.BRANCH_KEY,
        "left",
    )
    joined = lookup(
        joined,
        members.select(c.MEMBER_ID, lit(True).alias("has_member")),
        [c.MEMBER_ID],
        "left",
        transactions,
    )
    outcome = (
        when(~period.covers(c.TRANSACTION_TIME), "outside_calendar")
        .when(
            isnull(c.PAYMENT_MODE) | ~col(c.PAYMENT_MODE).isin(*c.PAYMENT_MODES),
            "invalid_mode",
        )
        .when(isnull("has_member"), "unknown_member")
        .when(isnull("has_branch"), "unknown_branch")
        .otherwise("in_fact")
    )
    grouped = joined.groupBy(
        c.COOPERATIVE,
        trunc_to_month(c.TRANSACTION_TIME).alias(c.MONTH),
        outcome.alias("outcome"),
    )
    return grouped.agg(*count_and_volume())


def compute_daily_coverage(transactions: DataFrame) -> DataFrame:
    """Return totals for every day from the first to the last transaction. A count of 0 suggests a missing file."""
    daily_totals = materialize(
        transactions.groupBy(to_date(c.TRANSACTION_TIME).alias("day")).agg(
            *count_and_volume()
        )
    )
    date_spine = daily_totals.agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    ).select(explode("days").alias("day"))
    return date_spine.join(daily_totals, "day", "left").fillna(0, c.TRANSACTION_COUNT)


def _count_violations(warehouse: Warehouse, table: Table) -> Iterator[DataFrame]:
    df = warehouse.read(table)

    def summarize(
        violations: DataFrame, columns: Sequence[str], rule_name: str
    ) -> DataFrame:
        labels = [
            lit(",".join(columns)).alias("column_names"),
            lit(rule_name).alias("rule_name"),
        ]
        return violations.agg(
            *labels, zero_if_null(F.sum("row_count")).alias("row_count")
        )

    rules = build_column_rules(table.fields)
    counts = array(
        [
            struct(lit(rule.column), lit(rule.name), count_if(rule.broken))
            for rule in rules
        ]
    )
    yield df.agg(counts.alias("rules")).selectExpr(
        "inline(rules) AS (column_names, rule_name, row_count)"
    )
    for key in dict.fromkeys(filter(None, (table.primary_key, table.key))):
        yield summarize(find_duplicate_keys(df, key), key, "unique")
    for parent in table.parents:
        yield summarize(
            find_orphan_keys(df, warehouse.read(parent), parent.primary_key),
            parent.primary_key,
            "foreign_key",
        )
