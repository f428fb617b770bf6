"""Compare DataFrame operators with brute-force implementations, with and without key skew."""

from __future__ import annotations

import random
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id

from cardmart.operators.dedup import first_per_key, last_per_key, top_n_per_key
from cardmart.operators.joins import lookup
from cardmart.operators.keys import highest, with_sequential_ids
from cardmart.operators.merge import unseen, upsert
from cardmart.operators.percentiles import exact_percentiles
from cardmart.operators.slices import (
    lead_value,
    last_non_null_preceding,
    apply_sliced_windows,
    lag_value,
    with_running_totals,
    sum_preceding,
    sum_over_partition,
)
from tests.support import assert_same_rows, get_query_plan, tuples


def table(spark, column_names: str, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*rows)))))
    )


def get_largest_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in tuples(
            df.groupBy(spark_partition_id()).agg(count(F.hash(*df.columns) + 0.5))
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return (key, position, value) rows, about half with key 0 and a quarter with a null key."""
    rng = random.Random(1)
    return [
        (rng.choice([0, 0, None, rng.randrange(200)]), position, rng.randrange(-5, 40))
        for position in range(2000)
    ]


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
        )
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, skewed, how):
    df = table(spark, "key position value", skewed)
    lookup_df = table(spark, "key name", [(key, f"k{key}") for key in range(0, 300, 2)])
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 4000, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    assert (
        get_largest_partition_fraction(
            lookup(duplicates_df, spark.range(5).toDF("key"), ["key"])
        )
        <= 0.5
    )


def test_sliced_windows_match_standard_window_semantics(spark, any_size, skewed):
    expected = []
    for group in group_by_key(skewed):
        values = [None, *[value for _, _, value in group], None]
        for i, row in enumerate(group, 1):
            last_zero_position = max(
                (position for _, position, value in group[: i - 1] if value == 0),
                default=None,
            )
            sums = (sum(values[1:i]), sum(values[1:-1]))
            expected.append(
                (*row, *sums, values[i - 1], values[i + 1], last_zero_position)
            )
    window_functions = {
        "a": sum_preceding("value"),
        "b": sum_over_partition("value"),
        "c": lag_value("value"),
        "d": lead_value("value"),
    }
    window_functions["e"] = last_non_null_preceding(
        expr("IF(value = 0, position, NULL)")
    )
    df = table(spark, "key position value", skewed)
    assert_same_rows(
        apply_sliced_windows(df, ["key"], ["position"], **window_functions), expected
    )


def test_sliced_window_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(4000).withColumn("key", col("id") * 0)
    assert (
        get_largest_partition_fraction(
            apply_sliced_windows(df, ["key"], ["id"], before=lag_value("id")).where(
                "before >= 0"
            )
        )
        <= 0.55
    )


def test_running_totals_include_timestamp_ties(spark, any_size, skewed):
    tied_rows = [
        (key, position // 50 or None, value if value % 3 else None)
        for key, position, value in skewed
    ]
    expected = []
    for key, time, value in tied_rows:
        frame_values = [
            amount
            for other_key, other_time, amount in tied_rows
            if other_key == key and (other_time or 0) <= (time or 0)
        ]
        expected.append(
            (key, time, value, sum(filter(None, frame_values)), len(frame_values))
        )
    totals_df = with_running_totals(
        table(spark, "key time value", tied_rows),
        ["key"],
        "time",
        total="value",
        count=lit(1),
    )
    assert_same_rows(totals_df, expected)


def test_running_totals_distribute_tied_rows_across_partitions(spark, as_if_large):
    df = spark.range(4000, numPartitions=8).selectExpr(
        "id", "id * 0 AS key", "id * 0 AS time"
    )
    totals_df = with_running_totals(df, ["key"], "time", total=lit(1))
    assert tuples(totals_df.groupBy("total").count()) == [(4000, 4000)]
    assert get_largest_partition_fraction(totals_df) <= 0.55


def test_exact_percentiles(spark, any_size, skewed):
    expected = []
    for group in group_by_key(skewed):
        values = sorted(value for _, _, value in group)
        expected.append(
            (
                group[0][0],
                len(values),
                *[values[-(-len(values) * p // 100) - 1] for p in (1, 50, 100)],
            )
        )
    df = table(spark, "key position value", [*skewed, (0, 0, None), (999, 0, None)])
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", low=1, median=50, high=100), expected
    )


def test_sequential_ids_are_consecutive_and_ordered(spark, any_size, skewed):
    df = with_sequential_ids(
        table(spark, "key position value", skewed),
        "number",
        after=10,
        order=["value", "position"],
    )
    sorted_rows = sorted(skewed, key=lambda row: (row[2], row[1]))
    assert_same_rows(df, [(*row, row_id) for row_id, row in enumerate(sorted_rows, 11)])


def test_id_offset_is_zero_for_empty_input_or_negative_keys(spark):
    assert with_sequential_ids(spark.range(0), "number").count() == 0
    assert highest(spark.range(0), "id") == highest(spark.range(-9, -2), "id") == 0


def test_deduplication_keeps_first_or_last_row_per_key(spark):
    rows = [
        (1, None, "a"),
        (1, 2, None),
        (None, None, "b"),
        (None, 1, "c"),
        (2, None, "d"),
    ]
    df = table(spark, "key rank text", rows)
    assert_same_rows(
        first_per_key(df, ["key"], ["rank"]),
        [(1, None, "a"), (None, None, "b"), (2, None, "d")],
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["rank"]),
        [(1, 2, None), (None, 1, "c"), (2, None, "d")],
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert "Partial" in get_query_plan(top_df) and "WindowGroupLimit" in get_query_plan(
        top_df
    )
    assert_same_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])


def test_upsert_overwrites_listed_columns_even_with_null(spark):
    target_df = table(
        spark, "key name kept extra", [(1, "a", "x", 1), (2, "b", None, 2)]
    )
    source_df = table(spark, "key name kept", [(2, None, "new"), (3, "c", "z")])
    expected_changes = [(2, None, None, 2), (3, "c", "z", None)]
    merged_df = upsert(target_df, source_df, ["key"], ["name"])
    assert_same_rows(merged_df, [(1, "a", "x", 1), *expected_changes])
    assert_same_rows(
        upsert(target_df, source_df, ["key"], ["name"], changes_only=True),
        expected_changes,
    )
    assert_same_rows(
        upsert(merged_df, source_df, ["key"], ["name"], changes_only=True), []
    )
    assert_same_rows(
        upsert(target_df, source_df.limit(0), ["key"], ["name"]), target_df
    )
    assert_same_rows(unseen(target_df, source_df, ["key"]), [(3, "c", "z")])


def test_upsert_keeps_newer_target_rows(spark):
    target_df = table(spark, "key version", [(1, 5), (2, 5), (3, None)])
    merged_df = upsert(
        target_df,
        table(spark, "key version", [(1, 4), (2, 6), (3, 0)]),
        ["key"],
        ["version"],
        ["version"],
    )
    assert_same_rows(merged_df, [(1, 5), (2, 6), (3, 0)])
