"""Loads avoid unnecessary shuffles when the parent tables are too large to broadcast."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from cardmart import columns as c
from cardmart import schema as s
from cardmart.operators import sieve
from cardmart.periods import Period
from cardmart.plans import star, validation
from cardmart.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_query_plan,
    make_transaction,
    tuples,
    write_dataset,
)

# Synthetic test data.
PARENT_TABLE_ROWS = {
    s.MEMBERS: [(f"m{n}", "A", None, None) for n in range(100)],
    s.BRANCHES: [("0001", "C", 1, "B")],
}


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(sieve.MAX_WORDS, 700), (2, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(10_000).selectExpr("nullif(id, 1) AS id")
    keys_df = spark.range(0, 10_000, 20)
    candidates, non_matches = map(tuples, sieve.BloomFilter(keys_df, ["id"]).split(df))
    assert set(tuples(keys_df)) <= set(candidates) and len(candidates) <= most_passing
    assert_same_rows(candidates + non_matches, df)


def test_validation_joins_only_rows_with_late_or_unknown_members(
    spark, tmp_path, as_if_large, monkeypatch
):
    first_batch = date(2025, 11, 3)
    second_batch = date(2025, 12, 2)
    warehouse = Warehouse(spark, write_dataset(tmp_path, PARENT_TABLE_ROWS)).fork(
        s.STAGING_TABLES
    )
    late_member_df = make_dataframe(spark, s.MEMBERS, [("late", "A", None, None)])
    warehouse.append(
        s.MEMBERS, late_member_df.withColumn(c.FIRST_BATCH_DATE, lit(second_batch))
    )
    expected = [(f"m{n}", first_batch, "") for n in range(100)] + [
        ("late", first_batch, "unknown_member"),
        ("late", second_batch, ""),
        ("nobody", second_batch, "unknown_member"),
        (None, first_batch, "null_key"),
    ]
    raw_rows = [
        (member, "1", "1", "5", "7", "9/3/2025 2:30:00", "1,5", "DEBITO", "A", day)
        for member, day, _ in expected
    ]
    joined_row_counts = []
    original_lookup = validation.lookup

    def lookup_spy(df, lookup_df, *args, **kwargs):
        if "member_since" in lookup_df.columns:
            joined_row_counts.append(df.count())
        return original_lookup(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(validation, "lookup", lookup_spy)
    validated_df = validation.validate_transactions(
        warehouse, make_dataframe(spark, s.RAW_TRANSACTIONS, raw_rows), {}
    )
    assert_same_rows(
        validated_df.select(c.MEMBER_ID, c.BATCH_DATE, c.REASONS), expected
    )
    assert 4 <= sum(joined_row_counts) < 10


def test_facts_are_shuffled_only_for_joins_and_without_member_ids(
    spark, tmp_path, as_if_large, monkeypatch
):
    rows = [make_transaction(f"m{n}", card=n % 3) for n in range(101)]
    warehouse = Warehouse(
        spark, write_dataset(tmp_path, {**PARENT_TABLE_ROWS, s.TRANSACTIONS: rows})
    ).fork(s.STAGING_TABLES)
    plans, original_append = {}, warehouse.append

    def append_spy(table, df, *args):
        if table == s.FACTS:
            plans[table] = get_query_plan(df.select(table.stored_columns))
        original_append(table, df, *args)

    monkeypatch.setattr(warehouse, "append", append_spy)
    star.load_star(warehouse, Period.year(2025), datetime(2026, 1, 1))
    exchanges = re.findall(r"\) Exchange\nInput .*vlr_transacao.*", plans[s.FACTS])
    assert c.MEMBER_ID not in "".join(exchanges[-2:]) and len(exchanges) == len(
        star.JOIN_ORDER
    )
    assert_same_rows(
        star.described_facts(warehouse).select(c.TRANSACTION_ID, c.MEMBER_ID),
        [row[:2] for row in rows[:-1]],
    )
    assert_same_rows(warehouse.read(s.PENDING_TRANSACTIONS), rows[-1:])
    assert {
        file.suffixes[-2]
        for file in Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
    } == {".zstd"}
