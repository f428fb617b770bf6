"""Test analytics reports on synthetic transaction histories, including refunds and multi-year periods."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql.functions import spark_partition_id

from cardmart import schema as s
from cardmart.analytics.members import (
    build_activity_snapshots,
    count_status_transitions,
)
from cardmart.analytics.sequences import match_refunds
from cardmart.periods import Period, shift_month
from cardmart.plans import flat
from tests.support import assert_same_rows, make_dataframe, make_transaction, tuples


def pair_with_a_stack(rows: list[tuple]) -> list[tuple]:
    unmatched_purchases = defaultdict(list)
    purchase_keys = set()
    pairs = []
    for transaction_id, *_, card, _, amount, _, _ in sorted(
        rows, key=lambda row: (row[6], row[7] < 0, row[0])
    ):
        stack = unmatched_purchases[card, abs(amount)]
        if amount > 0:
            stack.append(transaction_id)
            purchase_keys.add((card, amount))
        elif stack:
            pairs.append((transaction_id, stack.pop(), "matched"))
        else:
            pairs.append(
                (
                    transaction_id,
                    None,
                    (
                        "over_refunded"
                        if (card, -amount) in purchase_keys
                        else "no_purchase"
                    ),
                )
            )
    return pairs


def test_refunds_match_purchases_one_to_one(spark, as_if_large):
    nested_rows = [
        make_transaction(at=f"2025-06-0{day}", amount=amount)
        for day, amount in enumerate(["5", "5", "-5", "-5"], 1)
    ]
    early_refund_rows = [
        make_transaction(at=f"2025-0{month}-01", amount=amount)
        for month, amount in ((1, "-7"), (6, "7"), (7, "-7"))
    ]
    rng = random.Random(2)
    timestamps = [
        datetime(2025, 1, 1) + timedelta(days=rng.randrange(100)) for _ in range(600)
    ]
    random_rows = [
        make_transaction(
            at=ts, amount=rng.choice(["1", "-1", "2", "-2"]), card=rng.choice([2, 2, 3])
        )
        for ts in timestamps
    ]
    rows = [*nested_rows, *early_refund_rows, *random_rows]
    pairs = tuples(
        match_refunds(make_dataframe(spark, s.TRANSACTIONS, rows)).select(
            "id_transacao", "purchase_id", "status"
        )
    )
    for refund, purchase in (
        (nested_rows[2], nested_rows[1]),
        (nested_rows[3], nested_rows[0]),
        (early_refund_rows[2], early_refund_rows[1]),
    ):
        assert (refund[0], purchase[0], "matched") in pairs
    assert_same_rows(pairs, pair_with_a_stack(rows))


def test_activity_supports_windows_longer_than_64_months(spark):
    as_of = date(2026, 1, 1)
    months = [shift_month(as_of, -offset) for offset in range(1, 72)]
    rows = [make_transaction("steady", month) for month in months] + [
        make_transaction("lapsed", month) for month in months[1:]
    ]
    transactions = make_dataframe(spark, s.TRANSACTIONS, rows)
    members = make_dataframe(
        spark, s.MEMBERS, [("steady", "S", None, None), ("lapsed", "L", None, None)]
    )
    parent_tables = (
        members,
        make_dataframe(spark, s.BRANCHES, []),
        make_dataframe(spark, s.BANDS, []),
    )

    activity = flat.member_activity(
        transactions, *parent_tables, as_of, datetime(2026, 1, 1), months=70
    )
    assert_same_rows(
        activity.select("num_cpf_cnpj", "flg_associado_frequente"),
        [("steady", True), ("lapsed", False)],
    )
    transitions = count_status_transitions(
        transactions, members, Period(as_of, date(2026, 2, 1)), months=70
    )
    assert_same_rows(
        transitions.select("from_status", "to_status"),
        [("frequent", "frequent"), ("frequent", "occasional")],
    )


def test_snapshot_partition_size_stays_bounded_as_member_count_grows(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "cardmart.analytics.members.SNAPSHOT_ROWS_PER_TASK", 1000, raising=False
    )
    for member_count in (200, 2000):
        members = make_dataframe(
            spark, s.MEMBERS, [(f"m{n}", "A", None, None) for n in range(member_count)]
        )
        transactions = make_dataframe(
            spark,
            s.TRANSACTIONS,
            [make_transaction(f"m{n}", at="2025-05-05") for n in range(member_count)],
        )
        branches = make_dataframe(spark, s.BRANCHES, [("0001", "C", 1, "B")])
        snapshots = build_activity_snapshots(
            transactions, members, branches, Period.year(2025)
        )
        partition_ids, transaction_counts = zip(
            *tuples(snapshots.select(spark_partition_id(), flat.COUNT_COLUMN))
        )
        assert (len(transaction_counts), sum(transaction_counts)) == (
            12 * member_count,
            3 * member_count,
        )
        assert max(map(partition_ids.count, set(partition_ids))) <= 1500
