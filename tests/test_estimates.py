"""Test that sketches stay within their documented error bounds, including on groups too large for exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from cardmart import schema as s
from cardmart.analytics import estimates
from cardmart.periods import shift_month
from cardmart.sources.warehouse import Warehouse
from tests.support import tuples


@pytest.fixture(scope="module", params=["sample", "awkward", "many"])
def transactions(request, spark):
    if request.param != "many":
        return Warehouse(spark, request.getfixturevalue(f"{request.param}_dir")).read(
            s.TRANSACTIONS
        )
    return spark.range(0, 240_000, numPartitions=6).selectExpr(
        "string(pmod(xxhash64(id), 90000)) AS num_cpf_cnpj",
        "'0001' AS cod_cooperativa",
        "1L AS cod_agencia",
        "IF(id % 3 = 0, bigint(sqrt(pmod(xxhash64(id), 40000))), 1000 + id) AS num_plastico",
        "make_timestamp_ntz(2025, int(id % 4) + 1, 1, 0, 0, 0) AS dat_transacao",
        "CAST(xxhash64(id, 1) % 999999999999999 * 0.01 AS decimal(15,2)) AS vlr_transacao",
    )


def group_by_month(
    transactions, key_columns: list[str], value_column: str
) -> dict[tuple, list]:
    groups = defaultdict(list)
    for *key, timestamp, value in tuples(
        transactions.select(*key_columns, "dat_transacao", value_column).dropna()
    ):
        groups[(*key, timestamp.date().replace(day=1))].append(value)
    return dict(groups)


def test_active_member_estimates_are_within_error_bounds(transactions):
    members = group_by_month(
        transactions, ["cod_cooperativa", "cod_agencia"], "num_cpf_cnpj"
    )
    result = tuples(estimates.estimate_active_members(transactions))
    assert sorted(row[:3] for row in result) == sorted(members)
    for *branch_key, month, estimate_1m, estimate_3m in result:
        for estimate, window_months in ((estimate_1m, 1), (estimate_3m, 3)):
            exact_count = len(
                set().union(
                    *[
                        members.get((*branch_key, shift_month(month, -offset)), ())
                        for offset in range(window_months)
                    ]
                )
            )
            assert estimate >= 1 and abs(estimate - exact_count) <= max(
                2, 0.03 * exact_count
            )


def test_ticket_quantiles_are_within_rank_error_bounds(transactions):
    amounts = group_by_month(transactions, ["cod_cooperativa"], "vlr_transacao")
    result = tuples(estimates.estimate_ticket_quantiles(transactions))
    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(values)) for key, values in amounts.items()
    )
    for cooperative, month, count, *quantiles in result:
        values = sorted(amounts[cooperative, month])
        assert quantiles == sorted(quantiles)
        for percentile, value in zip((50, 90, 99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile * count / 100
                <= max_rank + tolerance
            )


def test_finds_all_heavy_hitter_cards_within_error_bounds(transactions):
    counts = Counter(card for (card,) in tuples(transactions.select("num_plastico")))
    total = counts.total()
    result = tuples(estimates.find_heavy_hitter_cards(transactions))
    assert (
        {card for card, _, _ in result}
        >= {card for card, count in counts.items() if count > total / 1000}
        != set()
    )
    for card, estimate, total_rows in result:
        assert (
            total_rows == total
            and counts[card] >= total / 2000
            and abs(estimate - counts[card]) <= total / 2000
        )
