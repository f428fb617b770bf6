"""Compare member connected components and city PageRank with brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from cardmart import schema as s
from cardmart.analytics import networks, queries
from tests.support import assert_same_rows, make_dataframe, make_transaction, tuples


def read_staged_transactions(data_dir: str) -> list[tuple]:
    return tuples(pq.read_table(f"{data_dir}/stg_transacoes.parquet"))


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    neighbors, volumes = defaultdict(set), Counter()
    for _, member, _, _, account, card, _, amount, _, _ in rows:
        volumes[member] += amount or 0
        for node in (("account", account), ("card", card)):
            neighbors[member].add(node)
            neighbors[node].add(member)
    result = {}
    for start in volumes:
        visited, frontier = set(), {start} - result.keys()
        while frontier:
            visited |= frontier
            frontier = set().union(*map(neighbors.get, frontier)) - visited
        group = visited & volumes.keys()
        result |= {
            member: (member, min(group), len(group), sum(map(volumes.get, group)))
            for member in group
        }
    return list(result.values())


def assert_ranking_matches_brute_force(actual_df, rows: list[tuple]) -> None:
    visits = sorted((row[5], row[6], row[0], row[9]) for row in rows if row[9])
    edges = [(a[3], b[3]) for a, b in pairwise(visits) if a[0] == b[0] and a[3] != b[3]]
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    cities = {visit[3] for visit in visits}
    scores = dict.fromkeys(cities, 1 / len(cities))
    for _ in range(20):
        contributions = dict.fromkeys(
            cities,
            sum(scores[city] for city in cities if not out_degree[city]) / len(cities),
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            city: 0.15 / len(cities) + 0.85 * contributions[city] for city in cities
        }

    result = tuples(actual_df)
    assert_same_rows(
        [row[:3] for row in result],
        [(city, in_degree[city], out_degree[city]) for city in cities],
    )
    assert {row[0]: row[3] for row in result} == pytest.approx(scores, rel=1e-11)


def test_member_groups_on_sample_data(spark, sample_dir):
    assert_same_rows(
        queries.linked_member_groups(spark, sample_dir),
        brute_force_groups(read_staged_transactions(sample_dir)),
    )


def test_member_groups_with_chain_star_and_overlapping_account_and_card_ids(
    spark, as_if_large
):
    member_ids = [f"c{i}" for i in random.Random(2).sample(range(1000), 150)]
    chain_rows = [
        make_transaction(member, account=i // 2, card=(i + 1) // 2)
        for i, member in enumerate(member_ids)
    ]
    star_rows = [
        make_transaction(f"s{i}", amount=None, account=5000, card=5000 + i)
        for i in range(100)
    ]
    isolated_rows = [
        make_transaction("", account=9001, card=9002),
        make_transaction("x", account=9002, card=9001),
    ] * 2
    rows = chain_rows + star_rows + isolated_rows
    expected = brute_force_groups(rows)
    assert {size for _, _, size, _ in expected} == {150, 100, 1}
    assert_same_rows(
        networks.group_linked_members(make_dataframe(spark, s.TRANSACTIONS, rows)),
        expected,
    )


def test_city_pagerank_on_sample_data(spark, sample_dir):
    assert_ranking_matches_brute_force(
        queries.city_flow_rank(spark, sample_dir), read_staged_transactions(sample_dir)
    )


def test_city_pagerank_with_duplicates_dangling_and_isolated_nodes(
    spark, awkward_dir, as_if_large
):
    extra_rows = [
        make_transaction(card=1, city="CANOAS"),
        make_transaction(card=1, city="DEAD END"),
        make_transaction(card=2, city="ALONE"),
    ]
    rows = read_staged_transactions(awkward_dir) + extra_rows
    assert_ranking_matches_brute_force(
        networks.rank_city_hubs(make_dataframe(spark, s.TRANSACTIONS, rows)), rows
    )
