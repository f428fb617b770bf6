from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from cardmart.llm import popcount_grid
from cardmart.llm.popcount_grid import (
    embed_fingerprint,
    build_grid_masks,
    find_spanning_edges,
)
from cardmart.llm.queries import simhash_dedup
from cardmart.llm.simhash import near_duplicate_groups
from tests.llm.corpora import collect_by_id, make_corpus, generate_text
from tests.support import tuples


def compute_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def brute_force_simhash_clusters(
    texts: dict[int, str], format_fingerprint
) -> dict[int, tuple]:
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in texts.items()}
    return {
        doc_id: (format_fingerprint(fingerprints[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(
            fingerprints, find_near_duplicate_pairs(fingerprints, 4)
        ).items()
    }


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flip_random_bits(
    value: int, rng: random.Random, n_bits: int, among: int = 64
) -> int:
    return signed(
        value ^ sum(1 << bit for bit in rng.sample(range(64 - among, 64), n_bits))
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    clusters = collect_by_id(
        simhash_dedup(spark, sample_dir), "fingerprint", "component_id"
    )
    assert clusters == brute_force_simhash_clusters(sample_texts, "{:016x}".format)


def test_handles_edge_cases(odd, small_batches):
    assert collect_by_id(
        near_duplicate_groups(odd.docs), "fingerprint", "component_id"
    ) == brute_force_simhash_clusters(odd.texts, signed)


def test_handles_near_duplicate_chain_and_skewed_cluster(spark, as_if_large):
    words = generate_text(0, 1000).split()
    rows = [(500 - step, " ".join(words[2 * step :][:600])) for step in range(100)]
    docs_df, texts = make_corpus(
        spark, rows + [(doc_id, generate_text(1, 50)) for doc_id in range(50)]
    )
    assert collect_by_id(
        near_duplicate_groups(docs_df), "fingerprint", "component_id"
    ) == brute_force_simhash_clusters(texts, signed)


@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_dense_cells_preserve_connectivity_without_emitting_all_pairs(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(popcount_grid, "BLOCK_POINTS", 40)
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(100)]
    fingerprints = {
        flip_random_bits(center, rng, n_bits)
        for center in centers
        for n_bits in (0, distance, distance + 1)
    }
    fingerprints |= {
        flip_random_bits(centers[0], rng, rng.randint(1, 7), among=18)
        for _ in range(500)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = tuples(find_spanning_edges(fingerprints_df, distance))
    pairs = find_near_duplicate_pairs(
        {value: value for value in fingerprints}, distance
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert distance < 4 or len(edges) < len(pairs) / 10


@pytest.mark.parametrize("n_points", [10, 10**8, 10**11])
def test_near_duplicate_fingerprints_share_grid_cell_at_every_scale(spark, n_points):
    rng = random.Random(0)
    pairs = [
        (signed(value := rng.getrandbits(64)), flip_random_bits(value, rng, 4))
        for _ in range(2000)
    ]
    embeddings_df = spark.createDataFrame(pairs, "a long, b long").select(
        embed_fingerprint(col("a")), embed_fingerprint(col("b"))
    )
    masks = build_grid_masks(n_points, 4)
    for a, b in embeddings_df.collect():
        assert ((a ^ b) % 2**64).bit_count() <= 4 and ((a ^ b) & masks == 0).any()
