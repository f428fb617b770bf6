"""Link 64-bit fingerprints within a small Hamming distance, using a range join on their per-segment popcounts.

A fingerprint is split into segments, and each segment's popcount becomes one coordinate of a point. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints.

Points within distance d differ along at most d axes. If the axes are partitioned into g groups, such points agree
on at least g - d groups, so they share a cell in one of the unit grids that omit d groups. Only points in the same
cell are compared: first by Manhattan distance, then by exact Hamming distance.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
)

from cardmart.llm.batches import ship_package
from cardmart.operators.joins import lookup
from cardmart.sources.scratch import materialize

# Longer segments preserve less of the fingerprint, which puts more points in each cell.
SEGMENT_BITS = 2
NUM_AXES = 64 // SEGMENT_BITS
# The grid resolution is chosen so that a point has at most about this many random collisions in a cell.
EXPECTED_RANDOM_NEIGHBORS = 256
# A skewed cell (over twice this many points) is split into blocks of this size. Each pair of blocks forms a tile.
BLOCK_POINTS = 512
POINTS_PER_CALL = 20_000


def find_spanning_edges(points: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) that span the connected components of the distinct `fingerprint` values.

    The components are the same as if all pairs within `max_distance` were linked. Each task emits one edge per
    point that it connects, so a dense cluster doesn't produce all of its pairs.
    """
    if not 0 <= max_distance <= NUM_AXES - 2:
        raise ValueError(f"the distance must be from 0 to {NUM_AXES - 2} bits")
    ship_package(points.sparkSession)
    n_points = points.count()
    masks = build_grid_masks(n_points, max_distance)
    cells = (
        points.withColumn("point", embed_fingerprint(col("fingerprint")))
        .withColumn("mask", explode(lit(masks)))
        .selectExpr("xxhash64(mask, point & mask) AS cell", "point", "fingerprint")
    )
    skewed_cells = materialize(
        cells.groupBy("cell").count().where(col("count") > 2 * BLOCK_POINTS)
    )
    n_blocks = ceil(col("count") / BLOCK_POINTS)
    n_replicated_rows = skewed_cells.agg(F.sum(col("count") * n_blocks)).first()[0] or 0
    tiles = _assign_tiles(
        lookup(
            cells,
            skewed_cells.select("cell", n_blocks.alias("blocks")),
            ["cell"],
            "left",
        )
    )

    n_calls = (n_points * len(masks) + n_replicated_rows) // POINTS_PER_CALL + 1
    grouped_tiles = tiles.withColumn("call", pmod("tile", lit(n_calls))).groupBy("call")
    return grouped_tiles.applyInArrow(
        lambda rows: _find_tile_edges(rows, max_distance), "a long, b long"
    )


def embed_fingerprint(fingerprint: Column) -> Column:
    """Replace each segment of the fingerprint with its popcount, encoded in unary.

    With this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    coordinates = []
    for shift in range(0, 64, SEGMENT_BITS):
        popcount = bit_count(
            shiftrightunsigned(fingerprint, shift).bitwiseAND(2**SEGMENT_BITS - 1)
        )
        coordinates.append(
            shiftleft(
                call_function("shiftleft", lit(1).cast("long"), popcount) - 1, shift
            )
        )
    return reduce(lambda acc, coordinate: acc.bitwiseOR(coordinate), coordinates)


def build_grid_masks(n_points: int, max_distance: int) -> np.ndarray:
    """Return a bitmask per grid that selects its axes from embedded points. Larger inputs get more and finer grids."""
    collision_prob = math.comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
    for n_groups in range(max_distance + 2, NUM_AXES + 1):
        if (
            n_points * collision_prob ** (NUM_AXES * (1 - max_distance / n_groups))
            <= EXPECTED_RANDOM_NEIGHBORS
        ):
            break
    axis_masks = [
        (2**SEGMENT_BITS - 1) << shift for shift in range(0, 64, SEGMENT_BITS)
    ]
    grids = combinations(
        [sum(axis_masks[group::n_groups]) for group in range(n_groups)],
        n_groups - max_distance,
    )
    return np.array([sum(grid) for grid in grids], np.uint64).view(np.int64)


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Replicate each point to one `tile` per other block in its cell. A non-skewed cell has two blocks, so one tile."""
    return (
        cells.fillna({"blocks": 2})
        .withColumn("block", expr("pmod(xxhash64(fingerprint), blocks)"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .where("other != block")
        .selectExpr(
            "xxhash64(cell, least(block, other), greatest(block, other)) AS tile",
            "point",
            "fingerprint",
        )
    )


def _find_tile_edges(rows: pa.Table, max_distance: int) -> pa.Table:
    rows = rows.sort_by("tile")
    tiles, points, fingerprints = (
        rows[name].to_numpy() for name in ("tile", "point", "fingerprint")
    )
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - 1 - left
    for offset in count(1):
        left = left[remaining_in_tile[left] >= offset]
        if not len(left):
            break
        candidates = left[
            _hamming_distance(points[left], points[left + offset]) <= max_distance
        ]
        matches = candidates[
            _hamming_distance(
                fingerprints[candidates], fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = _union_sets(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    non_roots = np.flatnonzero(nodes[roots] != nodes)
    return pa.table({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each `left` and `right` node pair (vectorized union-find) and return every node's root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
