"""Generalized suffix array and longest common prefixes (LCP) for integer sequences. No Python runs on executors.

The input has one row per element: `doc_id`, `position` and `symbol`. A gap in a document's positions ends a
sequence, so suffixes never cross gaps. Suffixes are ordered by the rank key (`symbol`, `rank`): the first symbol,
and the number of smaller suffixes with the same first symbol. Equal suffixes share a rank key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit, row_number, struct

from cardmart.operators.joins import lookup
from cardmart.operators.slices import apply_sliced_windows, sum_preceding
from cardmart.sources.scratch import materialize

RANK_KEY = ["symbol", "rank"]


def sort_suffixes(elements: DataFrame) -> DataFrame:
    """Add the `rank` and `length` of the suffix at each element, using prefix doubling (Manber and Myers, 1990).

    Ties on the first h symbols are broken by the rank key of the suffix h positions ahead. `agreed` is the h at
    which a suffix was split from the preceding rank key, so their common prefix length is in [h, 2h). Sequences
    shorter than h are fully ranked and excluded from later iterations.
    """
    sequence_window = Window.partitionBy("doc_id", "sequence")
    suffixes = (
        elements.withColumn(
            "sequence",
            expr(
                "position - row_number() OVER (PARTITION BY doc_id ORDER BY position)"
            ),
        )
        .withColumn(
            "length", F.max("position").over(sequence_window) - col("position") + 1
        )
        .withColumns(
            {
                "longest": count("*").over(sequence_window),
                "rank": lit(0).cast("long"),
                "agreed": lit(0),
            }
        )
    )
    finished, prefix_length = [], 1
    while True:
        lookahead_key = lead(struct(*RANK_KEY), prefix_length).over(
            sequence_window.orderBy("position")
        )
        materialized = materialize(suffixes.withColumn("further_on", lookahead_key))
        active = materialized.where(col("longest") >= prefix_length)
        rank_offsets = materialize(_compute_rank_offsets(active))
        if rank_offsets.isEmpty():
            return reduce(DataFrame.unionByName, finished, materialized).drop(
                "sequence", "longest", "further_on"
            )
        finished.append(materialized.where(col("longest") < prefix_length))
        updates = {
            "rank": expr("rank + coalesce(move, 0)"),
            "agreed": expr(f"IF(move IS NULL, agreed, {prefix_length})"),
        }
        suffixes = (
            lookup(active, rank_offsets, [*RANK_KEY, "further_on"], "left")
            .withColumns(updates)
            .drop("move")
        )
        prefix_length *= 2


def compute_lcp(suffixes: DataFrame) -> DataFrame:
    """Return one row per rank key with its suffix count (`size`), suffix `length`, `first` occurrence and `lcp`.

    `lcp` is the length of the longest common prefix with the preceding rank key. If two adjacent suffixes are
    still adjacent after advancing one symbol, both matches end at the same position. Symbols are therefore compared
    only once per such chain, for O(n log n) total work (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    location = struct("doc_id", "position")
    rank_groups = materialize(
        suffixes.groupBy(*RANK_KEY, "length", "agreed").agg(
            count("*").alias("size"),
            F.min(location).alias("first"),
            F.max(location).alias("last"),
        )
    )
    predecessors = rank_groups.selectExpr(
        "symbol", "rank + size AS rank", "last AS other", "length AS other_length"
    )
    adjacent_pairs = rank_groups.join(predecessors, RANK_KEY).selectExpr(
        *RANK_KEY,
        "first.*",
        "other.doc_id AS other_id",
        "other.position - first.position AS shift",
        "first.position + agreed AS lowest_end",
        "first.position + least(2 * agreed - 1, length, other_length) AS highest_end",
    )
    alignment_key = ["doc_id", "other_id", "shift"]
    chain_id = col("position") - row_number().over(
        Window.partitionBy(*alignment_key).orderBy("position")
    )
    adjacent_pairs = materialize(adjacent_pairs.withColumn("chain", chain_id))
    chains = adjacent_pairs.groupBy(*alignment_key, "chain").agg(
        F.max("lowest_end").alias("lowest_end"),
        F.min("highest_end").alias("highest_end"),
    )
    match_ends = _find_first_mismatches(
        chains, suffixes.select("doc_id", "position", "symbol")
    )
    lcp_lengths = adjacent_pairs.join(match_ends, [*alignment_key, "chain"]).selectExpr(
        *RANK_KEY, "end - position AS lcp"
    )
    return rank_groups.join(lcp_lengths, RANK_KEY, "left").selectExpr(
        *RANK_KEY, "size", "length", "first", "coalesce(lcp, 0) AS lcp"
    )


def _compute_rank_offsets(suffixes: DataFrame) -> DataFrame:
    """Compute the rank offset (`move`) per rank key and lookahead key (`further_on`), omitting zero offsets."""
    counts = suffixes.groupBy(*RANK_KEY, "further_on").count()
    return (
        apply_sliced_windows(
            counts, RANK_KEY, ["further_on"], move=sum_preceding("count")
        )
        .where("move > 0")
        .drop("count")
    )


def _find_first_mismatches(chains: DataFrame, elements: DataFrame) -> DataFrame:
    """Find each chain's first mismatch position between `lowest_end` and `highest_end`, inclusive."""
    other_elements = elements.toDF("other_id", "other_position", "other_symbol")
    return (
        chains.withColumn(
            "position", expr("explode(sequence(lowest_end, highest_end))")
        )
        .withColumn("other_position", expr("position + shift"))
        .join(elements, ["doc_id", "position"], "left")
        .join(other_elements, ["other_id", "other_position"], "left")
        .where("(symbol = other_symbol) IS NOT TRUE")
        .groupBy("doc_id", "other_id", "shift", "chain")
        .agg(F.min("position").alias("end"))
    )
