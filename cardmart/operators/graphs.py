"""Graph algorithms over edge tables. Intermediate results are materialized to limit recomputation on executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from cardmart.operators.joins import lookup, salted_join
from cardmart.operators.skew import build_hot_key_condition
from cardmart.sources.scratch import materialize

ITERATIONS_PER_JOB = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in the undirected edges (`a`, `b`) with its connected `component`.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020). Each pass merges every node into
    the neighbor with the lowest hash, which removes a constant fraction of the nodes regardless of topology.
    A chain of n nodes therefore takes about log n passes, each on less data than the one before.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = _find_contraction_targets(edges, seed=len(mappings))
        mappings.append(mapping)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, edges), "b", mapping, edges
        )
        edges = materialize(_normalize_edges(contracted_edges))

    labels = edges.toDF("node", "target")
    for mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(mapping, "target", labels, mapping))
    return labels.select("node", col("target").alias("component"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` per `node` over (`source`, `target`, `weight`) in a fixed number of iterations.

    Scores start uniform and sum to 1. A dangling node (no outgoing edges) distributes its score over all nodes.
    """
    nodes = materialize(nodes)
    node_count = max(nodes.count(), 1)
    transitions = _build_transition_matrix(nodes, edges, damping, node_count)
    is_hot = build_hot_key_condition(transitions, ["source"])

    base_node = transitions.where("source.node IS NULL AND target.node IS NULL").select(
        "source"
    )
    ranks = base_node.withColumn("value", lit(1 / node_count))
    for iteration in range(1, iterations + 1):
        contributions = salted_join(transitions, ranks, ["source"], "inner", is_hot)
        ranks = contributions.groupBy(expr("target AS source")).agg(
            expr("sum(value * share) AS value")
        )
        if iteration % ITERATIONS_PER_JOB == 0 or iteration == iterations:
            ranks = materialize(ranks)

    base_score = sum(row.value for row in ranks.where("source.node IS NULL").collect())
    scores = nodes.join(ranks.select("source.node", "value"), "node", "left")
    return scores.select(
        *nodes.columns, (coalesce("value", lit(0.0)) + base_score).alias("score")
    )


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Compute the `share` of each `source`'s score that goes to each `target` in one iteration.

    A score is the sum of a node's incoming contributions plus a base score common to all nodes. The base score
    is modeled as a virtual node with a null ID. It receives the teleport and dangling-node mass, and because
    it is part of every score, its outgoing shares are the sum of those of all nodes. This reduces an iteration
    to one join and one aggregation.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_shares = lookup(edges, out_weights, ["source"]).select(
        "source", "target", expr("weight / outflow") * damping
    )
    teleport_prob = when(isnull("outflow"), 1.0).otherwise(1 - damping) / node_count
    teleport_shares = (
        nodes.selectExpr("node AS source")
        .join(out_weights, "source", "left")
        .select("source", lit(None), teleport_prob)
    )
    return materialize(
        edge_shares.union(teleport_shares)
        .toDF("source", "target", "share")
        .withColumn("source", expr("explode(array(source, NULL))"))
        .groupBy(
            expr("struct(source AS node) AS source"),
            expr("struct(target AS node) AS target"),
        )
        .agg(F.sum("share").alias("share"))
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `target` in its component by following the lowest-hash neighbor for a few hops."""
    min_hash_node = f"IF(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS target"
    )
    parents = materialize(
        candidates.groupBy("node").agg(
            expr(f"min_by(target, xxhash64(target, {seed})) AS target")
        )
    )
    return materialize(
        _relabel_nodes(
            _relabel_nodes(parents, "target", parents, parents),
            "target",
            parents,
            parents,
        )
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, probe: DataFrame
) -> DataFrame:
    """Replace the nodes in `column` with their targets in `mapping`, leaving unmapped nodes unchanged."""
    joined = lookup(
        df,
        mapping.selectExpr(f"node AS {column}", "target AS _merged"),
        [column],
        "left",
        probe,
    )
    return joined.withColumn(column, coalesce("_merged", column)).selectExpr(
        *df.columns
    )
