"""Graph analytics on transactions: members linked by shared accounts, and card transitions between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from cardmart import columns as c
from cardmart.functions.measures import zero_if_null, total
from cardmart.operators.graphs import connected_components, page_rank
from cardmart.operators.joins import lookup
from cardmart.operators.slices import apply_sliced_windows, lag_value
from cardmart.sources.scratch import materialize


def group_linked_members(transactions: DataFrame) -> DataFrame:
    """Group members into connected components, such as households or companies, by shared accounts or cards.

    The users of an account or card are each linked to one representative member to avoid all-pairs edges.
    """
    card_usage = materialize(
        transactions.groupBy(c.MEMBER_ID, c.ACCOUNT, c.CARD).agg(
            total().alias(c.VOLUME)
        )
    )
    holdings = card_usage.unpivot(c.MEMBER_ID, [c.ACCOUNT, c.CARD], "kind", "number")
    member_id_bounds = holdings.groupBy("kind", "number").agg(
        F.min(c.MEMBER_ID).alias("first"), F.max(c.MEMBER_ID).alias("last")
    )
    shared_holdings = member_id_bounds.where("first != last").drop("last")
    edges = lookup(holdings, shared_holdings, ["kind", "number"]).selectExpr(
        "first AS a", f"{c.MEMBER_ID} AS b"
    )

    components = connected_components(edges).withColumnRenamed("node", c.MEMBER_ID)
    members = materialize(
        card_usage.groupBy(c.MEMBER_ID)
        .agg(total(c.VOLUME).alias(c.VOLUME))
        .join(components, c.MEMBER_ID, "left")
        .withColumn("component", coalesce("component", c.MEMBER_ID))
    )
    groups = members.groupBy("component").agg(
        F.min(c.MEMBER_ID).alias("group_id"),
        count("*").alias("group_size"),
        zero_if_null(total(c.VOLUME)).alias("group_volume"),
    )
    return lookup(members, groups, ["component"]).select(
        c.MEMBER_ID, "group_id", "group_size", "group_volume"
    )


def count_city_transitions(transactions: DataFrame) -> DataFrame:
    """Count consecutive same-card purchases by `source` and `target` city. A card's first has a null `source`."""
    city_transactions = transactions.where(col(c.CITY) != "").select(
        c.CARD, c.TRANSACTION_TIME, c.TRANSACTION_ID, c.CITY
    )
    transitions = apply_sliced_windows(
        city_transactions,
        [c.CARD],
        [c.TRANSACTION_TIME, c.TRANSACTION_ID],
        source=lag_value(c.CITY),
    )
    return transitions.groupBy("source", col(c.CITY).alias("target")).agg(
        count("*").alias("weight")
    )


def rank_city_hubs(transactions: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank merchant cities by PageRank over card transitions between cities."""
    edges = materialize(count_city_transitions(transactions))
    endpoints = edges.withColumn(
        "moves", expr("IF(source != target, weight, 0)")
    ).selectExpr(
        "stack(2, target, moves, 0L, source, 0L, moves) AS (node, moves_in, moves_out)"
    )
    nodes = (
        endpoints.dropna()
        .groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in ("moves_in", "moves_out")])
    )
    return page_rank(
        nodes, edges.where("source != target"), iterations
    ).withColumnRenamed("node", c.CITY)
