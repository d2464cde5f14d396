"""Algorithms on undirected graphs, given as edge lists of ``node``, ``other`` and, where needed, ``weight``.

Each iteration is a lookup join followed by an aggregation, so a high-degree node's edges never land in one task.
Each iteration is checkpointed, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.joins import lookup
from vacancylake.operators.staging import (
    MeasuredFrame,
    materialize,
    materialize_with_metrics,
    stage,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest node id it is connected to.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is
    a star. Each iteration at least halves the length of a path, so long paths converge quickly.
    """
    node = F.col("node")
    other = F.col("other")
    min_node = F.col("lowest")
    oriented_edges = edges.select(
        F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    )
    oriented_edges = oriented_edges.filter(node != other)
    while True:
        oriented_edges = stage(oriented_edges.distinct())
        nodes = materialize_with_metrics(
            _symmetrize_edges(oriented_edges)
            .groupBy("node")
            .agg(
                F.least(node, F.min(other)).alias("lowest"),
                F.count("*").alias("degree"),
            ),
            unsettled=F.count_if((min_node < node) & (F.col("degree") > 1)),
        )
        if not nodes.metrics["unsettled"]:
            return nodes.rows.select("node", min_node.alias("component"))

        neighbour_mins = nodes.select(node.alias("other"), "lowest")
        large_star = lookup(oriented_edges, neighbour_mins, ["other"], ["node"]).select(
            node, min_node.alias("other")
        )
        centres = large_star.groupBy("node").agg(F.min(other).alias("lowest"))
        oriented_edges = lookup(large_star, centres, ["node"], ["other"]).select(
            F.when(other == min_node, node).otherwise(other).alias("node"),
            min_node.alias("other"),
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return ``node``, ``neighbours`` and the weighted PageRank ``score``, with relative error within ``tolerance``.

    Iterates on flow, a node's score divided by its weighted degree. Each iteration shrinks the maximum flow
    error by a factor of ``damping``, so the latest delta gives a guaranteed error bound for every score.
    When convergence is slow, as on star or path graphs, each iteration starts from an extrapolation of the
    previous iterates (Golub and Varga, 1961). The bound holds for any starting point.
    """
    adjacency, nodes = _build_adjacency(edges)
    flow, strength = F.col("flow"), F.col("strength")
    # Uniform initial scores give each component its final total score, which is otherwise slowest to converge.
    uniform_score = 1 / max(nodes.count, 1)
    teleport = (1 - damping) * uniform_score
    flows = nodes.select(
        "*",
        *(
            (uniform_score / strength).alias(name)
            for name in ("flow", "before", "earlier")
        ),
    )
    extrapolated_rate = damping / (1 + math.sqrt(1 - damping**2))
    is_self_loop = F.col("node") == F.col("other")
    momentum, delta = 0.0, math.inf
    while flows.count:
        start_flow = (flow + momentum * (flow - F.col("earlier"))).alias("flow")
        flows = materialize_with_metrics(
            lookup(
                adjacency,
                flows.select(F.col("node").alias("other"), start_flow, "before"),
                ["other"],
                ["node"],
            )
            .groupBy("node", "strength")
            .agg(
                (F.count("*") - 1).alias("neighbours"),
                ((teleport + damping * F.sum(F.col("weight") * flow)) / strength).alias(
                    "flow"
                ),
                F.max(F.when(is_self_loop, flow)).alias("before"),
                F.max(F.when(is_self_loop, F.col("before"))).alias("earlier"),
            ),
            change=F.max(F.abs(flow - F.col("before"))),
            least=F.min(flow),
        )
        previous_delta = delta
        delta = flows.metrics["change"]
        error_bound = delta * damping / (1 - damping)
        if error_bound <= tolerance * (flows.metrics["least"] - error_bound):
            break
        if delta > extrapolated_rate * previous_delta:
            momentum = extrapolated_rate**2
    return flows.rows.select("node", "neighbours", (flow * strength).alias("score"))


def communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Detect communities by modularity optimization and return each ``node`` with its ``community`` label.

    In each iteration, every node moves to the neighbouring community with the highest modularity gain. Synchronous
    updates can make two nodes oscillate, so alternate iterations only allow moves to higher-weight communities.
    Returns the best assignment once two iterations gain less than ``min_gain``. The result is deterministic.
    """
    adjacency, nodes = _build_adjacency(edges)
    labels = nodes.select("node", "strength", F.col("node").alias("community"))
    if not nodes.count:
        return labels.rows.select("node", "community")

    total_weight = nodes.metrics["weight"]
    scores, assignments = [], []
    for iteration in count():
        assignments.append(labels)
        labels = _move_nodes(
            adjacency, labels, total_weight, only_to_heavier=iteration % 2 == 0
        )
        scores.append(
            labels.metrics["inside"] / total_weight
            - int(labels.metrics["expected"]) / total_weight**2
        )
        if iteration >= 2 and max(scores[-2:]) - max(scores[:-2]) < min_gain:
            break
    return assignments[scores.index(max(scores))].rows.select("node", "community")


def _move_nodes(
    adjacency: DataFrame,
    labels: MeasuredFrame,
    total_weight: int,
    only_to_heavier: bool,
) -> MeasuredFrame:
    """Return the labels after one iteration, with the two modularity terms of the input labels as metrics."""
    node = F.col("node")
    strength = F.col("strength")
    is_current = F.col("own")
    community_edges = (
        lookup(
            adjacency,
            labels.select(node.alias("other"), "community"),
            ["other"],
            ["node"],
        )
        .groupBy("node", "strength", "community")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_or(node == F.col("other")).alias("own"),
        )
    )
    community_totals = labels.rows.groupBy("community").agg(
        F.sum("strength").alias("total")
    )
    total_excluding_node = F.col("total") - F.when(is_current, strength).otherwise(0)
    gain = F.col("weight") - strength * (total_excluding_node / total_weight)
    community_sort_key = F.struct("total", "community")
    candidate_moves = (
        lookup(community_edges, community_totals, ["community"], ["node"])
        .groupBy("node", "strength")
        .agg(
            F.max_by(community_sort_key, F.struct(gain, "community")).alias("best"),
            F.max(F.when(is_current, community_sort_key)).alias("current"),
            F.max(F.when(is_current, F.col("weight"))).alias("inside"),
        )
    )
    target = F.greatest("best", "current") if only_to_heavier else F.col("best")
    expected = strength.cast("decimal(18,0)") * F.col("current.total").cast(
        "decimal(18,0)"
    )
    return materialize_with_metrics(
        candidate_moves.select(
            node,
            strength,
            target["community"].alias("community"),
            "inside",
            expected.alias("expected"),
        ),
        inside=F.sum("inside"),
        expected=F.sum("expected"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "other")
    backward = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(
        F.inline(F.array(forward, backward)), *edges.drop("node", "other").columns
    )


def _build_adjacency(edges: DataFrame) -> tuple[DataFrame, MeasuredFrame]:
    """Return the symmetrized edges with each source node's ``strength`` (weighted degree), and the nodes.

    Each node also gets a zero-weight self-loop, so an iteration can read the node's own state.
    """
    directed_edges = _symmetrize_edges(materialize(edges))
    nodes = materialize_with_metrics(
        directed_edges.groupBy("node").agg(
            F.sum("weight").alias("strength"), F.count("*").alias("neighbours")
        ),
        weight=F.sum("strength"),
    )
    self_loops = nodes.rows.select(
        "node", F.col("node").alias("other"), F.lit(0).alias("weight"), "strength"
    )
    edges_with_strength = lookup(
        directed_edges, nodes.select("node", "strength"), ["node"], ["other"]
    )
    return stage(edges_with_strength.unionByName(self_loops)), nodes
