"""Community detection using a parallel Louvain method (Blondel et al., 2008).

Each iteration moves every node to the neighbouring community with the highest modularity gain. After
convergence, each community is collapsed into one node and the process repeats on the coarsened graph.
A final refinement phase on the original nodes corrects poor early assignments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.operators.convergence import warn_unconverged
from ludomart.operators.graphs import Graph, cached_graph
from ludomart.storage.scratch import materialize

TOLERANCE = 1e-3
MAX_ITERATIONS = 50

_TIE_BREAKER_SCALE = 1e-17


def louvain(
    graph: Graph, tolerance: float = TOLERANCE, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each `node` with its `strength` (weighted degree) and assigned `community`.

    Iterations and levels continue while the modularity gain exceeds `tolerance`. A level that has not
    converged after `max_iterations` stops with a warning.
    """
    labels_df, _ = _optimize_modularity(
        graph,
        _run_louvain_levels(graph, tolerance, max_iterations),
        tolerance,
        max_iterations,
    )
    return labels_df


def modularity(graph: Graph, labels_df: DataFrame) -> float:
    """Compute the fraction of edge weight within communities minus the fraction expected at random."""
    internal_weight = F.sum(
        F.when(F.col("own") == F.col("community"), F.col("weight")).otherwise(0)
    )
    total_weight = graph.total_weight or 1.0
    contribution = internal_weight / total_weight - F.pow(
        F.sum("weight") / total_weight, 2
    )
    contributions_df = (
        _label_edges(graph, labels_df).groupBy("own").agg(contribution.alias("surplus"))
    )
    return contributions_df.agg(F.sum("surplus")).first()[0] or 0.0


def _run_louvain_levels(
    graph: Graph, tolerance: float, max_iterations: int
) -> DataFrame:
    singletons_df = graph.nodes().select(
        "node", "strength", F.col("node").alias("community")
    )
    labels_df, gain = _optimize_modularity(
        graph, singletons_df, tolerance, max_iterations
    )
    if gain <= tolerance:
        return labels_df
    # Halve the weights because edges are stored in both directions. Intra-community weight becomes a self-loop.
    community_edges_df = (
        _label_edges(graph, labels_df)
        .groupBy(F.least("own", "community"), F.greatest("own", "community"))
        .agg(F.sum("weight") / 2)
    )
    with cached_graph(community_edges_df, graph.broadcast_bytes) as coarse_graph:
        coarse_labels_df = _run_louvain_levels(
            coarse_graph, tolerance, max_iterations
        ).selectExpr("node AS community", "community AS merged")
    return labels_df.join(coarse_labels_df, "community").selectExpr(
        "node", "strength", "merged AS community"
    )


def _optimize_modularity(
    graph: Graph, labels_df: DataFrame, tolerance: float, max_iterations: int
) -> tuple[DataFrame, float]:
    """Return the best labels found and their modularity gain. Simultaneous moves can also lower modularity."""
    labels_df = materialize(labels_df, "communities")
    initial_modularity = best_modularity = modularity(graph, labels_df)
    for _ in range(max_iterations):
        new_labels_df = materialize(
            _reassign_communities(graph, labels_df), "communities"
        )
        gain = modularity(graph, new_labels_df) - best_modularity
        if gain > 0:
            labels_df = new_labels_df
            best_modularity = best_modularity + gain
        if gain <= tolerance:
            break
    else:
        warn_unconverged("a level of the Louvain method", max_iterations)
    return labels_df, best_modularity - initial_modularity


def _reassign_communities(graph: Graph, labels_df: DataFrame) -> DataFrame:
    """Reassign all nodes simultaneously.

    A singleton may only join a community with a higher total strength (ties broken by id), which
    prevents two singletons from swapping indefinitely.
    """
    state_df = labels_df.join(
        labels_df.groupBy("community").agg(F.sum("strength").alias("total")),
        "community",
    )
    candidates_df = (
        graph.gather(state_df.select("node", "community", "total"))
        .groupBy("node", "community", "total")
        .agg(
            F.sum(
                F.when(F.col("node") != F.col("neighbour"), F.col("weight")).otherwise(
                    0
                )
            ).alias("pull")
        )
        .join(
            state_df.selectExpr(
                "node", "strength", "community AS own", "total AS own_total"
            ),
            "node",
        )
    )
    strength = F.col("strength")
    own_total = F.col("own_total")
    strength_fraction = strength / graph.total_weight
    is_own_community = F.col("community") == F.col("own")
    can_move = (own_total > strength) | (
        F.struct("total", "community") > F.struct("own_total", "own")
    )
    # Add a tiny hash-based offset to break ties deterministically.
    tie_breaker = F.hash("community") * _TIE_BREAKER_SCALE
    move_gain = F.when(
        ~is_own_community & can_move,
        F.col("pull") - strength_fraction * F.col("total") + tie_breaker,
    )
    stay_gain = F.coalesce(
        F.max(F.when(is_own_community, F.col("pull"))), F.lit(0)
    ) - strength_fraction * (own_total - strength)
    best_community = F.when(
        F.max(move_gain) > stay_gain, F.max_by("community", move_gain)
    ).otherwise(F.col("own"))
    return (
        candidates_df.groupBy("node", "strength", "own", "own_total")
        .agg(best_community.alias("community"))
        .select("node", "strength", "community")
    )


def _label_edges(graph: Graph, labels_df: DataFrame) -> DataFrame:
    """Label each edge with the node's community as `own` and the neighbour's as `community`."""
    labels_df = labels_df.select("node", "community")
    return graph.gather(labels_df).join(labels_df.toDF("node", "own"), "node")
