"""Weighted undirected graphs, partitioned and cached for iterative message passing."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.session import get_full_parallelism
from ludomart.storage.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 64 << 20
EDGES_PER_PARTITION = 100_000
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class Graph:
    """A graph whose `edges` (`node`, `neighbour`, `weight`) are stored in both directions."""

    edges: DataFrame
    node_count: int
    total_weight: float
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES

    def nodes(self) -> DataFrame:
        """Return each `node` with its degree (`neighbours`) and weighted degree (`strength`)."""
        return self.edges.groupBy("node").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )

    def gather(
        self, state: DataFrame, numbers_per_node: int | None = None
    ) -> DataFrame:
        """Join each edge to its neighbour's row in `state`, which is keyed by `node`.

        If the state is small enough to broadcast, the edges keep their partitioning, so a subsequent
        aggregation by `node` needs no shuffle. Otherwise this is a shuffle join.
        """
        state = state.withColumnRenamed("node", "neighbour")
        state_bytes = self.node_count * 8 * (numbers_per_node or len(state.columns))
        return self.edges.join(
            F.broadcast(state) if state_bytes <= self.broadcast_bytes else state,
            "neighbour",
        )


@contextmanager
def cached_graph(
    links: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> Iterator[Graph]:
    """Build a graph from `links` (two node columns and a weight) and cache it for the `with` block.

    The links are materialized first, so recovering from a lost executor only requires rereading them.
    """
    links = materialize(links.toDF("a", "b", "weight"), "links")
    num_partitions = min(
        get_full_parallelism(links.sparkSession),
        1 + 2 * links.count() // EDGES_PER_PARTITION,
    )
    edges = links.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "CAST(weight AS double) AS weight"
    )
    edges = edges.repartition(num_partitions, "node").persist()
    try:
        node_count, total_weight = edges.agg(
            F.count_distinct("node"), F.sum("weight")
        ).first()
        yield Graph(edges, node_count, total_weight or 0.0, broadcast_bytes)
    finally:
        edges.unpersist()


def page_rank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Run exactly `iterations` rounds of weighted PageRank and return `node`, `neighbours` and `score`."""
    uniform_score = 1 / max(graph.node_count, 1)
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    agg_exprs = [
        F.count("*").alias("neighbours"),
        F.sum("weight").alias("strength"),
        ((1 - damping) * uniform_score + damping * incoming_score).alias("score"),
    ]
    scores = graph.nodes().withColumn("score", F.lit(uniform_score))
    for iteration in range(1, iterations + 1):
        scores = graph.gather(scores).groupBy("node").agg(*agg_exprs)
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = materialize(scores, "scores")
    return scores.drop("strength")
