"""Connected components by iterative graph contraction.

Each pass partitions the edges by node. Tasks process them in bounded chunks and contract each local
component to one representative. A node assigned to multiple representatives produces edges between them,
and the next pass processes only those edges. Representatives are chosen at random (Bögeholz, Brand and
Todor, 2020), so even a long path shrinks by a constant factor in each pass.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.operators.skew import materialize_lookup
from ludomart.storage.scratch import materialize_summary

Batches = Iterator[pa.RecordBatch]

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    max_edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Return each `node` with its `component` (the minimum node id in it) and the component's `size`.

    `nodes_df` must have one bigint column of distinct ids, and `edges_df` two columns that reference them.
    """
    return (
        nodes_df.toDF("node")
        .join(
            connected_components_from_edges(edges_df, max_edges_in_memory),
            "node",
            "left",
        )
        .select(
            "node",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("size", F.lit(1)).alias("size"),
        )
    )


def connected_components_from_edges(
    edges_df: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return `node`, `component` and `size` as in `connected_components`, for nodes with at least one edge.

    `max_edges_in_memory` is an approximate per-task limit.
    """
    roots_df = _find_component_roots(edges_df.toDF("a", "b"), max_edges_in_memory)
    components_df = roots_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    # Materializing the aggregate lets Spark either broadcast it or split the skewed partition of a giant component.
    return roots_df.join(
        materialize_lookup(components_df, "components"), "leader"
    ).drop("leader")


def _find_component_roots(edges_df: DataFrame, max_edges_in_memory: int) -> DataFrame:
    """Map each node that has an edge to `leader`, an arbitrary root shared by its whole component."""
    roots_by_pass = []
    for seed in count():
        merge_partition = _make_partition_merger(seed, max_edges_in_memory)
        # The rebalance hint splits the edges of a high-degree node across tasks.
        symmetric_edges_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
            "rebalance", "a"
        )
        local_roots_df = symmetric_edges_df.sortWithinPartitions("a").mapInArrow(
            merge_partition, "node long, root long"
        )
        local_roots_df = materialize_summary(local_roots_df, "merged-nodes")
        roots_df = local_roots_df.groupBy("node").agg(F.min("root").alias("leader"))
        roots_by_pass.append(roots_df)
        edges_df = (
            local_roots_df.join(roots_df, "node")
            .where("root != leader")
            .selectExpr("root AS a", "leader AS b")
        )
        edges_df = materialize_summary(edges_df.distinct(), "contracted-edges")
        if edges_df.count() <= max_edges_in_memory:
            break

    # Compose the mappings starting from the last (smallest) pass, so the large ones are joined only once.
    final_roots_df = edges_df.coalesce(1).mapInArrow(
        merge_partition, "node long, root long"
    )
    while roots_by_pass:
        composed_df = roots_by_pass.pop().join(
            final_roots_df.toDF("leader", "final"), "leader", "left"
        )
        final_roots_df = materialize_summary(
            composed_df.selectExpr("node", "coalesce(final, leader) AS leader"),
            "leaders",
        )
    return final_roots_df


def _make_partition_merger(
    seed: int, max_edges_in_memory: int
) -> Callable[[Batches], Batches]:
    """Build a self-contained `mapInArrow` function that maps the nodes in each chunk of edges to a local `root`."""
    # Multiplying by an odd number permutes 64-bit integers, giving all tasks the same random node order.
    multiplier = np.random.default_rng(seed).integers(
        2**63, dtype=np.uint64
    ) * np.uint64(2) + np.uint64(1)

    def merge_chunk(chunk: list[np.ndarray]) -> pa.RecordBatch:
        endpoints = np.concatenate(chunk, axis=1).ravel()
        _, first_indices, ranks = np.unique(
            endpoints.view(np.uint64) * multiplier,
            return_index=True,
            return_inverse=True,
        )
        src, dst = ranks.reshape(2, -1)
        parent = np.arange(len(first_indices))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        nodes = endpoints[first_indices]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def merge_partition(batches: Batches) -> Batches:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(np.stack([column.to_numpy() for column in batch.columns]))
            num_edges += batch.num_rows
            if num_edges >= max_edges_in_memory:
                yield merge_chunk(chunk)
                chunk, num_edges = [], 0
        if chunk:
            yield merge_chunk(chunk)

    return merge_partition
