"""Spectral embedding of a graph by subspace iteration (Halko, Martinsson and Tropp, 2011)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.functions.expressions import nested_lit, let
from ludomart.operators.convergence import warn_unconverged
from ludomart.operators.graphs import Graph
from ludomart.storage.scratch import materialize

TOLERANCE = 0.02
MAX_ITERATIONS = 100

_NEGLIGIBLE_VARIANCE = 1e-12


def compute_spectral_embeddings(
    graph: Graph,
    dimensions: int,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return a unit `vector` for each `node`. Nodes with similar neighbours have high cosine similarity.

    Vectors are initialized randomly. Each iteration replaces them with the weighted mean of their neighbours'
    vectors and whitens the result, converging to the directions in which a random walk mixes most slowly.
    Iteration stops when the relative increase in retained variance is at most `tolerance`, or with a warning
    after `max_iterations`. Only a `dimensions` by `dimensions` matrix is ever collected to the driver.
    """
    random_vector = F.transform(
        F.sequence(F.lit(1), F.lit(dimensions)),
        lambda axis: F.xxhash64(axis, "node") / 2.0**63,
    )
    weighted_mean = _aggregate_per_dimension(
        "sum(weight * vector[{}]) / sum(weight)", dimensions
    )
    embeddings_df = graph.nodes().select("node", random_vector.alias("vector"))
    variance_history = []
    for _ in range(max_iterations):
        neighbourhoods = graph.gather(
            embeddings_df, numbers_per_node=dimensions + 2
        ).groupBy("node")
        means_df = materialize(
            neighbourhoods.agg(
                F.sum("weight").alias("strength"), weighted_mean.alias("vector")
            ),
            "vectors",
        )
        moments = _compute_second_moments(means_df, dimensions)
        whitening_matrix = nested_lit(
            _compute_whitening_matrix(moments).tolist(), "array<array<double>>"
        )
        embeddings_df = means_df.select(
            "node",
            F.transform(whitening_matrix, lambda row: dot(row, F.col("vector"))).alias(
                "vector"
            ),
        )
        variance_history.append(moments.trace())
        # Ignore the first iteration's variance, since the random initialization has a different scale.
        if (
            len(variance_history) > 2
            and variance_history[-1] <= (1 + tolerance) * variance_history[-2]
        ):
            break
    else:
        warn_unconverged("the spectral embedding", max_iterations)
    return embeddings_df.select(
        "node", let(F.col("vector"), _l2_normalize).alias("vector")
    )


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of doubles. For unit vectors, this is the cosine similarity."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _aggregate_per_dimension(sql_template: str, dimensions: int) -> Column:
    return F.expr(f"array({', '.join(map(sql_template.format, range(dimensions)))})")


def _compute_second_moments(vectors_df: DataFrame, dimensions: int) -> np.ndarray:
    weighted_products = _aggregate_per_dimension(
        "sum(strength * col * vector[{}])", dimensions
    )
    moments = np.zeros((dimensions, dimensions))
    for axis, row in (
        vectors_df.select("*", F.posexplode("vector"))
        .groupBy("pos")
        .agg(weighted_products)
        .collect()
    ):
        moments[axis] = row
    return moments


def _compute_whitening_matrix(moments: np.ndarray) -> np.ndarray:
    """Return a matrix whose rows are the principal directions, scaled to equal variance."""
    eigenvalues, eigenvectors = np.linalg.eigh(moments)
    is_significant = eigenvalues > _NEGLIGIBLE_VARIANCE * eigenvalues.max()
    return (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1))
    ).T[::-1]


def _l2_normalize(vector: Column) -> Column:
    return let(
        F.sqrt(dot(vector, vector)),
        lambda norm: F.transform(vector, lambda x: x / norm),
    )
