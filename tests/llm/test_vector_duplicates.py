"""Tests for near-duplicate embeddings: cosine estimation, cell assignment and grouping against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludomart.llm.vectors.cells import Cells, l2_normalize
from ludomart.llm.vectors.codes import Quantizer
from ludomart.llm.vectors.near_duplicates import (
    IndexSettings,
    find_near_duplicate_vectors,
)
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import reference_connected_components

DENSE_SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosines * unit_vectors + np.sqrt(1 - np.square(cosines)) * orthogonal


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (id_, int(adjacency[id_].sum()), component_ids[id_], id_ == component_ids[id_])
        for id_ in component_ids
    ]


def collect_duplicate_groups(spark, vectors: np.ndarray, **settings) -> list[tuple]:
    vectors_df = make_df(spark, DENSE_SCHEMA, list(enumerate(vectors.tolist())))
    return collect_rows(
        find_near_duplicate_vectors(vectors_df, settings=IndexSettings(**settings))
    )


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.9])
def test_cosine_estimates_are_unbiased_over_random_rotations(cosine):
    rng, estimates = np.random.default_rng(6), []
    pair = np.array([[1.0] + [0] * 7]), np.array(
        [[cosine, math.sqrt(1 - cosine**2)] + [0] * 6]
    )
    for _ in range(2000):
        quantizers = [Quantizer.random(8, 64, rng) for _ in pair]
        left, right = (
            quantizer.restore(*quantizer.encode(vector))
            for quantizer, vector in zip(quantizers, pair)
        )
        estimates.append(left.estimates(right).item())
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.01)


def test_error_bound_keeps_pairs_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(7)
    unit_vectors = l2_normalize(rng.standard_normal((2000, 64)))
    left_quantizer, right_quantizer = (Quantizer.random(64, 256, rng) for _ in range(2))
    left = left_quantizer.restore(*left_quantizer.encode(unit_vectors))
    right = right_quantizer.restore(
        *right_quantizer.encode(rotate_to_cosine(unit_vectors, 0.9, rng))
    )
    candidate_mask = left_quantizer.may_reach(
        left, right, 0.9, IndexSettings().deviations
    )
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 2020


def test_cells_meet_target_recall_with_few_candidate_pairs():
    rng = np.random.default_rng(8)
    cells = Cells.random(100_000, 64, 0.9, 0.99, rng)
    unit_vectors = l2_normalize(rng.standard_normal((1000, 64)))

    def compute_collision_rate(other_vectors: np.ndarray) -> float:
        return np.mean(
            [
                bool(set(a) & set(b))
                for a, b in zip(cells.of(unit_vectors), cells.of(other_vectors))
            ]
        )

    assert (
        compute_collision_rate(rotate_to_cosine(unit_vectors, 0.9, rng)) > 0.975
        and compute_collision_rate(unit_vectors[::-1]) < 0.02
    )


def test_recall_against_brute_force_for_pairs_near_threshold(spark):
    rng = np.random.default_rng(9)
    unit_vectors = l2_normalize(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            3 * rotate_to_cosine(unit_vectors, rng.uniform(0.88, 0.92, (1500, 1)), rng),
        ]
    )
    actual = collect_duplicate_groups(spark, vectors, vectors_per_cell=4)
    expected = brute_force_duplicates(vectors)
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected) > 0


def test_dense_cluster_duplicates_and_chain_match_brute_force_with_small_blocks(spark):
    rng = np.random.default_rng(10)
    base_vectors = l2_normalize(rng.standard_normal((500, 32)))
    chain = [base_vectors[:1]]
    for _ in range(40):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    cluster = rotate_to_cosine(np.repeat(base_vectors[1:2], 700, axis=0), 0.99, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *chain,
                cluster,
                cluster[:50],
                np.repeat(base_vectors[2:3], 300, axis=0),
            ]
        )
    )
    assert collect_duplicate_groups(
        spark, vectors, block_size=300
    ) == brute_force_duplicates(vectors)


def test_handles_edge_case_vectors_duplicates_and_column_conflicts(spark):
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [0.0, 1e300]),
        (3, [1e-300]),
        (4, [-3.0, -4.0]),
        (None, [3.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [3.0, None],
        [math.nan, 4.0],
        [math.inf, 4.0],
    ]
    vectors = make_df(
        spark, DENSE_SCHEMA, rows + list(enumerate(invalid_vectors, 5))
    ).withColumns({"id": F.lit(0), "kept": F.lit(0)})
    assert collect_rows(find_near_duplicate_vectors(vectors, threshold=0.8)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *[(id_, 0, id_, True) for id_ in range(3, 12)],
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(make_df(spark, DENSE_SCHEMA, [])).isEmpty()
