"""Tests for exact top-k vector search."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ludomart.llm.vectors.search import quantize, top_k
from tests.builders import make_df
from tests.comparing import collect_rows

SPARSE_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"
DENSE_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize("postings_per_block", [10**6, 150])
def test_sparse_search_with_many_ties_matches_brute_force(spark, postings_per_block):
    rng = random.Random(5)
    terms = [0, 1] * 10 + [2**40 + term for term in range(30)]
    vectors = {
        id_: {term: rng.randint(-2, 2) for term in rng.sample(terms, rng.randint(0, 6))}
        for id_ in range(-5, 300)
    }
    corpus = make_df(
        spark,
        SPARSE_SCHEMA,
        [(id_, list(vector), list(vector.values())) for id_, vector in vectors.items()],
    )
    result_df = top_k(
        corpus.where("id % 4 = 0"),
        corpus,
        7,
        exclude_own_id=True,
        postings_per_block=postings_per_block,
    )

    def brute_force_top_k(query_id: int) -> list[tuple]:
        query_weights = vectors[query_id].items()
        scores = {
            id_: sum(weight * vector.get(term, 0) for term, weight in query_weights)
            for id_, vector in vectors.items()
        }
        ranked_ids = sorted(
            set(vectors) - {query_id}, key=lambda id_: (-scores[id_], id_)
        )
        return [
            (query_id, rank, id_, scores[id_])
            for rank, id_ in enumerate(ranked_ids[:7], 1)
        ]

    assert collect_rows(result_df) == [
        row for query_id in range(-4, 300, 4) for row in brute_force_top_k(query_id)
    ]


def test_handles_edge_case_vectors_duplicates_and_column_conflicts(spark):
    rows = [
        (0, [1.0, -0.3]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 0.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (8, [0.25] * 50_000),
    ]
    vectors = quantize(
        make_df(spark, DENSE_SCHEMA, rows).withColumns(
            {"id": F.lit(1), "terms": F.lit(2)}
        ),
        scale=4,
    )
    result_df = top_k(
        vectors.where("id = 0"),
        vectors.withColumn("shard", F.lit("x")),
        exclude_own_id=True,
    )
    assert collect_rows(result_df) == [
        (0, 1, 1, 8),
        (0, 2, 8, 2),
        (0, 3, 2, 0),
        (0, 4, 3, 0),
    ]


def test_scores_are_exact_within_int64_and_saturate_on_overflow(spark):
    large_weight = 2**40
    corpus = make_df(
        spark,
        SPARSE_SCHEMA,
        [
            (1, [0, 1], [large_weight, -large_weight + 1]),
            (2, [0], [large_weight]),
            (3, [0], [-large_weight]),
        ],
    )
    result_df = top_k(
        make_df(spark, SPARSE_SCHEMA, [(1, [0, 1], [large_weight, large_weight])]),
        corpus,
    )
    assert collect_rows(result_df, "rank", "id", "score") == [
        (1, 2, 2**63 - 1),
        (2, 1, large_weight),
        (3, 3, -(2**63)),
    ]


def test_empty_queries_or_corpus_returns_empty_result(spark):
    non_empty_df = make_df(spark, SPARSE_SCHEMA, [(1, [0], [1])])
    empty_df = quantize(make_df(spark, DENSE_SCHEMA, []), scale=1)
    assert (
        top_k(non_empty_df, empty_df).isEmpty()
        and top_k(empty_df, non_empty_df).isEmpty()
    )
