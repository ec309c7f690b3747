"""Tests for skew-aware operators, forced to split hot keys on small inputs and checked against brute force."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ludomart.operators import similarity, skew
from ludomart.operators.baskets import Baskets
from ludomart.operators.communities import louvain, modularity
from ludomart.operators.components import connected_components
from ludomart.operators.flatten import flatten_records
from ludomart.operators.graphs import cached_graph, page_rank
from ludomart.operators.sequences import Sequences
from ludomart.operators.similarity import (
    find_similar_baskets_approx,
    find_similar_baskets,
)
from ludomart.operators.skew import fan_out, tiled_join
from tests.builders import make_df
from tests.comparing import collect_rows


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_fan_out_distributes_a_skewed_row_across_partitions(spark):
    df = make_df(spark, "id int, copies int", [(1, 5000), (2, 3), (3, 0)])
    exploded_df = fan_out(df, "id", F.col("copies"), work_per_piece=70)
    assert collect_rows(exploded_df, "id", "number") == [
        (1, n) for n in range(5000)
    ] + [(2, 0), (2, 1), (2, 2), (3, 0)]
    assert largest_task_share(exploded_df) < 0.5


def test_large_tables_are_rebalanced_but_not_repartitioned_or_broadcast(
    spark, sample_dir, monkeypatch, capsys
):
    games = spark.read.parquet(f"{sample_dir}/raw_games.parquet")
    monkeypatch.setattr(skew, "_BYTES_PER_PARSING_TASK", 1)
    assert (
        skew.repartition_for_parsing(games) is not games
        and skew.broadcast_if_small(games) is not games
    )
    for limit in ("_BROADCAST_BYTES", "_BROADCAST_ROWS"):
        with monkeypatch.context() as patch:
            patch.setattr(skew, limit, 100)
            assert skew.broadcast_if_small(games) is games
    monkeypatch.setattr(skew, "_SMALL_BYTES", 100)
    assert skew.repartition_for_parsing(games) is games
    rebalanced_df = skew.rebalance_for_partitioned_write(games, ["released"])
    rebalanced_df.explain()
    assert "REBALANCE" in capsys.readouterr().out and collect_rows(
        rebalanced_df
    ) == collect_rows(games)


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    left = spark.range(150).selectExpr("IF(id < 100, 0, id) AS key", "id AS a")
    right = spark.range(130).selectExpr("IF(id < 80, 0, id) AS key", "id AS b")
    joined_df = tiled_join(left, right, ["key"], ("a", "b"), tile_side=10)
    assert collect_rows(joined_df) == collect_rows(left.join(right, "key"))
    assert largest_task_share(joined_df) < 0.5


@pytest.mark.parametrize("slices", [1, 25])
def test_sliced_sequences_match_window_functions(spark, slices):
    df = spark.range(400).selectExpr(
        "IF(id < 250, 7, pmod(hash(id), 12)) AS key",
        "nullif(id, 0) AS time",
        "IF(id BETWEEN 60 AND 160, 0, nullif(pmod(hash(id, 1), 4), 3)) AS value",
    )
    is_positive = F.col("value") > 0
    sequences = Sequences.of(df, "key", ["time"], slices).with_previous(
        "previous", ["value"]
    )
    result = (
        sequences.where(is_positive)
        .with_number("number")
        .with_next("next", ["value"])
        .rows
    )

    window = Window.partitionBy("key").orderBy("time")
    expected = (
        df.withColumn("previous", F.lag(F.struct("value")).over(window))
        .where(is_positive)
        .withColumn("number", F.row_number().over(window))
        .withColumn("next", F.lead(F.struct("value")).over(window))
    )
    assert collect_rows(result, *expected.columns) == collect_rows(expected)
    assert (7 in sequences.cut_keys) == (slices > 1)


@pytest.mark.parametrize("edges_at_once", [10, 10**6])
def test_connected_components_merge_across_partitions(spark, settings, edges_at_once):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled = random.Random(1).sample(range(-2000, -1000), 150)
    groups = [list(range(300)), shuffled, [2**63 - 1, -(2**63)], [900]]
    edges = [edge for group in groups for edge in pairwise(group)] + [
        (5000, leaf) for leaf in range(5001, 5200)
    ]
    groups.append(list(range(5000, 5200)))
    nodes = make_df(
        spark, "node bigint", [(node,) for group in groups for node in group]
    )
    components_df = connected_components(
        nodes, make_df(spark, "a bigint, b bigint", edges), edges_at_once
    )
    assert collect_rows(components_df) == sorted(
        (node, min(group), len(group)) for group in groups for node in group
    )


def test_flatten_records_handles_deeply_nested_objects(spark):
    nested_json = '{"a":' * 40 + '{"empty":{},"list":[{"x":1}]}' + "}" * 40
    records = make_df(
        spark, "text string", [(nested_json,), ("[1]",), ("null",)]
    ).select(F.parse_json("text").alias("record"))
    assert collect_rows(flatten_records(records)) == [
        ("a." * 40 + "list", "array", None, None, 1)
    ]


def make_baskets(spark, sets: list[set[int]]) -> Baskets:
    return Baskets(
        make_df(
            spark,
            "basket bigint, items array<bigint>",
            list(enumerate(map(sorted, sets))),
        )
    )


@pytest.fixture(scope="module")
def near_copies() -> list[set[int]]:
    """Return groups of near-duplicate sets, with sizes around each boundary between signature widths."""
    rng, sets = random.Random(2), []
    for size in (1, 2, 3, 5, 8, 10, 12, 23, 26, 58, 64, 190, 215):
        original = rng.sample(range(3 * size), size)
        for _ in range(12):
            subset = rng.sample(original, size - rng.randint(0, size // 5))
            sets.append({*subset, *rng.sample(range(1000), rng.randint(0, size // 6))})
    return sets + [sets[60]] * 15


def brute_force_similar_pairs(
    sets: list[set[int]], threshold: Fraction, min_size: int
) -> set[tuple]:
    eligible_sets = [
        (id_, items) for id_, items in enumerate(sets) if len(items) >= min_size
    ]
    return {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_sets, 2)
        if Fraction(len(x & y), len(x | y)) >= threshold
    }


@pytest.mark.parametrize(
    ("threshold", "min_size", "tile_side"),
    [(Fraction(4, 5), 8, 4), (Fraction(2, 3), 1, 1000)],
)
def test_exact_similarity_search_matches_brute_force(
    spark, near_copies, threshold, min_size, tile_side
):
    pairs_df = find_similar_baskets(
        make_baskets(spark, near_copies), threshold, min_size, tile_side
    )
    assert collect_rows(pairs_df) == sorted(
        brute_force_similar_pairs(near_copies, threshold, min_size)
    )


def test_approx_similarity_search_has_high_recall_at_threshold(spark):
    # Two sets of eight that share six items are exactly at the Jaccard threshold.
    sets = [
        set(range(start, start + 8))
        for offset in range(0, 6000, 20)
        for start in (offset, offset + 2)
    ]
    pairs = collect_rows(
        find_similar_baskets_approx(make_baskets(spark, sets), Fraction(3, 5), 8)
    )
    assert set(pairs) <= brute_force_similar_pairs(sets, Fraction(3, 5), 8)
    assert len(pairs) == len(set(pairs)) >= 0.96 * 300


def test_extending_signatures_of_hot_buckets_preserves_all_pairs(spark, near_copies):
    baskets = make_baskets(
        spark,
        near_copies + [set(range(start, start + 8)) for start in range(2000, 2100, 2)],
    )
    baseline_df, extended_df = (
        find_similar_baskets_approx(baskets, Fraction(3, 5), 8, crowd=bucket_limit)
        for bucket_limit in (10**6, 1)
    )
    assert collect_rows(extended_df) == collect_rows(baseline_df)


def test_approx_candidate_count_is_linear_in_input_and_output_size(spark, monkeypatch):
    rng = random.Random(5)
    original_verify = similarity._verify_and_expand
    candidate_counts = []
    zipf_weights = [1 / rank for rank in range(1, 2001)]
    sets = [set(rng.choices(range(2000), zipf_weights, k=12)) for _ in range(9000)]

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(similarity, "_verify_and_expand", count_and_verify)
    for size in (1000, 3000, 9000):
        result_count = find_similar_baskets_approx(
            make_baskets(spark, sets[:size]), Fraction(3, 5), 8
        ).count()
        assert candidate_counts[-1] <= 0.02 * size + 3 * result_count


def test_itemset_counts_are_exact_when_large_baskets_are_split(spark):
    rng = random.Random(3)
    sets = [set(rng.sample(range(14), rng.randint(1, 6))) for _ in range(60)] + [
        set(range(20))
    ] * 2
    baskets = replace(make_baskets(spark, sets), work_per_piece=20)
    counts = Counter(
        subset
        for items in sets
        for size in (2, 3, 4)
        for subset in combinations(sorted(items), size)
    )
    assert collect_rows(baskets.pair_counts().drop("closeness")) == sorted(
        (*s, n) for s, n in counts.items() if len(s) == 2
    )
    assert collect_rows(baskets.frequent_sets(4, 4)) == sorted(
        (list(s), n) for s, n in counts.items() if n >= 4
    )


def test_heavy_pairs_meet_error_bounds_when_sketch_overflows(spark):
    rng, inverse_support = random.Random(4), 600
    sets = [{1000, 1001, 1002, *rng.sample(range(110), 7)} for _ in range(3000)]
    counts = Counter(pair for items in sets for pair in combinations(sorted(items), 2))
    threshold = counts.total() / inverse_support
    estimates = {
        (a, b): estimate
        for a, b, estimate in make_baskets(spark, sets)
        .heavy_pairs(inverse_support)
        .collect()
    }
    assert (
        {pair for pair, count in counts.items() if count >= threshold}
        <= set(estimates)
        != set()
    )
    assert all(
        0 <= estimate - counts[pair] <= threshold / 2 <= counts[pair]
        for pair, estimate in estimates.items()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_page_rank_matches_power_iteration_with_and_without_broadcast(
    spark, broadcast_bytes
):
    edges = [(0, 1, 5), (0, 2, 1), (1, 2, 2), (2, 3, 7), (4, 5, 1)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.full(6, 1 / 6)
    for _ in range(7):
        expected = 0.15 / 6 + 0.85 * weights @ (expected / weights.sum(axis=0))
    with cached_graph(
        make_df(spark, "a bigint, b bigint, weight int", edges), broadcast_bytes
    ) as graph:
        scores = page_rank(graph, 7, 0.85)
    assert [score for _, _, score in collect_rows(scores)] == pytest.approx(expected)


def test_louvain_detects_each_clique_in_a_ring(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [(a, b, 1) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[0], (clique[0] + 7) % 30, 1) for clique in cliques]
    with cached_graph(make_df(spark, "a bigint, b bigint, weight int", edges)) as graph:
        labels = louvain(graph)
        assert modularity(graph, labels) == pytest.approx(75 / 80 - 1 / 5)
    communities_df = labels.groupBy("community").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_rows(communities_df, "nodes") == [
        (list(clique),) for clique in cliques
    ]
