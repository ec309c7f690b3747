"""Tests for resampling sources to match target mixture weights."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ludomart.llm import jobs
from ludomart.llm.mixing import Mix, weights_by_source, round_robin_weights
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import get_physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def reference_mixing_targets(
    sizes: dict, weights: dict, total: float, max_repeats: float
) -> dict:
    capped_targets = {}
    while uncapped_sources := [
        source for source in sizes if source not in capped_targets
    ]:
        size_per_weight = (total - sum(capped_targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        over_cap = [
            source
            for source in uncapped_sources
            if size_per_weight * weights[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: size_per_weight * weights[source] for source in uncapped_sources
            }
        capped_targets |= {source: max_repeats * sizes[source] for source in over_cap}
    return capped_targets


def test_job_redistributes_excess_and_meets_targets_within_tolerance(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = jobs.source_mix(spark, sample_dir).join(documents, "doc_id").collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row.size == len(row.text.split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = reference_mixing_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert len(rows) == documents.count()
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.02)


def test_samples_have_fixed_size_and_follow_priorities_regardless_of_partitioning(
    spark,
):
    documents = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (id_, "hot" if id_ >= 1000 else "rare", "ten words " * 5)
            for id_ in range(9000)
        ],
    )
    weight = weights_by_source({"hot": 2000, "rare": 2500})
    priority = F.col("doc_id") % 2 * 2 + 1
    reports = [
        Mix.plan(df, weight, 0.5, priority=priority).report(df)
        for df in (documents, documents.repartition(7))
    ]
    copies = dict(collect_rows(reports[0], "doc_id", "copies"))
    assert collect_rows(reports[0]) == collect_rows(reports[1])
    assert Counter(copies[id_] for id_ in range(1000)) == {2: 500, 3: 500}
    assert Counter(copies[id_] for id_ in range(1000, 9000)) == {0: 6000, 1: 2000}
    assert sum(copies[id_] for id_ in range(1001, 9000, 2)) == pytest.approx(
        1500, rel=0.05
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    rng = random.Random(4)
    documents = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(id_, "web", "w " * int(rng.lognormvariate(4, 1) + 1)) for id_ in range(6000)],
    )
    report = Mix.plan(documents, F.lit(1), share=0.3).report(documents)
    sampling_rates = report.groupBy(F.col("size") > 55).agg(F.avg("copies"))
    assert [rate for _, rate in sampling_rates.collect()] == pytest.approx(
        [0.3, 0.3], abs=0.01
    )


def test_sample_size_is_exact_when_most_rows_are_duplicates(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = (
        [(0, "web", "a b c")] * 800
        + [(id_, "web", "a b c") for id_ in range(1, 201)]
        + [(None, None, "d")] * 3000
    )
    documents = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"place": F.lit(7), "position": F.create_map()}
    )
    mix = Mix.plan(documents, F.lit(1), share=1.5, max_repeats=2)
    row_counts = Counter(collect_rows(mix.report(documents), "size", "copies"))
    assert row_counts == {(3, 1): 500, (3, 2): 500, (1, 1): 1500, (1, 2): 1500}
    assert Counter(collect_rows(mix.take(documents), "source", "place")) == {
        ("web", 7): 1500,
        (None, 7): 4500,
    }


def test_handles_nulls_long_texts_duplicates_and_column_conflicts(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \n"),
        (3, "b", "x " * 300_000),
        (None, None, "y y"),
        *[(5, "é", "z")] * 2,
    ]
    documents = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: F.lit(7) for name in ("size", "copies", "origin")}
    )
    mix = Mix.plan(documents, round_robin_weights([5, 2, 1]), share=3, max_repeats=2)
    assert collect_rows(mix.report(documents)) == [
        (None, 2, 2, 4.0, 2, 4),
        (1, 0, 0, 0.0, 0, 0),
        (2, 0, 0, 0.0, 0, 0),
        (3, 300_000, 300_000, 600_000.0, 2, 600_000),
        *[(5, 1, 2, 4.0, 2, 2)] * 2,
    ]
    sampled_df = mix.take(documents)
    assert sampled_df.columns == documents.columns
    assert (
        collect_rows(sampled_df, "doc_id", "size")
        == [(None, 7)] * 2 + [(3, 7)] * 2 + [(5, 7)] * 4
    )
    assert "hashpartitioning" not in get_physical_plan(sampled_df)


def test_excludes_sources_without_positive_weight_and_handles_empty_input(spark):
    documents = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "a", "x"), (2, "b", "y"), (3, None, "z")]
    )
    assert (
        collect_rows(
            Mix.plan(documents, weights_by_source({"a": 1, "b": -1})).take(documents),
            "doc_id",
        )
        == [(1,)] * 3
    )
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert jobs.build_training_mix(empty_df).report(empty_df).isEmpty()
