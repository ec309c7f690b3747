"""Tests for the quality classifier. All prose and low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludomart.llm import jobs
from ludomart.llm.quality.classifier import NEUTRAL_SCORE, train_quality_model
from ludomart.llm.quality.features import extract_text_features
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    generate_low_quality_text,
    get_physical_plan,
    generate_prose,
)

TEXTS_SCHEMA = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on 60% prose and 40% low-quality text.

    A third of the prose is marked as trusted. The inputs also include nulls, duplicates and an unknown ID.
    """
    rng = random.Random(14)
    texts = [
        (
            generate_prose(rng, rng.randint(3, 20))
            if id_ < 1800
            else generate_low_quality_text(rng)
        )
        for id_ in range(3000)
    ]
    documents = make_df(
        spark,
        TEXTS_SCHEMA,
        [*enumerate(texts), (None, "no id"), (3000, None), (0, texts[0])],
    )
    trusted_df = make_df(
        spark, "doc_id bigint", [(id_,) for id_ in (*range(600), 0, None, -1)]
    )
    return train_quality_model(
        documents.withColumn("features", F.lit(1)), trusted_df, sample_size=1500
    )


def test_estimates_class_prior_and_classifies_unseen_texts(spark, model):
    rng = random.Random(15)
    unseen_df = make_df(
        spark,
        TEXTS_SCHEMA,
        [
            (
                id_,
                generate_prose(rng, 8) if id_ < 200 else generate_low_quality_text(rng),
            )
            for id_ in range(400)
        ],
    )
    assert model.prior == pytest.approx(0.6, abs=0.06)
    assert collect_rows(model.keep_good(unseen_df), "doc_id") == [
        (id_,) for id_ in range(200)
    ]
    assert "Exchange" not in get_physical_plan(model.keep_good(unseen_df))


def test_handles_edge_case_texts_duplicates_and_column_conflicts(spark, model):
    prose = generate_prose(random.Random(16), 10)
    rows = [
        (1, None),
        (2, ""),
        (3, prose),
        (3, prose),
        (None, prose),
        (4, prose + " SPAM!!" * 400_000),
    ]
    scored_df = model.score(
        make_df(spark, TEXTS_SCHEMA, rows).withColumn("score", F.lit("x"))
    )
    scores = dict(collect_rows(scored_df, "doc_id", "score"))
    assert scored_df.count() == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] and scores[3] == scores[None] > 0.5 > scores[4]


def test_keeps_all_documents_when_training_data_is_degenerate(spark):
    documents = make_df(spark, TEXTS_SCHEMA, [(1, "a"), (2, None)])
    empty_df = make_df(spark, TEXTS_SCHEMA, [])
    assert (
        collect_rows(train_quality_model(documents, empty_df).score(documents), "score")
        == [(NEUTRAL_SCORE,)] * 2
    )
    assert train_quality_model(empty_df, documents).keep_good(empty_df).isEmpty()
    assert train_quality_model(documents, documents).keep_good(documents).count() == 2


def test_features_are_independent_of_batching():
    texts = ["a a", "a", "", "a b c\na b c", " \n "]
    unbatched_features = np.vstack(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert (
        np.array_equal(extract_text_features(pa.array(texts)), unbatched_features)
        and not unbatched_features[2].any()
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = jobs.quality_scores(spark, sample_dir).where("held_out")
    recall_by_class = (
        held_out_df.join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
    )
    assert [recall >= 0.95 for _, recall in recall_by_class.collect()] == [True, True]
    assert held_out_df.join(
        jobs.get_trusted_documents(spark, sample_dir), "doc_id"
    ).isEmpty()
