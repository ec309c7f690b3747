"""End-to-end tests for the corpus pipeline stages. All documents and addresses are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ludomart.llm.bpe import Tokenizer
from ludomart.storage.scratch import materialize
from tests.builders import make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_low_quality_text, generate_prose

GOOD = range(400)
JUNK = range(400, 480)
EXACT_COPY = 500
NEAR_COPY = 501
PERSONAL = 502


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(20)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {id_: generate_prose(rng, rng.randint(5, 25)) for id_ in GOOD} | {
        id_: generate_low_quality_text(rng) for id_ in JUNK
    }
    texts |= {
        EXACT_COPY: texts[1],
        NEAR_COPY: texts[2] + " The end.",
        503: None,
        504: "",
        None: generate_prose(rng, 12),
    }
    texts[PERSONAL] = f"{generate_prose(rng, 20)} Write to jo@mail.example.com today."
    rows = [
        (id_, text, None, f"s{id_ % 4}" if id_ else None, len(text or ""))
        for id_, text in texts.items()
    ]
    documents = make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[3]]).withColumns(
        {"score": F.lit("x"), "id": F.lit(0)}
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(id_, int(id_ in GOOD)) for id_ in range(0, 480, 2)] + [(1, None)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def collect_stage_outputs(spark, documents, data_dir: str) -> list[list]:
    input_dtypes, outputs = documents.dtypes, []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert documents.dtypes == input_dtypes
        documents = materialize(stage(spark, documents, data_dir), name)
        outputs.append(documents.collect())
    return outputs


def test_stages_filter_deduplicate_redact_mix_and_tokenize(spark, corpus_dir):
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    filtered, deduplicated, redacted, mixed, tokenized = collect_stage_outputs(
        spark, documents, corpus_dir
    )

    def count_ids(rows: list) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert set(count_ids(filtered)) - {503, 504} == {
        *GOOD,
        EXACT_COPY,
        NEAR_COPY,
        PERSONAL,
        None,
    }
    assert count_ids(filtered) - count_ids(deduplicated) == {
        EXACT_COPY: 1,
        NEAR_COPY: 1,
        3: 1,
    }
    (changed_row,) = {row for row in redacted if row.text} - set(deduplicated)
    assert changed_row.text.endswith(
        "Write to <EMAIL> today."
    ) and changed_row.n_chars == len(changed_row.text)
    word_counts = [
        sum(len((row.text or "").split()) for row in rows) for rows in (redacted, mixed)
    ]
    assert set(mixed) <= set(redacted) and set(count_ids(mixed).values()) == {1, 2}
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    decoded = Tokenizer.read().decode(
        pa.array([row.token_ids for row in tokenized], pa.list_(pa.int32()))
    )
    assert sorted(decoded.to_pylist()) == sorted(row.text.encode() for row in mixed)
    assert count_ids(corpus_pipeline.run(spark, corpus_dir).collect()) == count_ids(
        tokenized
    )


def test_empty_input_returns_empty_result_at_every_stage(spark, corpus_dir):
    assert (
        collect_stage_outputs(spark, make_df(spark, DOCUMENTS_SCHEMA, []), corpus_dir)
        == [[]] * 5
    )
