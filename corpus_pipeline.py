"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but
the last preserve the input schema, including extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.llm.bpe import Tokenizer, encode_texts
from ludomart.llm.jobs import build_training_mix, get_trusted_documents
from ludomart.llm.minhash.near_duplicates import drop_near_duplicates
from ludomart.llm.minhash.signatures import MinHash
from ludomart.llm.pii.detector import Detector
from ludomart.llm.pii.examples import generate_synthetic_examples
from ludomart.llm.quality.classifier import train_quality_model
from ludomart.llm.tables import read_table
from ludomart.storage.scratch import materialize, materialize_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. If there are no positive labels, keep all documents.

    Null text is scored as an empty string, and rows with identical text get the same prediction.
    """
    return train_quality_model(docs, get_trusted_documents(spark, sf_dir)).keep_good(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the lowest id in each cluster.

    Duplicate rows are reduced to one. Documents with no words or a null id are never matched and are kept.
    """
    return drop_near_duplicates(docs, MinHash(similarity=0.8, shingle_words=5))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null text stays null."""
    redacted_df = Detector.fit(generate_synthetic_examples(spark)).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, emitting each one zero to two times.

    A null source is treated as a regular source, and documents with no words are dropped. Duplicate rows
    tie in the sampling order; if only some of them fit in a sample, exactly that many are selected.
    """
    return build_training_mix(docs).take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids` and `n_tokens` per row, verifying the ids by decoding them.

    Null or empty text yields no tokens, and duplicate rows are preserved.
    """
    encoded_df = encode_texts(docs, Tokenizer.read(), verify=True)
    return encoded_df.select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
    )


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each as Parquet in the shared scratch directory."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in PIPELINE_STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return PIPELINE_STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, PIPELINE_STAGES[-1][0], run_stages)
