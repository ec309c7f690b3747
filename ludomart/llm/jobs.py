"""Ready-to-run jobs, each applying one operator to a full table in a data directory (see `tables`).

When an operator's output is as large as the corpus, the job reports counts and SHA-256 digests instead,
which can be used to compare two runs or two implementations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.expressions import nested_lit
from ludomart.llm.bpe import Tokenizer, decode_tokens, encode_texts, pack_token_ids
from ludomart.llm.extraction.differencing import extract_main_text
from ludomart.llm.minhash.near_duplicates import find_near_duplicate_documents
from ludomart.llm.minhash.signatures import MinHash
from ludomart.llm.mixing import Mix, round_robin_weights
from ludomart.llm.pii.candidates import PII_TYPES
from ludomart.llm.pii.detector import Detector
from ludomart.llm.pii.examples import generate_synthetic_examples
from ludomart.llm.quality.classifier import (
    KEEP_THRESHOLD,
    QualityModel,
    build_training_examples,
)
from ludomart.llm.tables import read_table
from ludomart.llm.url_filter import UrlFilter
from ludomart.llm.vectors.near_duplicates import find_near_duplicate_vectors
from ludomart.llm.vectors.search import quantize, top_k
from ludomart.storage.scratch import materialize

URL_RULES = [
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page and return the allow/block verdict with the matching rule."""
    rules_df = spark.tvf.inline(
        nested_lit(
            URL_RULES, "array<struct<verdict: string, host: string, path: string>>"
        )
    )
    verdicts_df = UrlFilter.build(rules_df).judge(read_table(spark, data_dir, "pages"))
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    examples_df = build_training_examples(
        read_table(spark, data_dir, "documents"), get_trusted_documents(spark, data_dir)
    )
    score = QualityModel.fit(examples_df).score_features()
    scored_df = examples_df.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= KEEP_THRESHOLD).cast("int")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is a multiple of 100."""
    vectors_df = materialize(
        quantize(read_table(spark, data_dir, "embeddings"), scale=1024),
        "sparse-vectors",
    )
    neighbours_df = top_k(
        vectors_df.where(F.col("id") % 100 == 0), vectors_df, k=10, exclude_own_id=True
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return per-type counts and a digest of its base spans, plus all its spans."""
    detected_df = Detector.fit(generate_synthetic_examples(spark)).detect(
        read_table(spark, data_dir, "documents")
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detected_df.select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    tokenizer = Tokenizer.read(ranks_file)
    round_trip_df = decode_tokens(
        encode_texts(read_table(spark, data_dir, "documents"), tokenizer), tokenizer
    )
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that are connected by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words `build_training_mix` samples from each document, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    report_df = build_training_mix(documents).report(documents)
    return report_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "shared_lines", "furniture_lines"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are connected by a Jaccard similarity of at least 0.85 over five-word shingles."""
    return find_near_duplicate_documents(
        read_table(spark, data_dir, "documents"), MinHash(similarity=0.85)
    )


def get_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doc_id of each document that is labelled high quality and is not in the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .where((F.col("quality") == 1) & ~_is_held_out())
        .select("doc_id")
    )


def build_training_mix(documents: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus size, with round-robin source weights 5, 2, 1 and at most two epochs per source."""
    return Mix.plan(documents, round_robin_weights([5, 2, 1]), share=1.5, max_repeats=2)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
