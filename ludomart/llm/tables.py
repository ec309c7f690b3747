"""Read corpus tables from a data directory, where each is a Parquet file or directory named `<table>.parquet`.

- `documents`: doc_id, text, lang, source, n_chars.
- `labels`: doc_id and quality (0 or 1), for a subset of the documents.
- `pages`: page_id, url, html.
- `embeddings`: vec_id, embedding.
- `conversations`: conv_id, turn, role, text.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
