"""Helpers for generating small synthetic corpora and comparing corpus jobs with reference SQL."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tests.comparing import sort_rows, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba ko ri mu ten sol va ne lor pi da gu".split()
_STOP_WORDS = "the of and to in a is it".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough that two sequences rarely share a shingle."""
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    def generate_sentence() -> str:
        sentence_words = [
            rng.choice([word, rng.choice(_STOP_WORDS)])
            for word in words(rng, rng.randint(6, 18))
        ]
        return " ".join(sentence_words).capitalize() + rng.choice([". ", ". ", ".\n"])

    return "".join(generate_sentence() for _ in range(num_sentences)).strip()


def generate_low_quality_text(rng: random.Random) -> str:
    """Generate all-caps text, a single repeated word, a keyword list, or symbol-heavy text."""
    random_words = words(rng, rng.randint(30, 90))
    return rng.choice(
        [
            "!! ".join(random_words).upper(),
            " ".join(random_words[:1] * 60),
            " | ".join(random_words),
            "### ".join(random_words),
        ]
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings", "conversations"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.execute(sql)
        assert df.columns == [column[0] for column in expected.description]
        assert collect_rows(df) == sort_rows(expected.fetchall())
