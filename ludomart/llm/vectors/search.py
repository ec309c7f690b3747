"""Exact top-k search by integer inner product, using term-at-a-time scoring.

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. For each
(shard, block) pair, a task builds an inverted index of the shard. Each query accumulates the weighted
postings of its terms into a dense score array, and partition-based selection picks the top k. Spark then
merges the per-shard results. Nothing is pruned, so the result is exact.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludomart.llm.vectors.rows import prepare_vectors
from ludomart.session import get_full_parallelism

POSTINGS_PER_BLOCK = 500_000

_INT64_INFO = np.iinfo(np.int64)
_ALL_ROWS = slice(None)


def quantize(
    df: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors to sparse rows of `id`, `terms` and `weights`, with weight floor(scale * element).

    Rows are dropped if the id or vector is null, or the vector contains a null or non-finite element.
    Duplicate ids keep their minimum vector. Other columns are ignored.
    """
    weights = F.transform("vector", lambda x: F.floor(x.cast("double") * float(scale)))
    terms = F.transform("dense", lambda weight, term: F.when(weight != 0, term))
    return (
        prepare_vectors(df, id_column, vector_column)
        .where(F.col("vector").isNotNull())
        .select("id", weights.alias("dense"))
        .select(
            "id",
            F.array_compact(terms).alias("terms"),
            F.array_remove("dense", 0).alias("weights"),
        )
    )


def top_k(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int = 10,
    exclude_own_id: bool = False,
    postings_per_block: int = POSTINGS_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` highest-scoring corpus rows per query as `query_id`, `rank`, `id` and `score`.

    Both inputs must have unique integer `id`s, and integer arrays of distinct `terms` and their `weights`.
    Missing terms have weight 0, so rows may differ in length and an empty row scores 0. Ties are broken
    by ascending id, and scores are clamped to the int64 range. The result is empty if either input is.
    Both inputs are scanned twice, so materialize them first if they are expensive to compute.
    """
    queries_df, corpus_df = (
        df.select(F.col("id").cast("long"), "terms", "weights")
        for df in (queries_df, corpus_df)
    )
    bucket_counts = {
        "block": _count_required_blocks(queries_df, postings_per_block),
        "shard": _count_required_blocks(corpus_df, postings_per_block),
    }

    def partition_and_replicate(df: DataFrame, hash_column: str, replica_column: str):
        return (
            df.withColumn(hash_column, F.pmod(F.hash("id"), bucket_counts[hash_column]))
            .withColumn(
                replica_column,
                F.explode(
                    F.sequence(F.lit(0), F.lit(bucket_counts[replica_column] - 1))
                ),
            )
            .repartition(get_full_parallelism(df.sparkSession), *bucket_counts)
            .groupBy(*bucket_counts)
        )

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, exclude_own_id)

    cogrouped = partition_and_replicate(queries_df, "block", "shard").cogroup(
        partition_and_replicate(corpus_df, "shard", "block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        cogrouped.applyInArrow(search, "query_id long, id long, score long")
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .where(F.col("rank") <= k)
    )


def _count_required_blocks(df: DataFrame, postings_per_block: int) -> int:
    (num_postings,) = df.agg(F.sum(F.size("terms") + 1)).first()
    return max(math.ceil((num_postings or 0) / postings_per_block), 1)


@dataclass(frozen=True)
class _InvertedShard:
    """Inverted index of a shard. `postings` maps each term to (positions in `ids`, weights); `ids` is ascending."""

    ids: np.ndarray
    postings: dict[int, tuple[np.ndarray | slice, np.ndarray]]
    largest_weight: int

    @classmethod
    def of(cls, shard: pa.Table) -> "_InvertedShard":
        shard = shard.sort_by("id").combine_chunks()
        terms = pc.list_flatten(shard["terms"]).to_numpy()
        weights = pc.list_flatten(shard["weights"]).to_numpy().astype(np.int64)
        row_indices = pc.list_parent_indices(shard["terms"]).to_numpy()
        sort_order = np.argsort(terms, kind="stable")
        unique_terms, offsets = np.unique(terms[sort_order], return_index=True)
        postings = {}
        for term, posting_indices in zip(
            unique_terms.tolist(), np.split(sort_order, offsets[1:])
        ):
            if 4 * len(posting_indices) < len(shard):
                postings[term] = row_indices[posting_indices], weights[posting_indices]
            else:
                # Posting lists that cover much of the shard are faster to accumulate as dense arrays.
                dense_weights = np.zeros(len(shard), np.int64)
                dense_weights[row_indices[posting_indices]] = weights[posting_indices]
                postings[term] = _ALL_ROWS, dense_weights
        max_abs_weight = max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
        return cls(shard["id"].to_numpy(), postings, max_abs_weight)

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        """Compute a query's inner product with every row, using Python integers if int64 could overflow."""
        fits_int64 = sum(map(abs, weights)) * self.largest_weight <= _INT64_INFO.max
        scores = np.zeros(len(self.ids), np.int64 if fits_int64 else object)
        for term, weight in zip(terms, weights):
            if term in self.postings:
                row_indices, posting_weights = self.postings[term]
                scores[row_indices] += (
                    posting_weights.astype(scores.dtype, copy=False) * weight
                )
        return (
            scores
            if fits_int64
            else scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(shard) and k > 0:
        index = _InvertedShard.of(shard)
        for query in query_block.to_pylist():
            scores = index.scores(query["terms"], query["weights"])
            top_indices = _top_k_indices(scores, k + exclude_own_id)
            if exclude_own_id:
                top_indices = top_indices[index.ids[top_indices] != query["id"]]
            results.append(
                np.stack(
                    [
                        np.full(len(top_indices), query["id"]),
                        index.ids[top_indices],
                        scores[top_indices],
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "id", "score"]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, unordered, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    higher_indices = np.flatnonzero(scores > kth_score)
    return np.concatenate(
        [higher_indices, np.flatnonzero(scores == kth_score)[: k - len(higher_indices)]]
    )
