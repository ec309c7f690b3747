"""Near-duplicate detection for embeddings, based on a cosine similarity threshold.

1. Deduplicate identical vectors, then quantize each one to binary codes and assign it to cells.
2. Generate candidate pairs within each cell using only the codes. A pair is a candidate if its confidence
   bound reaches the threshold, which prunes most vectors. Each pair counts only in its lowest shared cell.
3. Join the full vectors back in and verify the candidate pairs in double precision.

Tasks emit a link count and one edge per vector rather than all pairs. Skewed cells are split across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ludomart.llm.support.batches import (
    list_array_to_matrix,
    limit_batch_bytes,
    matrix_to_list_array,
)
from ludomart.llm.support.tiles import (
    TILE_COLUMNS,
    replicate_to_tiles,
    get_tile_side_indices,
)
from ludomart.llm.vectors.cells import Cells, l2_normalize
from ludomart.llm.vectors.codes import Quantizer, Restored
from ludomart.llm.vectors.rows import prepare_vectors
from ludomart.operators.components import connected_components_from_edges
from ludomart.operators.skew import materialize_lookup
from ludomart.session import get_full_parallelism
from ludomart.storage.scratch import materialize, materialize_result

MAX_DIMENSIONS = 8192

_ENCODED_SCHEMA = "id long, cells array<long>, code_0 binary, factor_0 float, code_1 binary, factor_1 float"
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters that trade recall against search cost.

    Attributes:
        recall: Probability that a pair exactly at the threshold shares a cell; higher for more similar pairs.
        deviations: Width of the confidence bound used to filter candidates, in standard deviations.
        code_bits: Minimum code length in bits. Codes always have at least one bit per dimension.
        vectors_per_cell: Number of vectors per cell, used to derive the cell count.
        block_size: Approximate maximum number of vectors on each side of a task's comparison.
        seed: Random seed for the cells and quantizers.
    """

    recall: float = 0.995
    deviations: float = 4.5
    code_bits: int = 256
    vectors_per_cell: int = 128
    block_size: int = 4096
    seed: int = 0


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return one row per id with `n_links`, `component_id` (the minimum id in its component) and `kept`.

    Pairs are linked only if their cosine similarity is at least `threshold`. Identical vectors are always
    linked. Vectors that are null, empty or all zeros, or contain a null or non-finite element, are never
    linked. Shorter vectors are zero-padded. Rows with a null id are dropped, and duplicate ids keep their
    minimum vector. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def compute_groups() -> DataFrame:
        vectors_df = materialize(
            prepare_vectors(df, id_column, vector_column), "vectors"
        )
        distinct_df = vectors_df.where(F.exists("vector", lambda x: x != 0)).groupBy(
            "vector"
        )
        distinct_df = materialize(
            distinct_df.agg(F.min("id").alias("id"), F.count("*").alias("copies")),
            "distinct-vectors",
        )
        links_df = materialize(
            _find_links(distinct_df, threshold, settings), "vector-links"
        )
        link_counts_df = links_df.groupBy(F.col("id").alias("node")).agg(
            F.sum("links").alias("links")
        )
        components_df = materialize_lookup(
            link_counts_df.join(
                connected_components_from_edges(links_df.select("id", "root")), "node"
            ),
            "linked-vectors",
        )
        exact_duplicates_df = materialize_lookup(
            distinct_df.where("copies > 1").withColumnRenamed("id", "node"),
            "repeated-vectors",
        )
        component_id = F.coalesce("component", "node")
        return (
            vectors_df.join(exact_duplicates_df, "vector", "left")
            .withColumn("node", F.coalesce("node", "id"))
            .join(components_df, "node", "left")
            .select(
                F.col("id").alias(id_column),
                (
                    F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))
                ).alias("n_links"),
                component_id.alias("component_id"),
                (F.col("id") == component_id).alias("kept"),
            )
        )

    limit_batch_bytes(df.sparkSession)
    return materialize_result(df.sparkSession, "vector-groups", compute_groups)


def _find_links(
    distinct_df: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return edges from `id` to a connected `root`, with a `links` count. An id may appear in multiple rows."""
    num_vectors, dimensions = distinct_df.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"every task needs the rotations, so vectors may have {MAX_DIMENSIONS} dimensions at most"
        )
    rng = np.random.default_rng(settings.seed)
    index = _VectorIndex(
        dimensions,
        threshold,
        settings.deviations,
        Cells.random(
            num_vectors / settings.vectors_per_cell,
            dimensions,
            threshold,
            settings.recall,
            rng,
        ),
        tuple(Quantizer.random(dimensions, settings.code_bits, rng) for _ in range(2)),
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        return df.repartition(
            get_full_parallelism(df.sparkSession), "cell", *TILE_COLUMNS
        ).groupBy("cell", *TILE_COLUMNS)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return index.screen(tile)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return index.confirm(tile)

    encoded_df = distinct_df.select("id", "vector").mapInArrow(
        lambda batches: map(index.encode, batches), _ENCODED_SCHEMA
    )
    entries_df = materialize(encoded_df, "vector-codes").withColumn(
        "cell", F.explode("cells")
    )
    entries_df = replicate_to_tiles(entries_df, "cell", settings.block_size)
    candidates_df = group_by_tile(entries_df).applyInArrow(
        filter_candidates, entries_df.schema
    )
    return group_by_tile(candidates_df.join(distinct_df, "id")).applyInArrow(
        verify_candidates, "id long, root long, links long"
    )


@dataclass(frozen=True)
class _VectorIndex:
    """Index state that tasks use to encode vectors and compare them within a tile."""

    dimensions: int
    threshold: float
    deviations: float
    cells: Cells
    quantizers: tuple[Quantizer, ...]

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = l2_normalize(self._vectors(batch))
        columns = {
            "id": batch["id"],
            "cells": matrix_to_list_array(self.cells.of(unit_vectors)),
        }
        for side, quantizer in enumerate(self.quantizers):
            codes, factors = quantizer.encode(unit_vectors)
            columns |= {
                f"code_{side}": pa.array(map(bytes, codes), pa.binary()),
                f"factor_{side}": factors,
            }
        return pa.record_batch(columns)

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows that belong to a candidate pair, i.e. one the binary codes cannot rule out."""
        is_candidate = np.zeros(len(tile), bool)
        for left, right, _ in self._doubtful_pairs(tile):
            is_candidate[left] = is_candidate[right] = True
        return tile.filter(is_candidate)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact cosine similarity and return each linked vector's `root` and `links` count."""
        vectors = self._vectors(tile)
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right, candidate_mask in self._doubtful_pairs(tile):
            similarities = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            link_mask = candidate_mask & (similarities >= self.threshold)
            link_counts[left] += link_mask @ copies[right]
            link_counts[right] += copies[left] @ link_mask
            for row, neighbour_mask in zip(left, link_mask):
                roots_to_merge = np.zeros(len(tile), bool)
                roots_to_merge[roots[right[neighbour_mask]]] = True
                roots[roots_to_merge[roots]] = roots[row]
        return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
            link_counts > 0
        )

    def _doubtful_pairs(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of left row indices, right row indices and a boolean mask of their candidate pairs."""
        left, right = get_tile_side_indices(tile)
        if not len(left) or not len(right):
            return
        decoded_left = self._restore(tile.take(left), 0)
        decoded_right = self._restore(tile.take(right), 1)
        cells = list_array_to_matrix(tile["cells"])
        current_cell = tile["cell"][0].as_py()
        is_diagonal_tile = left[0] == right[0]
        for start in range(0, len(left), _ROWS_PER_BATCH):
            batch_slice = slice(start, start + _ROWS_PER_BATCH)
            mask = self.quantizers[0].may_reach(
                decoded_left[batch_slice],
                decoded_right,
                self.threshold,
                self.deviations,
            )
            rows, columns, mask = _drop_empty_rows_and_columns(
                left[batch_slice],
                right,
                np.triu(mask, start + 1) if is_diagonal_tile else mask,
            )
            rows, columns, mask = _drop_empty_rows_and_columns(
                rows,
                columns,
                mask & ~_share_cell_below(cells[rows], cells[columns], current_cell),
            )
            if len(rows):
                yield rows, columns, mask

    def _restore(self, table: pa.Table, side: int) -> Restored:
        codes = np.frombuffer(
            b"".join(table[f"code_{side}"].to_numpy()), np.uint8
        ).reshape(len(table), -1)
        return self.quantizers[side].restore(codes, table[f"factor_{side}"].to_numpy())

    def _vectors(self, table: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the vectors as float64, each scaled by a power of two to prevent overflow when squared."""
        vectors = list_array_to_matrix(table["vector"], self.dimensions).astype(
            np.float64
        )
        return np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _drop_empty_rows_and_columns(
    rows: np.ndarray, columns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the all-false rows and columns from a boolean matrix and its labels."""
    nonempty_rows = mask.any(axis=1)
    nonempty_columns = mask.any(axis=0)
    return (
        rows[nonempty_rows],
        columns[nonempty_columns],
        mask[nonempty_rows][:, nonempty_columns],
    )


def _share_cell_below(
    left_cells: np.ndarray, right_cells: np.ndarray, limit: int
) -> np.ndarray:
    """Return a mask of the (left, right) vector pairs that share a cell whose id is less than `limit`."""
    shared_cells = np.intersect1d(left_cells[left_cells < limit], right_cells)

    def build_membership_matrix(cells: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(np.isin(cells, shared_cells))
        matrix = np.zeros((len(cells), len(shared_cells)), np.float32)
        matrix[rows, np.searchsorted(shared_cells, cells[rows, columns])] = 1
        return matrix

    return (
        build_membership_matrix(left_cells) @ build_membership_matrix(right_cells).T > 0
    )
