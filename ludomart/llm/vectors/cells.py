"""Locality-sensitive filtering: random overlapping cells of the unit sphere that similar vectors likely share.

A cell is a pair of random directions, one from each of two codebooks (Becker, Ducas, Gama and Laarhoven,
2016), so millions of cells cost only thousands of inner products per vector. Each vector is assigned to the
few cells whose directions are most similar to it. The scheme is data-independent, so the recall holds for
every pair, even inside a dense cluster that k-means would split into many cells.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_NUM_TRIAL_PAIRS = 2000
_ROWS_PER_BATCH = 256
_MAX_DIRECTION_VALUES = 8_000_000


@dataclass(frozen=True)
class Cells:
    """Two codebooks of directions, with shape (2, dimensions, directions), and the number of cells per vector."""

    directions: np.ndarray
    memberships: int

    @classmethod
    def random(
        cls,
        num_cells: float,
        dimensions: int,
        threshold: float,
        recall: float,
        rng: np.random.Generator,
    ) -> "Cells":
        """Create about `num_cells` cells, tuned so pairs at cosine `threshold` collide with probability `recall`."""
        codebook_size = max(
            min(math.ceil(num_cells**0.5), _MAX_DIRECTION_VALUES // dimensions), 1
        )
        directions = rng.standard_normal((2, dimensions, codebook_size), np.float32)
        cells = cls(directions / np.linalg.norm(directions, axis=1, keepdims=True), 1)
        pairs = _sample_pairs_with_cosine(threshold, dimensions, rng)
        while (
            cells.memberships < codebook_size**2
            and cells._share_meeting(*pairs) < recall
        ):
            cells = replace(
                cells,
                memberships=min(math.ceil(cells.memberships * 1.15), codebook_size**2),
            )
        return cells

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the cells that each vector is assigned to."""
        batches = np.split(
            unit_vectors.astype(np.float32),
            range(_ROWS_PER_BATCH, len(unit_vectors), _ROWS_PER_BATCH),
        )
        return np.concatenate([self._of_strip(batch) for batch in batches])

    def _of_strip(self, unit_vectors: np.ndarray) -> np.ndarray:
        codebook_size = self.directions.shape[2]
        similarity = unit_vectors @ self.directions
        nearest = np.argsort(-similarity, axis=2)[:, :, : self.memberships]
        similarity = np.take_along_axis(similarity, nearest, axis=2)
        # Prune candidates: at least i * j - 1 other cells score as high as the one with direction ranks i and j.
        ranks = np.arange(1, nearest.shape[2] + 1)
        first, second = np.nonzero(np.outer(ranks, ranks) <= self.memberships)
        top_k = np.argsort(
            -(similarity[0][:, first] + similarity[1][:, second]), axis=1
        )[:, : self.memberships]
        return np.take_along_axis(
            nearest[0][:, first] * codebook_size + nearest[1][:, second], top_k, axis=1
        )

    def _share_meeting(self, left: np.ndarray, right: np.ndarray) -> float:
        cell_ids = np.sort(np.hstack([self.of(left), self.of(right)]), axis=1)
        return (cell_ids[:, 1:] == cell_ids[:, :-1]).any(axis=1).mean()


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero rows unchanged."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _sample_pairs_with_cosine(
    cosine: float, dimensions: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random pairs of unit vectors with the given cosine similarity."""
    left, orthogonal = rng.standard_normal((2, _NUM_TRIAL_PAIRS, dimensions))
    left = l2_normalize(left)
    orthogonal = l2_normalize(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    return left, cosine * left + math.sqrt(1 - cosine**2) * orthogonal
