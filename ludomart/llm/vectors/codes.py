"""Binary quantization of unit vectors for unbiased inner product estimation (Gao and Long, 2024).

A vector x is randomly rotated and only its sign bits are kept. If s is the unit vector of those signs,
the stored *correction factor* is <s, x>, and s / <s, x> equals x plus an error with a uniformly random
direction orthogonal to x and a squared norm of 1 / factor**2 - 1. Every vector is encoded under two
independent rotations, so the product of one vector's first code and another's second code is an
unbiased estimate with known variance that requires neither full-precision vector.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Restored:
    """Vectors reconstructed from their codes and correction factors, with each one's squared reconstruction error."""

    vectors: np.ndarray
    errors: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> "Restored":
        return Restored(self.vectors[rows], self.errors[rows])

    def estimates(self, other: "Restored") -> np.ndarray:
        """Estimate all pairwise inner products with `other`, which must come from an independent rotation."""
        return self.vectors @ other.vectors.T


@dataclass(frozen=True)
class Quantizer:
    """A binary quantizer based on one random rotation. Vectors are zero-padded to the number of bits in a code."""

    rotation: np.ndarray

    @classmethod
    def random(
        cls, dimensions: int, num_bits: int, rng: np.random.Generator
    ) -> "Quantizer":
        q, r = np.linalg.qr(
            rng.standard_normal((max(num_bits, dimensions), dimensions))
        )
        return cls((q * np.sign(np.diag(r))).T.astype(np.float32))

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and the correction factor of each unit vector."""
        rotated = unit_vectors.astype(np.float32) @ self.rotation
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / np.float32(rotated.shape[1] ** 0.5)

    def restore(self, codes: np.ndarray, factors: np.ndarray) -> Restored:
        num_bits = self.rotation.shape[1]
        signs = np.unpackbits(codes, axis=1, count=num_bits).astype(np.float32) * 2 - 1
        vectors = (
            signs @ self.rotation.T / (factors[:, None] * np.float32(num_bits**0.5))
        )
        return Restored(vectors, np.maximum(1 / factors**2 - 1, 0))

    def may_reach(
        self, left: Restored, right: Restored, threshold: float, num_std_devs: float
    ) -> np.ndarray:
        """Return a mask of the pairs whose inner product has an upper confidence bound of at least `threshold`.

        The bound uses the variance of a pair exactly at the threshold, which is the maximum for pairs at or above it.
        """
        dimensions, num_bits = self.rotation.shape
        max_right_error = right.errors.max(initial=0)
        variance = (left.errors + max_right_error) * (1 - threshold**2) / (num_bits - 1)
        variance += left.errors * max_right_error * dimensions / (num_bits - 1) ** 2
        return (
            left.estimates(right)
            >= (threshold - num_std_devs * np.sqrt(variance))[:, None]
        )
