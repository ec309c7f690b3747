"""Compute shingle sets, their MinHash signatures, and the match threshold for candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from ludomart.llm.support.batches import Parts, iter_chunks, matrix_to_list_array

SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: array<long>>"

_SHINGLE_BATCH_SIZE = 2048
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Parameters and signature computation for MinHash near-duplicate detection.

    Two documents are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `similarity`. The false negative rate for a pair exactly at that threshold is at most `miss_rate`.
    Increasing `coordinates` does not change that bound, but sends fewer false positives to exact verification.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        if self.least_matches() < 1:
            raise ValueError(
                "so low a similarity needs more coordinates or a higher miss rate"
            )

    def least_matches(self) -> int:
        """Return the match threshold: the minimum number of equal coordinates for a pair to be verified."""
        n, p = self.coordinates, self.similarity
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def exact_similarity(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes. A non-empty text shorter than a shingle yields one."""
        for chunk in iter_chunks(texts):
            words = Parts.words(chunk)
            padding = self.shingle_words - 1
            vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
            word_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
            )
            # Zero-pad after each text so that no shingle spans two texts.
            padded_hashes = np.zeros(
                len(words.codes) + padding * (len(chunk) + 1), np.uint64
            )
            padded_hashes[np.arange(len(words.codes)) + padding * words.owners] = (
                word_hashes[words.codes]
            )
            shingles = np.zeros(len(padded_hashes) - padding, np.uint64)
            for offset in range(self.shingle_words):
                shingles += padded_hashes[offset : offset + len(shingles)]
                shingles *= _GOLDEN_RATIO
                shingles ^= shingles >> np.uint64(32)
            start = 0
            for word_count in words.per_text.tolist():
                yield _sorted_distinct(
                    shingles[
                        start : start + max(word_count - padding, min(word_count, 1))
                    ]
                )
                start += word_count + padding

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set digest and signature, as `SKETCH_SCHEMA`.

        Each signature element is a *term*: a coordinate and its minimum hash value, packed into one integer.
        """
        # Multiplying by an odd number permutes 64-bit integers.
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=(self.coordinates, 1), dtype=np.uint64
            )
            | 1
        )
        min_hashes = np.full(
            (len(texts), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        sizes, digests = [], []
        for row_min_hashes, shingles in zip(min_hashes, self.shingle_sets(texts)):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row_min_hashes,
                    (multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=row_min_hashes,
                )
        terms = min_hashes * np.uint64(self.coordinates) + np.arange(
            self.coordinates, dtype=np.uint64
        )
        fields = [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            matrix_to_list_array(terms.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "signature"])


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values, like `np.unique` but much faster for short arrays."""
    values = np.sort(values)
    is_first_occurrence = np.ones(len(values), bool)
    is_first_occurrence[1:] = values[1:] != values[:-1]
    return values[is_first_occurrence]
