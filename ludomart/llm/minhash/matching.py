"""Count signature collisions among the documents of one tile, and verify matches on the full shingle sets.

Uses prefix filtering: a document that must share t of its k terms with a match shares at least one of any
k - t + 1 terms. Only its shortest posting lists (the prefix) are therefore merged. The t - 1 longest are
skipped, and checked only for the candidates produced by the merge (Li, Lu and Lu, 2008). Documents already
known to be in the same connected component, i.e. with the same `label`, are also skipped.
"""

import numpy as np
import pyarrow as pa

from ludomart.llm.minhash.signatures import MinHash
from ludomart.llm.support.batches import list_array_to_matrix
from ludomart.llm.support.tiles import get_tile_side_indices


class _InvertedIndex:
    """Inverted index from signature terms to the right-side rows of a tile."""

    def __init__(self, tile: pa.Table, minhash: MinHash):
        self.left, right = get_tile_side_indices(tile)
        self._one_block = np.array_equal(self.left, right)
        self._signatures = list_array_to_matrix(tile["signature"])
        self._sizes = tile["n_shingles"].to_numpy()
        self._least_matches = minhash.least_matches()
        self._similarity = minhash.exact_similarity()
        self._prefix = minhash.coordinates - self._least_matches + 1
        terms = self._signatures[right].ravel()
        order = np.argsort(terms)
        self._posted, terms = np.repeat(right, minhash.coordinates)[order], terms[order]
        self._starts, self._ends = (
            np.searchsorted(terms, self._signatures, side) for side in ("left", "right")
        )

    def matches(self, row: int, labels: np.ndarray) -> np.ndarray:
        """Return right-side rows with a different label that meet the match threshold with `row`, most collisions first."""
        is_eligible = labels != labels[row]
        if self._one_block:
            is_eligible[row:] = False
        if not is_eligible.any():
            return np.flatnonzero(is_eligible)
        starts, ends = self._starts[row], self._ends[row]
        prefix_indices = np.argsort(ends - starts)[: self._prefix]
        has_prefix_term = np.zeros(len(labels), bool)
        for start, end in zip(
            starts[prefix_indices].tolist(), ends[prefix_indices].tolist()
        ):
            has_prefix_term[self._posted[start:end]] = True
        candidates = np.flatnonzero(has_prefix_term & is_eligible)

        sizes = self._sizes[candidates]
        query_size = self._sizes[row]
        threshold = self._similarity
        passes_size_filter = (
            np.minimum(sizes, query_size) * threshold.denominator
            >= np.maximum(sizes, query_size) * threshold.numerator
        )
        candidates = candidates[passes_size_filter]
        collisions = (self._signatures[candidates] == self._signatures[row]).sum(axis=1)
        return candidates[
            np.argsort(-collisions)[
                : np.count_nonzero(collisions >= self._least_matches)
            ]
        ]


def find_matching_blocks(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return (`id`, `partner`) for every block, other than the document's own `block`, that holds a signature match."""
    index = _InvertedIndex(tile, minhash)
    labels = tile["label"].to_numpy()
    blocks, block_indices = np.unique(tile["block"].to_numpy(), return_inverse=True)
    has_match = np.zeros((len(tile), len(blocks)), bool)
    for row in index.left:
        matches = index.matches(row, labels)
        matches = matches[block_indices[matches] != block_indices[row]]
        has_match[row, block_indices[matches]] = has_match[
            matches, block_indices[row]
        ] = True
    rows, matches = np.nonzero(has_match)
    return pa.table({"id": tile["id"].take(rows), "partner": blocks[matches]})


def verify_candidate_links(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify candidates by exact Jaccard similarity and map each merged `label` to `root`, the minimum connected label."""
    index = _InvertedIndex(tile, minhash)
    shingle_sets = list(minhash.shingle_sets(tile["text"].combine_chunks()))
    initial_labels = tile["label"].to_numpy()
    threshold = minhash.exact_similarity()
    labels = initial_labels.copy()
    for row in index.left:
        candidates = index.matches(row, labels)
        batch_size = 1
        # The top candidate usually passes, which makes it unnecessary to check the others with the same label.
        while len(candidates):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            intersection_sizes, union_sizes = _compute_intersection_union_sizes(
                shingle_sets[row], [shingle_sets[candidate] for candidate in batch]
            )
            verified_rows = batch[
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            ]
            if len(verified_rows):
                labels_to_merge = labels[[row, *verified_rows]]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                candidates = candidates[labels[candidates] != labels[row]]
    edges = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    return pa.table({"label": edges[0], "root": edges[1]})


def _compute_intersection_union_sizes(
    query_set: np.ndarray, candidate_sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the sorted `query_set` with each candidate set."""
    sizes = np.array([len(candidate) for candidate in candidate_sets])
    elements = np.concatenate(candidate_sets)
    in_query_set = (
        query_set[np.searchsorted(query_set, elements) % len(query_set)] == elements
    )
    intersection_sizes = np.add.reduceat(
        in_query_set, np.cumsum(sizes) - sizes, dtype=np.int64
    )
    return intersection_sizes, sizes + len(query_set) - intersection_sizes
