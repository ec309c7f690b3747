"""Gradient-boosted trees with calibrated probabilities, evaluated as a Spark expression.

The trees are oblivious: all nodes at a level share the same split, so a tree is a list of splits and a
table of leaf values. The whole model is therefore a literal that built-in functions can evaluate for each
array element, whereas a Spark ML model would require exploding the candidates and a shuffle to regroup them.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ludomart.functions.expressions import nested_lit, let


@dataclass(frozen=True)
class Sample:
    """Deduplicated rows of small non-negative integer features, with binary labels and occurrence counts as weights."""

    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> "Sample":
        return Sample(self.features[mask], self.labels[mask], self.weights[mask])


@dataclass(frozen=True)
class ObliviousTree:
    """A tree with one (feature, threshold) split per level. The split outcomes form the bits of the leaf index."""

    questions: list[tuple[int, int]]
    leaves: list[float]

    def margins(self, features: np.ndarray) -> np.ndarray:
        leaf_index = np.zeros(len(features), int)
        for feature, threshold in self.questions:
            leaf_index = 2 * leaf_index + (features[:, feature] > threshold)
        return np.array(self.leaves)[leaf_index]


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier that predicts `sigmoid(slope * margin + intercept)`, where margin is the sum of tree outputs."""

    trees: list[ObliviousTree]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: Sample,
        rounds: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Train the ensemble by Newton boosting on the logistic loss."""
        trees, margins = [], np.zeros(len(sample.labels))
        for _ in range(rounds):
            probs = _sigmoid(margins)
            neg_gradients = sample.weights * (sample.labels - probs)
            hessians = sample.weights * probs * (1 - probs)
            trees.append(
                _fit_tree(
                    sample.features, neg_gradients, hessians, depth, learning_rate
                )
            )
            margins += trees[-1].margins(sample.features)
        return cls(trees)

    def calibrated(self, sample: Sample) -> "BoostedTrees":
        """Return a copy with slope and intercept fitted on held-out rows, using Platt scaling with smoothed labels."""
        positives = sample.weights @ sample.labels
        negatives = sample.weights @ (1 - sample.labels)
        targets = np.where(
            sample.labels > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design_matrix = np.column_stack(
            [self._margins(sample.features), np.ones(len(targets))]
        )
        coefficients = np.zeros(2)
        for _ in range(50):
            probs = _sigmoid(design_matrix @ coefficients)
            hessian = design_matrix.T * (
                sample.weights * probs * (1 - probs)
            ) @ design_matrix + np.eye(2)
            coefficients += np.linalg.solve(
                hessian, design_matrix.T @ (sample.weights * (targets - probs))
            )
        return replace(
            self, slope=float(coefficients[0]), intercept=float(coefficients[1])
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Return the Spark expression equivalent to `probabilities` for a single feature array."""
        schema = "array<struct<questions: array<array<int>>, leaves: array<double>>>"
        trees = nested_lit([vars(tree) for tree in self.trees], schema)

        def compute_margin(feature_vector: Column) -> Column:
            def apply_split(leaf_index: Column, split: Column) -> Column:
                return 2 * leaf_index + (feature_vector[split[0]] > split[1]).cast(
                    "int"
                )

            def add_tree_output(acc: Column, tree: Column) -> Column:
                return (
                    acc
                    + tree["leaves"][
                        F.aggregate(tree["questions"], F.lit(0), apply_split)
                    ]
                )

            return F.aggregate(trees, F.lit(0.0), add_tree_output)

        return 1 / (
            1 + F.exp(-(self.slope * let(features, compute_margin) + self.intercept))
        )

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.margins(features) for tree in self.trees)


def _fit_tree(
    features: np.ndarray,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> ObliviousTree:
    """Grow a tree level by level, choosing the split with the highest second-order gain summed over all leaves."""
    candidate_splits = [
        (feature, int(value))
        for feature, column in enumerate(features.T)
        for value in np.unique(column)
    ]
    goes_right = features[:, [feature for feature, _ in candidate_splits]] > [
        threshold for _, threshold in candidate_splits
    ]
    splits = []
    leaf_index = np.zeros(len(features), int)
    for level in range(depth):
        leaf_masks = leaf_index == np.arange(2**level)[:, None]
        stats_by_leaf = np.stack([leaf_masks * neg_gradients, leaf_masks * hessians])
        right_sums = stats_by_leaf @ goes_right
        left_sums = stats_by_leaf.sum(axis=2, keepdims=True) - right_sums
        best_split = np.argmax(
            sum(
                grad_sum**2 / (hess_sum + 1)
                for grad_sum, hess_sum in (right_sums, left_sums)
            ).sum(axis=0)
        )
        splits.append(candidate_splits[best_split])
        leaf_index = 2 * leaf_index + goes_right[:, best_split]
    newton_steps = np.bincount(leaf_index, neg_gradients, 2**depth) / (
        np.bincount(leaf_index, hessians, 2**depth) + 1
    )
    return ObliviousTree(splits, (learning_rate * newton_steps).tolist())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
