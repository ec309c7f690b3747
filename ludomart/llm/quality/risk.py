"""A linear scorer and the risk estimators that train it from positive and unlabelled (PU) examples.

Unlabelled data is a mixture: a fraction `prior` follows the positive distribution and the rest is negative.
The negative risk can therefore be estimated without negative labels, as the loss of classifying all unlabelled
data as negative minus `prior` times that loss on the positives. Overfitting drives this estimate below zero,
in which case training switches to gradient ascent on it (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

_NUM_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
_MIN_FEATURE_SCALE = 0.02
# Weights decay towards this value instead of 0, so any deviation is slightly penalized unless the data says otherwise.
_DEFAULT_WEIGHT = -0.2


@dataclass(frozen=True)
class Scorer:
    """A linear model over each feature's deviation above and below its median among the positives.

    Deviation weights are never positive, so extreme values cannot give an out-of-distribution text a high score.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, a row-wise sum gives the same result however the rows are batched.
        return _sigmoid((self.design(features) * self.weights).sum(axis=1))

    def design(self, features: np.ndarray) -> np.ndarray:
        deviation = np.arcsinh(
            (features.astype(np.float64) - self.centre) / self.spread
        )
        return np.column_stack(
            [
                np.ones(len(features)),
                np.maximum(deviation, 0),
                np.maximum(-deviation, 0),
            ]
        )


def fit_pu_logistic_regression(positives: np.ndarray, unlabelled: np.ndarray) -> Scorer:
    """Fit a positive-versus-unlabelled logistic regression, which ranks texts correctly without a class prior."""
    scale = np.maximum(3 * positives.std(axis=0), _MIN_FEATURE_SCALE)
    scorer = Scorer(
        np.median(positives, axis=0), scale, np.zeros(2 * positives.shape[1] + 1)
    )
    x_pos = scorer.design(positives)
    x_unl = scorer.design(unlabelled)

    def gradient(weights: np.ndarray) -> np.ndarray:
        return _sigmoid(x_unl @ weights) @ x_unl / len(x_unl) - _sigmoid(
            -(x_pos @ weights)
        ) @ x_pos / len(x_pos)

    return replace(scorer, weights=_minimize_with_adam(gradient, scorer.weights))


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from both PU score histograms (Garg et al., 2021).

    Above a threshold that no negative reaches, the prior equals the ratio of the two tail probabilities. Any other
    threshold overestimates it, so the one with the lowest upper confidence bound is used.
    """
    tails = [
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    ]
    positive_tail, unlabelled_tail = (tail[tails[0] > 0] for tail in tails)
    margin = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1))


def fit_non_negative_risk(
    initial_scorer: Scorer, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> Scorer:
    """Minimize prior * positive risk + max(0, estimated negative risk), using the sigmoid loss."""
    x_pos = initial_scorer.design(positives)
    x_unl = initial_scorer.design(unlabelled)

    def mean_score_and_gradient(
        design_matrix: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = _sigmoid(design_matrix @ weights)
        return scores.mean(), scores * (1 - scores) @ design_matrix / len(design_matrix)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_score, positive_grad = mean_score_and_gradient(x_pos, weights)
        unlabelled_score, unlabelled_grad = mean_score_and_gradient(x_unl, weights)
        negative_grad = unlabelled_grad - prior * positive_grad
        return (
            negative_grad - prior * positive_grad
            if unlabelled_score >= prior * positive_score
            else -negative_grad
        )

    return replace(
        initial_scorer, weights=_minimize_with_adam(gradient, initial_scorer.weights)
    )


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run Adam with linear learning rate decay. All weights except the intercept are regularized and capped at 0."""
    weight_decay = np.full(len(weights), _WEIGHT_DECAY)
    upper_bound = np.zeros(len(weights))
    weight_decay[0], upper_bound[0] = 0, np.inf
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _NUM_STEPS + 1):
        grad = gradient_fn(weights) + weight_decay * (weights - _DEFAULT_WEIGHT)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-9)
        )
        weights = np.minimum(
            weights - _LEARNING_RATE * (1 - step / _NUM_STEPS) * direction, upper_bound
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
