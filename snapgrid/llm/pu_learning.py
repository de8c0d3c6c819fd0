"""Positive-unlabelled (PU) learning with a non-negative risk estimator.

Unlabelled data contains both classes, with a known fraction of positives, the class *prior*. The
risk on negatives is therefore the risk on unlabelled data minus the prior times that on positives.
A flexible model can push this estimate below zero by overfitting the positives, in which case
training switches to gradient ascent on the estimate.
See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from snapgrid.llm.arrays import segment_ids, sums

_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class PuExamples:
    """Distinct feature sets, with counts of positive and unlabelled examples for each."""

    features: np.ndarray
    bounds: np.ndarray
    positive: np.ndarray
    unlabelled: np.ndarray


@dataclass(frozen=True)
class NonNegativePuLearner:
    """Fits a linear classifier with non-negative feature weights.

    The L1 penalty per unit of weight equals the loss of ``l1`` misclassified positives, so
    redundant features get zero weight.
    """

    steps: int = 600
    rate: float = 0.1
    l1: float = 0.03

    def fit(
        self, examples: PuExamples, feature_count: int, prior: float
    ) -> tuple[np.ndarray, float]:
        """Minimise the sigmoid loss with full-batch Adam and return the weights and bias."""
        example_ids = segment_ids(examples.bounds)
        # The last parameter is the bias, which starts at the prior's log-odds and is not penalised.
        theta = np.append(np.zeros(feature_count), np.log(prior / (1 - prior)))
        first_moment = np.zeros_like(theta)
        second_moment = np.zeros_like(theta)
        weight_per_positive = prior / examples.positive.sum()
        for step in range(1, self.steps + 1):
            margins = sums(theta[examples.features], examples.bounds) + theta[-1]
            margin_grads = (
                compute_risk_gradient(margins, examples, prior) / weight_per_positive
            )
            feature_grads = np.bincount(
                examples.features, margin_grads[example_ids], feature_count
            )
            gradient = np.append(feature_grads + self.l1, margin_grads.sum())
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
            # An epsilon of one example's weight makes rare features update slower than common ones.
            theta -= (
                self.rate
                * first_moment
                / (np.sqrt(second_moment / (1 - _SQUARE_MOMENTUM**step)) + 1)
            )
            np.maximum(theta[:-1], 0, out=theta[:-1])
        return theta[:-1], float(theta[-1])


def compute_risks(
    margins: np.ndarray, examples: PuExamples, prior: float
) -> tuple[float, float]:
    """Return the sigmoid risk on positives and the uncorrected risk estimate on negatives."""
    pos_weights, neg_weights = _compute_sample_weights(examples, prior)
    scores = sigmoid(margins)
    return float(pos_weights @ (1 - scores)), float(neg_weights @ scores)


def compute_risk_gradient(
    margins: np.ndarray, examples: PuExamples, prior: float
) -> np.ndarray:
    """Return the gradient of the risk with respect to the margins.

    If the estimated risk on negatives is below zero, return its negated gradient instead.
    """
    pos_weights, neg_weights = _compute_sample_weights(examples, prior)
    scores = sigmoid(margins)
    score_grads = (
        neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights
    )
    return score_grads * scores * (1 - scores)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Map margins to scores between 0 and 1, without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_sample_weights(
    examples: PuExamples, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    pos_weights = prior * examples.positive / examples.positive.sum()
    return pos_weights, examples.unlabelled / examples.unlabelled.sum() - pos_weights
