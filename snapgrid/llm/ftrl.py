"""Sparse multinomial logistic regression trained with FTRL and calibrated by temperature scaling.

The update is FTRL-Proximal of McMahan et al., "Ad Click Prediction: a View from the Trenches"
(2013), with one weight per feature and class. The elastic net sets most weights to exactly zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from snapgrid.llm.arrays import sums

_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: ``bounds`` are row offsets into ``values`` and ``features`` (unique per row)."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a weight matrix with one column per class, one class at a time."""
        by_class = [
            sums(w.take(self.features) * self.values, self.bounds) for w in weights.T
        ]
        return np.stack(by_class, axis=1)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with the per-feature learning rate ``rate / (smoothing + sqrt(sum(gradient**2)))``."""

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        train_idx: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit a weight matrix of ``shape`` (features, classes) on the rows in ``train_idx``."""
        z = np.zeros(shape, np.float32)
        sq_grad_sum = np.zeros(shape, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(train_idx):
                row_slice = slice(rows.bounds[row], rows.bounds[row + 1])
                features = rows.features[row_slice]
                values = rows.values[row_slice]
                old_z = z.take(features, 0)
                old_sq_grad_sum = sq_grad_sum.take(features, 0)
                weights = self._weights(old_z, old_sq_grad_sum)
                error = softmax(values @ weights)
                error[labels[row]] -= 1
                gradient = np.outer(values, error)
                new_sq_grad_sum = old_sq_grad_sum + gradient**2
                sigma = (
                    np.sqrt(new_sq_grad_sum) - np.sqrt(old_sq_grad_sum)
                ) / self.rate
                z[features] = old_z + gradient - sigma * weights
                sq_grad_sum[features] = new_sq_grad_sum
        return self._weights(z, sq_grad_sum)

    def _weights(self, z: np.ndarray, sq_grad_sum: np.ndarray) -> np.ndarray:
        """Minimise the cumulative linearised loss plus the proximal and elastic net terms."""
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(sq_grad_sum)) / self.rate + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises held-out cross-entropy, or 1 if there are no labels.

    Labels are smoothed with one pseudo-example, so a model with no errors is not overconfident.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (n_examples * np.eye(n_classes)[labels] + 1 / n_classes) / (
        n_examples + 1
    )

    def loss(temperature: float) -> float:
        scaled = logits.astype(np.float64) / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))
