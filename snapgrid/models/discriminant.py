"""Linear discriminant analysis (LDA): a classifier with per-class means and a shared covariance."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrid.models.linear import Moments, predicted, sum_cross_products

_SHARPNESS_CHOICES = [2 ** (step / 2) for step in range(-6, 4)]


@dataclass(frozen=True)
class LinearDiscriminant:
    """An LDA model. ``weights`` has one row of log-odds intercept and coefficients per string label."""

    features: Sequence[str]
    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label_col: str
    ) -> LinearDiscriminant | None:
        """Fit the model on the labelled rows in one pass, or return ``None`` if there are none.

        Every class is included, however rare. Only one row of sums per class is collected.
        """
        class_sums = sum_cross_products(
            df.filter(F.isnotnull(label_col)), [label_col], features
        )
        sorted_sums = sorted(class_sums.collect(), key=lambda row: (-row.n, row[0]))
        if not sorted_sums:
            return None
        class_moments = [Moments.from_sums(row) for row in sorted_sums]
        counts = np.array([m.count for m in class_moments])
        means = np.stack([m.mean for m in class_moments])
        # Adding the identity keeps the covariance invertible with constant features or few rows.
        covariance = (
            sum(m.scatter for m in class_moments) + np.eye(len(features))
        ) / counts.sum()
        coefficients = np.linalg.solve(covariance, means.T).T
        intercepts = np.log(counts) - (coefficients * means).sum(axis=1) / 2
        return cls(
            features,
            [row[0] for row in sorted_sums],
            np.column_stack([intercepts, coefficients]),
        )

    def calibrated(self, df: DataFrame, label_col: str) -> LinearDiscriminant:
        """Return a copy with the log-odds scaled to minimise log loss on the labelled rows.

        LDA is overconfident when a class does not form a single cluster. Temperature scaling
        calibrates its probabilities in one extra pass without changing the predicted labels.
        """
        label_index = F.array_position(self._labels, F.col(label_col)).cast("int")
        scored = self._with_odds(df.filter(label_index > 0))
        losses = [
            F.sum(
                F.log(self._total_odds(scale))
                - scale * F.element_at("_odds", label_index)
            )
            for scale in _SHARPNESS_CHOICES
        ]
        best_scale = _SHARPNESS_CHOICES[np.argmin(list(scored.agg(*losses).first()))]
        return replace(self, weights=best_scale * self.weights)

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the predicted label as ``prediction_col`` and its probability as ``confidence``."""
        predicted_label = F.element_at(
            self._labels, F.array_position("_odds", 0.0).cast("int")
        )
        output_cols = {
            prediction_col: predicted_label,
            "confidence": 1 / self._total_odds(1.0),
        }
        return self._with_odds(df).withColumns(output_cols).drop("_odds")

    @property
    def _labels(self) -> Column:
        return _array_literal(self.labels, "array<string>")

    def _with_odds(self, df: DataFrame) -> DataFrame:
        """Add ``_odds``, the log-odds of each class relative to the most probable one."""
        weights = _array_literal(self.weights.tolist(), "array<array<double>>")
        scores = F.transform(
            weights, lambda class_weights: predicted(self.features, class_weights)
        )
        return (
            df.withColumn("_scores", scores)
            .withColumn("_best", F.array_max("_scores"))
            .withColumn(
                "_odds", F.transform("_scores", lambda score: score - F.col("_best"))
            )
            .drop("_scores", "_best")
        )

    def _total_odds(self, scale: float) -> Column:
        return F.aggregate(
            "_odds", F.lit(0.0), lambda acc, log_odds: acc + F.exp(scale * log_odds)
        )


def _array_literal(values: list, data_type: str) -> Column:
    """Build an array from a single JSON literal; ``lit`` would add an expression node per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
