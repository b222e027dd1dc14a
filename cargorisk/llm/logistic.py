"""Probability calibration of raw scores using Platt scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1e-3
_MAX_ITERATIONS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Calibration:
    """A logistic calibration model over one or more scores."""

    intercept: float
    slopes: tuple[float, ...]

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> Calibration:
        """Fit the model to scores and boolean labels, using ``counts`` as frequency weights.

        Labels are smoothed with one pseudo-count per class so that slopes stay finite when the
        classes are perfectly separable. If either class is missing, no decision boundary can be
        learned and the model always predicts a probability of 0.
        """
        positives = counts[labels].sum()
        negatives = counts[~labels].sum()
        if not positives or not negatives:
            return cls(-np.inf, (0.0,) * scores.shape[1])
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack((np.ones(len(scores)), scores))

        def loss(weights: np.ndarray) -> float:
            log_odds = design @ weights
            log_loss = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            return log_loss + _L2_PENALTY / 2 * weights @ weights

        weights = np.zeros(design.shape[1])
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(design @ weights)
            gradient = design.T @ (counts * (probs - targets)) + _L2_PENALTY * weights
            hessian = (design.T * (counts * probs * (1 - probs))) @ design
            step = np.linalg.solve(
                hessian + _L2_PENALTY * np.eye(len(weights)), gradient
            )
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-8:
                break
        return cls(float(weights[0]), tuple(weights[1:].tolist()))

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of scores."""
        return sigmoid(self.intercept + scores @ self.slopes)
