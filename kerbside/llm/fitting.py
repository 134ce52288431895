"""Optimiser and probability calibration shared by the model-based operators."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.steps = 0
        self.moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, rate: float) -> None:
        self.steps += 1
        rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            # Add an epsilon so zero gradients don't decay the moments into slow subnormal floats.
            gradient = gradient + 1e-15
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= rate * first_moment / (np.sqrt(second_moment) + 1e-7)


class PlattCalibration(NamedTuple):
    """Platt scaling (Platt, 1999): an increasing sigmoid that maps margins to probabilities."""

    slope: float
    intercept: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(margins, float) + self.intercept)

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, prior_slope: float = 1.0
    ) -> PlattCalibration:
        """Fit on held-out examples. With little or no data, the result stays near the prior."""
        inputs = np.column_stack([margins, np.ones(len(margins))])
        params = prior = np.array([prior_slope, 0.0])

        def loss(coefs: np.ndarray) -> float:
            logits = inputs @ coefs
            return (np.logaddexp(0, logits) - labels * logits).sum() + sum(
                (coefs - prior) ** 2
            ) / 2

        for _ in range(50):
            probs = sigmoid(inputs @ params)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
            newton_step = np.linalg.solve(
                hessian, inputs.T @ (probs - labels) + params - prior
            )
            params = min(
                (params - newton_step / 4**backtrack for backtrack in range(6)),
                key=loss,
            )
        return cls(max(float(params[0]), 1e-3), float(params[1]))
