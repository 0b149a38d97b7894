"""Gradient descent utilities for small models trained in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimiser with in-place updates (Kingma and Ba, "Adam: A Method for Stochastic Optimization", 2015)."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rates: Sequence[float | np.ndarray],
    ):
        self._parameters = parameters
        self._rates = learning_rates
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray], scale: float = 1.0) -> None:
        """Apply one update to each parameter, multiplying its learning rate by ``scale``."""
        self._steps += 1
        for param, lr, (first_moment, second_moment), gradient in zip(
            self._parameters, self._rates, self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-12)
            )
            param -= scale * lr * direction
