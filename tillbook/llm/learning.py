"""Shared utilities for the small neural models: flat weight vectors and the Adam optimizer."""

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def zero_weights(shapes: Shapes) -> np.ndarray:
    return np.zeros(sum(map(math.prod, shapes.values())), np.float32)


def make_weight_views(flat_weights: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Split a flat vector into named, reshaped views. Writing to a view modifies the vector."""
    views = np.split(
        flat_weights, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
    )
    return SimpleNamespace(
        **{name: view.reshape(shapes[name]) for name, view in zip(shapes, views)}
    )


def sigmoid(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    out = np.tanh(np.multiply(x, 0.5, out=out), out=out)
    out *= 0.5
    out += 0.5
    return out


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, weights: np.ndarray, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - self.MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - self.SQUARE_DECAY**self._steps) / (
            1 - self.MEAN_DECAY**self._steps
        )
        self._weights -= (
            self._rate * bias_correction * self._mean / (np.sqrt(self._square) + 1e-6)
        )
