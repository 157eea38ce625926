"""Shared training utilities for the small models: bounded sampling and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Return up to ``size`` rows with the lowest ``key`` hashes, regardless of partitioning.

    Rows very unlikely to be selected are filtered first, so that not every task emits ``size`` rows.
    """
    uniform_hash = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    fraction = (1.5 * size + 100) / max(df.count(), 1)
    return df.filter(uniform_hash <= fraction).orderBy(uniform_hash).limit(size)


def optimize_with_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update weights in place with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    first_moments, second_moments = [
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    ]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
