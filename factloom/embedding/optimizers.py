"""Optimizers for embedding training.

``update(state, rows, gradient, step)`` modifies ``state`` in place. ``state`` is a matrix with one row per id,
holding its packed values followed by each of the optimizer's ``moments``. ``gradient`` corresponds to ``rows``,
which must be distinct; all other rows have a zero gradient. Steps are numbered from 1.
"""

from typing import NamedTuple

import numpy as np

RATE = 0.001


class GradientDescent(NamedTuple):
    """Gradient descent with learning rate ``rate``. If set, ``max_stride`` clips the L2 norm of each id's update."""

    rate: float = RATE
    max_stride: float | None = None

    moments = ()

    def update(
        self, state: np.ndarray, rows: np.ndarray, gradient: np.ndarray, step: int
    ) -> None:
        updates = self.rate * gradient
        if self.max_stride:
            updates *= self.max_stride / np.maximum(
                np.linalg.norm(updates, axis=1, keepdims=True), self.max_stride
            )
        state[rows] -= updates


class Adam(NamedTuple):
    """Dense Adam optimizer: every value is updated on every step, even where its gradient is zero."""

    rate: float = RATE
    first_decay: float = 0.9
    second_decay: float = 0.999
    epsilon: float = 1e-8

    moments = ("first_moment", "second_moment")

    def update(
        self, state: np.ndarray, rows: np.ndarray, gradient: np.ndarray, step: int
    ) -> None:
        values, first_moment, second_moment = np.hsplit(state, 3)
        first_moment *= self.first_decay
        first_moment[rows] += (1 - self.first_decay) * gradient
        second_moment *= self.second_decay
        second_moment[rows] += (1 - self.second_decay) * np.square(gradient)
        step_size = (
            self.rate
            * np.sqrt(1 - self.second_decay**step)
            / (1 - self.first_decay**step)
        )
        values -= step_size * first_moment / (np.sqrt(second_moment) + self.epsilon)


Optimizer = GradientDescent | Adam
