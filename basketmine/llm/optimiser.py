"""Adam optimiser used to train the models in this package."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        bias_correction = np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
