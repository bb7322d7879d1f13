"""Gradient descent for small models trained in NumPy."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], decay: tuple[float, float] = (0.9, 0.99)
    ):
        self._parameters = parameters
        self._decay = decay
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one update, changing each parameter by at most roughly ``learning_rate``."""
        self._steps += 1
        beta1, beta2 = self._decay
        learning_rate *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
