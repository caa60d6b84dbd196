"""A single Adam optimizer step (Kingma and Ba, 2015) for any subset of the parameters."""

import math
from typing import NamedTuple

import numpy as np

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


class AdamStep(NamedTuple):
    """An Adam update, defined by its 1-based step `number` and its learning rate `step_size`."""

    number: int
    step_size: float

    def apply(
        self,
        weights: np.ndarray,
        first_moment: np.ndarray,
        second_moment: np.ndarray,
        gradient: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the updated weights and the updated first and second moment estimates."""
        first_moment = MEAN_DECAY * first_moment + (1 - MEAN_DECAY) * gradient
        second_moment = SQUARE_DECAY * second_moment + (1 - SQUARE_DECAY) * gradient**2
        bias_correction = math.sqrt(1 - SQUARE_DECAY**self.number) / (
            1 - MEAN_DECAY**self.number
        )
        step = (
            self.step_size
            * bias_correction
            * first_moment
            / (np.sqrt(second_moment) + EPSILON)
        )
        return weights - step, first_moment, second_moment
