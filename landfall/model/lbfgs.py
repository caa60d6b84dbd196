"""L-BFGS optimizer (Nocedal and Wright, 2006), with the settings of MLlib's perceptron."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

CORRECTIONS, TOLERANCE = 10, 1e-6
# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_DECREASE, _FLATTENING = 1e-4, 0.9
_TRIALS, _GROWTH, _SHORTEST = 10, 1.5, 1e-10
_RECENT_LOSSES, _FLAT = 20, 1e-8

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _cubic_interpolate(*endpoints: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic through two trials, clamped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda trial: trial.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    with np.errstate(invalid="ignore", divide="ignore"):
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
) -> _LineSearchTrial | None:
    """Return a step satisfying the strong Wolfe conditions, or None if the trial limit is hit."""
    low = start
    high = None
    step_size = 1.0
    trials_left = _TRIALS
    while trials_left:
        loss, gradient = objective(weights + step_size * direction)
        trial = _LineSearchTrial(step_size, loss, gradient @ direction, gradient)
        unbracketed = high is None
        if unbracketed and not np.isfinite(loss):
            step_size = step_size / 2
            trials_left = trials_left - 1
            continue
        if (
            not loss < low.loss
            or loss > start.loss + _DECREASE * step_size * start.slope
        ):
            high = trial
        elif abs(trial.slope) <= _FLATTENING * abs(start.slope):
            return trial
        else:
            if trial.slope * (1 if unbracketed else high.length - low.length) >= 0:
                high = low
            low = trial
        trials_left = _TRIALS if unbracketed and high else trials_left - 1
        step_size = _cubic_interpolate(low, high) if high else step_size * _GROWTH
    return None


def minimize(
    objective: Objective, weights: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Return the weights after up to `max_iterations` steps, stopping early if the loss plateaus.

    `objective` returns the loss and its gradient.
    """
    loss, gradient = objective(weights)
    history = deque(maxlen=CORRECTIONS)
    recent_losses = deque([np.inf], _RECENT_LOSSES)
    iteration = 0
    min_improvement = TOLERANCE * loss
    while iteration < max_iterations and max(recent_losses) - loss > min_improvement:
        if (grad_norm := np.linalg.norm(gradient)) <= max(TOLERANCE * loss, _FLAT):
            break
        direction = (
            _compute_search_direction(gradient, history)
            if iteration
            else -gradient / grad_norm
        )
        start = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        trial = (
            _line_search(objective, weights, direction, start)
            if start.slope < 0
            else None
        )
        if not trial or trial.length * grad_norm < _SHORTEST:
            if not history:
                break
            history.clear()
            continue
        step = trial.length * direction
        history.append((step, trial.gradient - gradient))
        weights = weights + step
        loss = trial.loss
        gradient = trial.gradient
        iteration = iteration + 1
        recent_losses.append(loss)
    return weights
