"""Limited-memory BFGS (L-BFGS) optimiser for smooth loss functions (Nocedal, 1980)."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 12
_TOLERANCE = 1e-9


def minimise(
    objective: Objective, initial_weights: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    """Find the weights that minimise the loss. ``objective`` returns the loss and its gradient."""
    weights, (loss, gradient) = initial_weights, objective(initial_weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        while True:
            expected_decrease = -np.vdot(gradient, step)
            if not expected_decrease > _TOLERANCE:
                return weights
            new_loss, new_gradient = objective(weights + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step = step / 2
        grad_diff = new_gradient - gradient
        if np.vdot(step, grad_diff) > 0:
            history.append((step, grad_diff))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)) * step
        )
    return direction
