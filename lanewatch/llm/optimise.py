"""Minimisation of smooth convex losses for the small models in this package."""

from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8


def minimise(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search."""
    loss, grad = loss_and_grad(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(grad, history)
        while (expected_decrease := -dot(grad, step)) > 1e-6:
            new_loss, new_grad = loss_and_grad(params + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 3
        else:
            break
        history = [*history[1 - _HISTORY_SIZE :], (step, new_grad - grad)]
        params = params + step
        loss = new_loss
        grad = new_grad
    return params


def _apply_inverse_hessian(
    grad: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return grad / max(np.abs(grad).max(), 1)
    result, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(dot(step, result) / dot(step, grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= dot(step, grad_diff) / dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - dot(grad_diff, result) / dot(step, grad_diff)) * step
    return result


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Return the dot product. Unlike BLAS, the result doesn't depend on the thread count."""
    return float((a * b).sum())
