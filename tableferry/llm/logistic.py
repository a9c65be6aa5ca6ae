"""Regularized logistic regression on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

LinearMap = Callable[[np.ndarray], np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    matvec: LinearMap,
    rmatvec: LinearMap,
    labels: np.ndarray,
    *,
    l1: float | np.ndarray = 0.0,
    l2: float = 0.0,
    max_steps: int = 300,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the summed log loss plus the L1 and L2 penalties.

    The design matrix is supplied as ``matvec`` (``X @ v``) and ``rmatvec`` (``X.T @ v``). The solver is Andrew
    and Gao's orthant-wise L-BFGS (OWL-QN), so an ``l1`` penalty produces exact zeros. A pseudocount of 0.5
    per class keeps the intercept finite; it is 0 when ``labels`` is empty.
    """
    params = np.zeros(1 + len(rmatvec(np.zeros(len(labels)))))
    l1_penalty = np.append(0.0, np.broadcast_to(l1, len(params) - 1))

    def evaluate_objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        intercept = coefficients[0]
        weights = coefficients[1:]
        logits = intercept + matvec(weights)
        errors = sigmoid(logits) - labels
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + np.logaddexp(0, intercept)
            - intercept / 2
        )
        gradient = np.append(
            errors.sum() + sigmoid(intercept) - 0.5, rmatvec(errors) + l2 * weights
        )
        return (
            loss + l2 * (weights @ weights) / 2 + l1_penalty @ np.abs(coefficients),
            gradient,
        )

    loss, gradient = evaluate_objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        pseudo_gradient = gradient + np.where(
            params == 0,
            -np.clip(gradient, -l1_penalty, l1_penalty),
            l1_penalty * np.sign(params),
        )
        if np.abs(pseudo_gradient).max() < 1e-3:
            break
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        direction[
            (l1_penalty > 0) & (params == 0) & (direction * pseudo_gradient >= 0)
        ] = 0
        for step_size in 0.5 ** np.arange(40):
            trial_params = params + step_size * direction
            trial_params[(l1_penalty > 0) & (trial_params * params < 0)] = 0
            trial_loss, trial_gradient = evaluate_objective(trial_params)
            if trial_loss < loss + 1e-4 * min(
                0.0, pseudo_gradient @ (trial_params - params)
            ):
                break
        else:
            break
        if (trial_params - params) @ (trial_gradient - gradient) > 1e-12:
            history.append((trial_params - params, trial_gradient - gradient))
        params, loss, gradient = trial_params, trial_loss, trial_gradient
    return float(params[0]), params[1:]


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion, using a history of (parameter delta, gradient delta) pairs."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ result / (param_delta @ grad_delta))
        result -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    result *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        result += (
            alpha - grad_delta @ result / (param_delta @ grad_delta)
        ) * param_delta
    return result
