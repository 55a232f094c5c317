"""Batched L-BFGS for independent optimisation problems that share each pass over the data."""

from __future__ import annotations

from collections import deque

import numpy as np

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4
_PROGRESS_WINDOW = 5


def _columnwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", left, right)


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    return np.where(
        denominator > 0, numerator / np.where(denominator > 0, denominator, 1), default
    )


class Lbfgs:
    """L-BFGS optimiser that minimises one smooth convex objective per column, starting from zero by default.

    The caller evaluates all objectives at ``trial`` and passes the results to :meth:`step`. A column whose step is
    rejected backtracks while the others continue, so line search needs no separate pass over the data.
    ``curvature`` approximates each Hessian's diagonal and acts as a preconditioner for rare and frequent features.
    """

    def __init__(self, curvature: np.ndarray, tolerance: float):
        self.best = np.zeros_like(curvature)
        self.trial = np.zeros_like(curvature)
        self._inverse_curvature = 1 / curvature
        self._tolerance = tolerance
        self._gradient = np.zeros_like(curvature)
        self._scale = np.ones(curvature.shape[1])
        self._values: deque[np.ndarray] = deque(maxlen=_PROGRESS_WINDOW + 1)
        self._history: deque[tuple[np.ndarray, np.ndarray, np.ndarray]] = deque(
            maxlen=_HISTORY_SIZE
        )

    def start_from(self, other: Lbfgs) -> None:
        """Warm-start from the solution and step scale of ``other`` on similar problems. Call before the first step."""
        self.best, self.trial, self._scale = other.best, other.best, other._scale

    @property
    def converged(self) -> bool:
        """Whether every objective's relative improvement over the last few passes is within the tolerance."""
        if len(self._history) < 2 * _PROGRESS_WINDOW:
            return False
        return bool(
            np.all(
                self._values[0] - self._values[-1] <= self._tolerance * self._values[-1]
            )
        )

    def step(self, losses: np.ndarray, gradient: np.ndarray) -> None:
        """Record the losses and gradients at ``trial`` and compute the next trial point."""
        if not self._values:
            self._values.append(losses)
            self._gradient = gradient
            self.trial = self.best - self._newton_step()
            return

        delta_x = self.trial - self.best
        delta_grad = gradient - self._gradient
        slope = _columnwise_dot(self._gradient, delta_x)
        delta_loss = losses - self._values[-1]
        accepted = delta_loss <= _SUFFICIENT_DECREASE * slope
        self.best = np.where(accepted, self.trial, self.best)
        self._gradient = np.where(accepted, gradient, self._gradient)
        self._values.append(np.where(accepted, losses, self._values[-1]))

        curvature = _columnwise_dot(delta_x, delta_grad)
        self._history.append(
            (delta_x, delta_grad, _safe_divide(np.ones_like(curvature), curvature, 0.0))
        )
        weighted_sq_norm = np.where(
            curvature > 0,
            _columnwise_dot(delta_grad, self._inverse_curvature * delta_grad),
            0,
        )
        self._scale = _safe_divide(curvature, weighted_sq_norm, self._scale)

        backtrack_factor = np.clip(
            _safe_divide(-slope, 2 * (delta_loss - slope), 0.5), 0.1, 0.5
        )
        self.trial = self.best + np.where(
            accepted, -self._newton_step(), backtrack_factor * delta_x
        )

    def _newton_step(self) -> np.ndarray:
        step, alphas = self._gradient.copy(), []
        for delta_x, delta_grad, rho in reversed(self._history):
            alphas.append(rho * _columnwise_dot(delta_x, step))
            step -= alphas[-1] * delta_grad
        step *= self._scale * self._inverse_curvature
        for delta_x, delta_grad, rho in self._history:
            step += (alphas.pop() - rho * _columnwise_dot(delta_grad, step)) * delta_x
        return step
