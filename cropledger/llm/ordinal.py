"""Cumulative-link ordinal regression on sparse features, following McCullagh (JRSS B 1980).

With one score per row and ascending thresholds, P(grade > k) = logistic(score - threshold[k]).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_NUM_FITS = 4

# L-BFGS limits per fit, and the relative loss improvement a step needs for the fit to continue.
_STEPS, _HALVINGS, _CURVATURE_PAIRS = 40, 30, 8
_RELATIVE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A CSR feature matrix. Row n spans ``bounds[n]`` to ``bounds[n + 1]`` and is never empty."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.features] * self.values, self.bounds[:-1])

    def feature_sums(self, row_weights: np.ndarray, features: int) -> np.ndarray:
        weighted_values = row_weights.repeat(np.diff(self.bounds)) * self.values
        return np.bincount(self.features, weighted_values, features)


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights shared by all grades, and a threshold between each adjacent pair of grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances_above(self, rows: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and threshold k."""
        return _sigmoid(rows.scores(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    rows: SparseRows, grades: np.ndarray, levels: int, features: int, penalty: float
) -> OrdinalModel:
    """Fit ``grades`` (0 to ``levels`` - 1) by maximum likelihood with a ridge ``penalty``.

    Few features matter, so the fit is iteratively reweighted: each feature's penalty is inversely
    proportional to its previous weight. Each grade also gets one featureless pseudo-observation.
    This gives unobserved grades a non-zero probability, and yields a uniform distribution when
    there are no ratings at all.
    """
    grades = np.append(grades, np.arange(levels)).astype(np.intp)
    scales = np.ones(features)
    for _ in range(_NUM_FITS):
        model = _fit_scaled(rows, grades, levels, scales, penalty)
        scales = np.sqrt(np.abs(model.weights))
    return model


def _fit_scaled(
    rows: SparseRows,
    grades: np.ndarray,
    levels: int,
    scales: np.ndarray,
    penalty: float,
) -> OrdinalModel:
    """Fit a model parameterised by weights / scales, the first threshold, and positive gaps."""
    features = len(scales)

    def build_model(params: np.ndarray) -> OrdinalModel:
        increments = np.append(
            params[features], np.logaddexp(0, params[features + 1 :])
        )
        return OrdinalModel(scales * params[:features], increments.cumsum())

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        scores = np.append(rows.scores(model.weights), np.zeros(levels))
        cutpoints = np.concatenate(([-np.inf], model.thresholds, [np.inf]))
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        # Split logistic(upper) - logistic(lower) into three factors to avoid catastrophic cancellation
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()
        grad_lower = _sigmoid(lower) + (1 - gap_factor) / gap_factor
        grad_upper = -_sigmoid(-upper) - (1 - gap_factor) / gap_factor

        grad_weights = rows.feature_sums(-(grad_lower + grad_upper)[:-levels], features)
        grad_thresholds = (
            np.bincount(grades, grad_lower)[1:] + np.bincount(grades, grad_upper)[:-1]
        )
        grad_gaps = grad_thresholds[::-1].cumsum()[::-1]
        grad_gaps[1:] *= _sigmoid(params[features + 1 :])
        scaled_weights = params[:features]
        gradient = np.append(
            scales * grad_weights + penalty * scaled_weights, grad_gaps
        )
        return loss + penalty * _dot(scaled_weights, scaled_weights) / 2, gradient

    return build_model(_minimize(loss_and_gradient, np.zeros(features + levels - 1)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product. The threads ``@`` starts cost more than they save here."""
    return np.einsum("i,i", left, right)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=_CURVATURE_PAIRS)
    for _ in range(_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_HALVINGS):
            with np.errstate(divide="ignore", invalid="ignore"):
                new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        else:
            return params
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        if (
            loss - new_loss <= _RELATIVE_TOLERANCE * loss
            and len(history) == _CURVATURE_PAIRS
        ):
            return params + step
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction
