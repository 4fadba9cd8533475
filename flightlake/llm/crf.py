"""Inference and training routines for a binary linear-chain conditional random field (CRF).

With only the tags "outside" and "inside", only the difference between their scores matters. The
score of a tag sequence is the sum, over its inside tokens, of their feature weights and of four
chain weights where they apply: bias, sequence start, sequence end and inside-to-inside transition.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# The weight vector starts with the chain weights. ABSENT marks a missing feature and stays zero.
BIAS, START, END, CONTINUE, ABSENT, FIRST_FEATURE = range(6)

_MAX_SCORE = 50.0


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences: one row of weight indexes per feature template, and a start mask."""

    features: np.ndarray
    is_first: np.ndarray

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of the inside tag, given its full sequence."""
        odds, forward, backward = self._forward_backward(weights)
        return _odds_to_probability(forward * backward / odds)

    def loss(self, weights: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of `labels` (True for inside) and its gradient."""
        odds, forward, backward = self._forward_backward(weights)
        residuals = _odds_to_probability(forward * backward / odds) - labels
        alpha = forward[:-1]
        beta = backward[1:]
        same_sequence = ~self.is_first[1:]
        pair_marginals = _odds_to_probability(
            same_sequence
            * alpha
            * beta
            * _transition_potential(weights)
            / (1 + alpha + beta)
        )
        transition_count = np.count_nonzero(labels[:-1] & labels[1:] & same_sequence)

        gradient = sum(
            np.bincount(row, residuals, len(weights)) for row in self.features
        )
        gradient[BIAS] = residuals.sum()
        gradient[START] = residuals[self.is_first].sum()
        gradient[END] = residuals[np.roll(self.is_first, -1)].sum()
        gradient[CONTINUE] = pair_marginals.sum() - transition_count
        gradient[ABSENT] = 0.0
        label_score = np.log(odds[labels]).sum() + transition_count * np.log(
            _transition_potential(weights)
        )
        return float(np.log1p(forward).sum() - label_score), gradient

    def _forward_backward(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's unary, forward and backward inside odds. All include its own score."""
        is_last = np.roll(self.is_first, -1)
        scores = weights[BIAS] + sum(weights.take(row) for row in self.features)
        scores[self.is_first] += weights[START]
        scores[is_last] += weights[END]
        odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))

        def propagate(unary_odds: np.ndarray, has_previous: np.ndarray) -> np.ndarray:
            return _solve_recurrence(
                unary_odds,
                unary_odds * _transition_potential(weights) * has_previous,
                has_previous.astype(float),
            )

        return (
            odds,
            propagate(odds, ~self.is_first),
            propagate(odds[::-1], ~is_last[::-1])[::-1],
        )


def _transition_potential(weights: np.ndarray) -> float:
    return np.exp(weights[CONTINUE].clip(-_MAX_SCORE, _MAX_SCORE))


def _odds_to_probability(odds: np.ndarray) -> np.ndarray:
    return odds / (1 + odds)


def _solve_recurrence(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Solve x[t] = (p[t] + q[t] x[t-1]) / (1 + r[t] x[t-1]) from x[-1] = 0 with a vectorized scan.

    Two consecutive steps compose into one of the same form, so each recursion halves the problem.
    """
    x = p.copy()
    if len(x) > 1:
        (p0, q0, r0), (p1, q1, r1) = zip(
            *((coeffs[:-1:2], coeffs[1::2]) for coeffs in (p, q, r))
        )
        scale = 1 / (1 + r1 * p0)
        x[1::2] = _solve_recurrence(
            (p1 + q1 * p0) * scale, (p1 * r0 + q1 * q0) * scale, (r0 + r1 * q0) * scale
        )
        x_prev = x[1:-1:2]
        x[2::2] = (p[2::2] + q[2::2] * x_prev) / (1 + r[2::2] * x_prev)
    return x


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    hessian_diagonal: np.ndarray,
    *,
    max_steps: int,
    tolerance: float,
) -> np.ndarray:
    """Minimize a convex `objective`, which returns its value and gradient, using L-BFGS.

    `hessian_diagonal` is an estimate used for preconditioning. Stops when the relative decrease
    in the objective falls below `tolerance`, or after `max_steps`.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    history, scale = deque(maxlen=10), 1.0
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction * scale / hessian_diagonal
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        while True:
            expected_decrease = -gradient @ direction
            if expected_decrease <= 1e-9 * abs(value):
                return point
            new_value, new_gradient = objective(point + direction)
            if value - new_value >= 1e-4 * expected_decrease:
                break
            direction = direction / 4

        grad_diff = new_gradient - gradient
        decrease = value - new_value
        if direction @ grad_diff > 0:
            history.append((direction, grad_diff))
            scale = direction @ grad_diff / (grad_diff @ (grad_diff / hessian_diagonal))
        point = point + direction
        value = new_value
        gradient = new_gradient
        if decrease < tolerance * abs(value):
            break
    return point
