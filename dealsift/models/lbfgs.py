"""Multi-label L-BFGS that shares each pass over the examples across all labels.

Implements the vector-free variant from Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce" (2014): the search
direction is computed from inner products alone, so the vectors can be arrays or tables of any size.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from typing import Protocol, TypeVar

import numpy as np

Point = TypeVar("Point")

_HISTORY_SIZE = 8
_INITIAL_STEP_SIZE = 2.0
_SUFFICIENT_DECREASE = 1e-4


class NotConvergedError(RuntimeError):
    """Raised when the optimiser does not converge within the maximum number of passes."""


class OptimisationProblem(Protocol[Point]):
    """A smooth convex objective per label, defined on points that hold one vector per label."""

    def evaluate(self, point: Point) -> tuple[np.ndarray, Point]:
        """Return the objective value per label and the gradient."""

    def combine(
        self, points: Sequence[Point], scales: Sequence[np.ndarray | float]
    ) -> Point:
        """Return the linear combination of `points` with per-label `scales`."""

    def inner_products(self, points: Sequence[Point]) -> np.ndarray:
        """Return all pairwise inner products, indexed by (point, point, label)."""


def minimise(
    problem: OptimisationProblem[Point],
    initial_point: Point,
    gradient_tolerance: float,
    max_passes: int,
) -> tuple[Point, np.ndarray]:
    """Iterate until every label's gradient norm is within tolerance, then return the point and its objective values.

    Each label runs its own backtracking line search: a rejected step halves that label's step size for the next pass.
    """
    point = initial_point
    value, gradient = problem.evaluate(point)
    point_deltas = deque(maxlen=_HISTORY_SIZE)
    gradient_deltas = deque(maxlen=_HISTORY_SIZE)
    step_size = np.full(len(value), _INITIAL_STEP_SIZE)
    for _ in range(max_passes):
        basis = [*point_deltas, *gradient_deltas, gradient]
        gram = problem.inner_products(basis)
        active = gram[-1, -1] > gradient_tolerance**2
        if not active.any():
            return point, value

        scales = _compute_search_direction(gram) * step_size * active
        point_delta = problem.combine(basis, scales)
        trial_point = problem.combine([point, point_delta], [1.0, 1.0])
        trial_value, trial_gradient = problem.evaluate(trial_point)
        point_deltas.append(point_delta)
        gradient_deltas.append(problem.combine([trial_gradient, gradient], [1.0, -1.0]))

        slope = (scales * gram[-1]).sum(axis=0)
        accepted = (trial_value <= value + _SUFFICIENT_DECREASE * slope) | ~active
        if not accepted.all():
            trial_point = problem.combine([trial_point, point], [accepted, ~accepted])
            trial_gradient = problem.combine(
                [trial_gradient, gradient], [accepted, ~accepted]
            )
        point = trial_point
        gradient = trial_gradient
        value = np.where(accepted, trial_value, value)
        step_size = np.where(accepted, 1.0, step_size / 2)
    raise NotConvergedError(f"The fit did not converge in {max_passes} passes")


def _compute_search_direction(gram: np.ndarray) -> np.ndarray:
    """Run the two-loop recursion, returning per-label scales for [point deltas..., gradient deltas..., gradient]."""
    pair_count = len(gram) // 2
    scales = np.zeros(gram.shape[1:])
    scales[-1] = -1.0

    def scaled_inner_product(basis_index: int, pair: int) -> np.ndarray:
        return _safe_divide(
            (scales * gram[basis_index]).sum(axis=0), gram[pair, pair_count + pair]
        )

    alphas = {}
    for pair in reversed(range(pair_count)):
        alphas[pair] = scaled_inner_product(pair, pair)
        scales[pair_count + pair] -= alphas[pair]
    if pair_count:
        scales *= _safe_divide(gram[pair_count - 1, -2], gram[-2, -2])
    for pair in range(pair_count):
        scales[pair] += alphas[pair] - scaled_inner_product(pair_count + pair, pair)
    return scales


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive (labels that no longer update)."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
