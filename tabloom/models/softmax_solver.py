"""Shared solver for all logistic models: L-BFGS (Liu and Nocedal, 1989) preconditioned with exact Hessian blocks.

MLlib runs one Spark job per iteration per model, so a search over 100 fits takes more than 10,000 scans, and a single
outlier makes it stop far from the optimum. Here all fits share every scan. The Hessian is computed as diagonal blocks
of bounded total size, each covering all classes for a few features. A few dozen features fit in a single block, in
which case this reduces to Newton's method, which is invariant to feature scaling.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Generator, Iterable, Iterator, Sequence
from itertools import combinations, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from tabloom.models.descent import (
    SATURATION_SCORE,
    RowBlock,
    ExampleBatch,
    Solution,
    stable_solve,
)

HESSIAN_CELLS = 1 << 16
# Hessian blocks are recomputed every min(number of blocks, MAX_BLOCK_AGE) iterations.
MAX_BLOCK_AGE = 25
LBFGS_HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4
BACKTRACKING_FACTOR = 0.25
MAX_BACKTRACKS = 40
# Relative differences in the objective below this tolerance are treated as rounding error.
ROUNDING_TOLERANCE = 1e-13
# Keeps the intercept block invertible when a class has no rows.
INTERCEPT_RIDGE = 1e-9


class SoftmaxProblem(NamedTuple):
    """Minimise the weighted log loss, excluding the held-out fold, plus half the squared L2 norm of the weights.

    A row of class k has weight ``row_weights[k]`` and outcome ``outcomes[k]``.
    """

    row_weights: np.ndarray
    outcomes: np.ndarray
    n_outcomes: int
    class_sizes: np.ndarray
    held_out: int
    max_iter: int
    tolerance: float


class LossRequest(NamedTuple):
    """A request for the loss and gradient at ``planes``, plus the Hessian blocks if ``block_width`` is nonzero."""

    problem: SoftmaxProblem
    planes: np.ndarray
    block_width: int

    @property
    def cells(self) -> int:
        return self.planes.size * (1 + self.block_width * len(self.planes))

    @property
    def blocks_shape(self) -> tuple[int, ...]:
        """The shape of the Hessian blocks: (outcome pairs, blocks, block width, block width)."""
        n_outcomes, width = self.planes.shape
        n_blocks = math.ceil(width / self.block_width) if self.block_width else 0
        return math.comb(n_outcomes, 2), n_blocks, self.block_width, self.block_width


def solve_softmax(
    problem: SoftmaxProblem, n_features: int
) -> Generator[LossRequest, np.ndarray, Solution]:
    """Run L-BFGS until no gradient component exceeds the problem's tolerance, relative to the objective."""
    n_outcomes = problem.n_outcomes
    penalty_mask = np.append(np.ones(n_features), 0)
    block_width = int(
        np.clip(
            HESSIAN_CELLS // (n_outcomes**2 * len(penalty_mask)), 1, len(penalty_mask)
        )
    )
    max_age = min(math.ceil(len(penalty_mask) / block_width), MAX_BLOCK_AGE)

    def evaluate(
        planes: np.ndarray, with_hessian: bool
    ) -> Generator[LossRequest, np.ndarray, tuple]:
        sums = yield LossRequest(problem, planes, block_width * with_hessian)
        if not np.isfinite(sums).all():
            raise FloatingPointError(
                "The log loss is not finite; check the features for gaps or huge values"
            )
        weights = planes * penalty_mask
        gradient = sums[1 : 1 + planes.size].reshape(planes.shape)
        return (
            sums[0] + np.vdot(weights, weights) / 2,
            gradient + weights,
            sums[1 + planes.size :],
        )

    outcome_weights = np.bincount(
        problem.outcomes, problem.class_sizes * problem.row_weights, n_outcomes
    )
    params = np.zeros((n_outcomes, len(penalty_mask)))
    params[:, -1] = np.log(
        np.maximum(outcome_weights / outcome_weights.sum(), math.exp(-SATURATION_SCORE))
    )
    objective, gradient, blocks = yield from evaluate(params, True)
    for iteration in range(problem.max_iter + 1):
        converged = bool(
            np.abs(gradient).max() <= problem.tolerance * max(objective, 1)
        )
        if converged or iteration == problem.max_iter:
            break
        if len(blocks):
            inverse_hessian = _InverseHessian(
                blocks, n_outcomes, penalty_mask, block_width
            )
        step = -inverse_hessian.divide(gradient)
        for _ in range(MAX_BACKTRACKS):
            new_objective, new_gradient, blocks = yield from evaluate(
                params + step, (iteration + 1) % max_age == 0
            )
            if new_objective <= objective * (
                1 + ROUNDING_TOLERANCE
            ) + SUFFICIENT_DECREASE * np.vdot(gradient, step):
                break
            step = step * BACKTRACKING_FACTOR
        else:
            break
        inverse_hessian.remember(step, new_gradient - gradient)
        params, objective, gradient = params + step, new_objective, new_gradient
    return Solution(params, iteration, converged)


def measure_trials(
    rows: ExampleBatch, trials: Sequence[LossRequest]
) -> list[np.ndarray]:
    """Compute each trial's loss, gradient and optional Hessian blocks on one batch, skipping its held-out fold."""
    sums = [
        np.zeros(1 + trial.planes.size + math.prod(trial.blocks_shape))
        for trial in trials
    ]
    for fold, row_blocks in groupby(rows.lots, attrgetter("fold")):
        if active := [
            idx for idx, trial in enumerate(trials) if trial.problem.held_out != fold
        ]:
            for idx, fold_sums in zip(
                active,
                _evaluate_batches(row_blocks, rows.origin, [trials[i] for i in active]),
            ):
                sums[idx] += fold_sums
    return sums


def _evaluate_batches(
    row_blocks: Iterable[RowBlock], origin: np.ndarray, trials: Sequence[LossRequest]
) -> Iterator[np.ndarray]:
    """Evaluate all trials with two shared matrix products per row block, over only the columns the block uses."""
    row_weights = np.array([trial.problem.row_weights for trial in trials])
    outcomes = np.array([trial.problem.outcomes for trial in trials])
    coefficients = np.ascontiguousarray(np.vstack([trial.planes for trial in trials]).T)
    losses = np.zeros(len(trials))
    gradients = np.zeros_like(coefficients)
    hessian_blocks = {
        idx: np.zeros(trial.blocks_shape, order="F" if trial.block_width == 1 else "C")
        for idx, trial in enumerate(trials)
        if trial.block_width
    }
    first, second = np.triu_indices(len(trials[0].planes), 1)
    block_widths = {trial.block_width for trial in trials}
    for row_block in row_blocks:
        (columns, points), n_rows = row_block.points(origin), len(row_block.labels)
        weights = row_weights.take(row_block.labels, axis=1)
        target_idx = (
            np.arange(len(trials))[:, None],
            outcomes.take(row_block.labels, axis=1),
            np.arange(n_rows),
        )
        logits = (coefficients.take(columns, axis=0).T @ points.T).reshape(
            len(trials), -1, n_rows
        )
        logits -= logits.max(axis=1, keepdims=True)
        target_logits = logits[target_idx]
        exp_logits = np.exp(logits, out=logits)
        sum_exp = exp_logits.sum(axis=1)
        losses += (weights * (np.log(sum_exp) - target_logits)).sum(axis=1)

        squares = np.square(points) if 1 in block_widths else None
        dense = (
            row_block.whole_points(origin)
            if max(block_widths) > 1 and len(columns) <= len(origin)
            else points
        )
        for idx, sums in hessian_blocks.items():
            probabilities = exp_logits[idx] / sum_exp[idx]
            curvatures = weights[idx] * probabilities[first] * probabilities[second]
            if trials[idx].block_width == 1:
                sums[..., 0, 0].T[columns] += squares.T @ curvatures.T
            else:
                _accumulate_hessian_blocks(sums, dense, curvatures)

        residuals = np.multiply(
            exp_logits, (weights / sum_exp)[:, None], out=exp_logits
        )
        residuals[target_idx] -= weights
        gradients[columns] += points.T @ residuals.reshape(-1, n_rows).T
    for idx, gradient in enumerate(gradients.T.reshape(len(trials), -1)):
        yield np.concatenate(
            [[losses[idx]], gradient, np.ravel(hessian_blocks.get(idx, []))]
        )


def _accumulate_hessian_blocks(
    sums: np.ndarray, points: np.ndarray, curvatures: np.ndarray
) -> None:
    """Accumulate outer products per outcome pair and block, scaled by the row weight and both probabilities."""
    feature_blocks = _split_into_blocks(points, sums.shape[-1]).transpose(1, 0, 2)
    for pair_sums, curvature in zip(sums, curvatures):
        pair_sums += feature_blocks.transpose(0, 2, 1) * curvature @ feature_blocks


def _split_into_blocks(matrix: np.ndarray, block_width: int) -> np.ndarray:
    """Split each row into blocks, zero-padding the last one."""
    return np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % block_width)]).reshape(
        len(matrix), -1, block_width
    )


class _InverseHessian:
    """The inverse of the block-diagonal Hessian at one point, with L-BFGS corrections from subsequent steps."""

    def __init__(
        self,
        pair_blocks: np.ndarray,
        n_outcomes: int,
        penalty_mask: np.ndarray,
        block_width: int,
    ):
        diagonal = np.maximum(
            _split_into_blocks(penalty_mask[None], block_width)[0], INTERCEPT_RIDGE
        )
        pair_blocks = pair_blocks.reshape(-1, len(diagonal), block_width, block_width)
        blocks = np.zeros(
            (len(diagonal), n_outcomes, block_width, n_outcomes, block_width)
        )
        # Softmax is invariant to adding the same coefficients to all outcomes, so no step moves in that direction.
        # Giving it a curvature similar to the other directions keeps the blocks well-conditioned.
        blocks += pair_blocks.mean(axis=0)[:, None, :, None]
        for (i, j), block in zip(combinations(range(n_outcomes), 2), pair_blocks):
            for row, column, sign in ((i, i, 1), (j, j, 1), (i, j, -1), (j, i, -1)):
                blocks[:, row, :, column] += sign * block
        size = n_outcomes * block_width
        blocks = blocks.reshape(-1, size, size) + np.tile(diagonal, n_outcomes)[
            :, None
        ] * np.eye(size)
        self._inverses = stable_solve(blocks, np.eye(size))
        self._block_width = block_width
        self._steps: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=LBFGS_HISTORY_SIZE
        )

    def remember(self, step: np.ndarray, gradient_delta: np.ndarray) -> None:
        """Add a step and its gradient change to the L-BFGS history if the curvature is positive."""
        if (curvature := np.vdot(step, gradient_delta)) > 0:
            self._steps.append((step, gradient_delta, curvature))

    def divide(self, gradient: np.ndarray) -> np.ndarray:
        """Apply the approximate inverse Hessian to ``gradient`` using the L-BFGS two-loop recursion."""
        direction, alphas = gradient.copy(), []
        for step, gradient_delta, curvature in reversed(self._steps):
            alphas.append(np.vdot(step, direction) / curvature)
            direction -= alphas[-1] * gradient_delta
        direction = self._divide_by_blocks(direction)
        if self._steps:
            _, gradient_delta, curvature = self._steps[-1]
            direction *= curvature / np.vdot(
                gradient_delta, self._divide_by_blocks(gradient_delta)
            )
        else:
            # Damp the step: independent blocks all correct the same errors, so together they would overshoot.
            direction /= math.sqrt(len(self._inverses))
        for (step, gradient_delta, curvature), alpha in zip(
            self._steps, reversed(alphas)
        ):
            direction += (alpha - np.vdot(gradient_delta, direction) / curvature) * step
        return direction

    def _divide_by_blocks(self, rhs: np.ndarray) -> np.ndarray:
        rhs_blocks = _split_into_blocks(rhs, self._block_width).transpose(1, 0, 2)
        solved = (self._inverses @ rhs_blocks.reshape(len(rhs_blocks), -1, 1)).reshape(
            rhs_blocks.shape
        )
        return solved.transpose(1, 0, 2).reshape(len(rhs), -1)[:, : rhs.shape[1]].copy()
