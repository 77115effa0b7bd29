"""Tests that logistic regression skips unused rows and columns while matching the full-batch sums."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tabloom.models.descent import ExampleBatch
from tabloom.models.examples import NO_FOLD
from tabloom.models.softmax_solver import SoftmaxProblem, LossRequest, measure_trials
from tests import brute_force


@pytest.mark.parametrize("block_width", [0, 1, 4])
@pytest.mark.parametrize("n_folds", [1, 3])
def test_column_pruned_blocks_match_dense_loss_gradient_and_hessian(
    block_width, n_folds
):
    rng = np.random.default_rng(0)
    class_weights = np.array([1, 2, 0.5])
    features = np.zeros((900, 39), np.int16)
    offsets = np.where(np.arange(39) < 4, 2.5, 0)
    features[:, :8], features[:3, :30] = rng.integers(0, 6, (900, 8)), 7
    labels = rng.integers(0, 3, 900)
    folds = np.arange(900) % n_folds
    batch = ExampleBatch.of(features, labels, folds, offsets)
    assert sum(block.values.nbytes for block in batch.lots) < features.nbytes / 8

    design_matrix = np.column_stack([features - offsets, np.ones(900)])
    problems = [
        SoftmaxProblem(class_weights, np.arange(3), 3, np.bincount(labels), n, 1, 0)
        for n in (NO_FOLD, 0, 1)
    ]
    requests = [
        LossRequest(problem, rng.normal(0, 0.1, (3, 40)), block_width)
        for problem in problems
    ]
    for request, sums in zip(requests, measure_trials(batch, requests), strict=True):
        weights = class_weights[labels] * (folds != request.problem.held_out)
        p = brute_force.softmax(design_matrix @ request.planes.T)
        expected = [
            -weights @ np.log(p[np.arange(900), labels]),
            (p - np.eye(3)[labels]).T * weights @ design_matrix,
        ]
        for class_a, class_b in combinations(range(3), 2) if block_width else ():
            hessian_weights = weights * p[:, class_a] * p[:, class_b]
            expected += [
                block.T * hessian_weights @ block
                for block in np.hsplit(design_matrix, 40 // block_width)
            ]
        np.testing.assert_allclose(
            sums, np.concatenate([np.ravel(part) for part in expected]), atol=1e-9
        )
