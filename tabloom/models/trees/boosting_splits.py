"""Executor-side split finding, and the compact record that reports a node's best split."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tabloom.models.trees.boosting_histograms import (
    GRADIENT,
    GRADIENT_STEP,
    HESSIAN,
    ROWS,
    CellLayout,
    Histogram,
    prefix_sums,
)

MIN_GAIN = 1e-9

# A node's totals and, if ``gain`` is positive, its best split. ``beyond`` holds the right child's sums.
SPLIT = np.dtype(
    [
        ("node", np.int32),
        ("totals", np.int64, 3),
        ("score", np.float64),
        ("gain", np.float64),
        ("feature", np.int32),
        ("rank", np.int32),
        ("code", np.uint8),
        ("beyond", np.int64, 3),
    ]
)


class SplitConstraints(NamedTuple):
    """Minimum child sizes and regularization. The best split is the valid one with the highest gain in G^2 / (D + l2).

    D is the statistic selected by ``curvature``: HESSIAN for second-order boosting and ROWS for least-squares trees.
    """

    curvature: int
    min_leaf: int
    min_hessian: float = 0.0
    l2: float = 0.0

    @property
    def least(self) -> dict[int, int]:
        """The minimum sums required in each child, keyed by statistic."""
        return {
            HESSIAN: math.ceil(self.min_hessian / GRADIENT_STEP),
            ROWS: self.min_leaf,
        }

    @property
    def penalty(self) -> float:
        """``l2`` in the units of the curvature statistic."""
        return self.l2 / GRADIENT_STEP if self.curvature == HESSIAN else self.l2

    @property
    def score_unit(self) -> float:
        """The scale factor that converts a score computed from quantized sums back to real units."""
        return GRADIENT_STEP if self.curvature == HESSIAN else GRADIENT_STEP**2

    def allows(
        self, totals: np.ndarray, right_min: np.ndarray, right_max: np.ndarray
    ) -> np.ndarray:
        """Check whether both children can meet the minimums, given lower and upper bounds on the right child's sums."""
        checks = [
            (right_max[stat] >= minimum) & (right_min[stat] <= totals[stat] - minimum)
            for stat, minimum in self.least.items()
        ]
        return np.logical_and(*checks)

    def scores(self, totals: np.ndarray, right_sums: np.ndarray) -> np.ndarray:
        """Return G^2 / (D + l2) summed over both children of each split."""
        right_gradient, right_weight = (
            right_sums[stat].astype(np.float64) for stat in (GRADIENT, self.curvature)
        )
        total_weight = totals[self.curvature] + float(self.penalty)
        return right_gradient**2 / (right_weight + self.penalty) + (
            totals[GRADIENT] - right_gradient
        ) ** 2 / (total_weight - right_weight)


def best_cuts(
    totals: np.ndarray,
    nodes: np.ndarray,
    cells: np.ndarray,
    right_sums: np.ndarray,
    layout: CellLayout,
    constraints: SplitConstraints,
) -> np.ndarray:
    """Return one ``SPLIT`` row per column of ``totals``. Candidates must be sorted by node and cell.

    A candidate is a non-empty cell of a node. Its ``right_sums`` cover that cell and the higher bin codes of the
    same feature. The threshold is the next non-empty bin code, the lowest that produces the same partition of rows.
    """
    splits = np.zeros(totals.shape[1], SPLIT)
    splits["totals"] = totals.T
    (valid,) = constraints.allows(
        totals.take(nodes, axis=1), right_sums, right_sums
    ).nonzero()
    candidate_nodes = nodes[valid]
    gradient = totals[GRADIENT].astype(np.float64)
    total_weight = totals[constraints.curvature] + float(constraints.penalty)
    scores = constraints.scores(
        totals.take(candidate_nodes, axis=1), right_sums.take(valid, axis=1)
    )
    max_scores = np.zeros(len(splits))
    np.maximum.at(max_scores, candidate_nodes, scores)

    ties = valid[scores == max_scores[candidate_nodes]]
    candidate_nodes = nodes[ties]
    features = layout.starts.searchsorted(cells[ties], side="right") - 1
    has_next = np.append(nodes, -1)[ties + 1] == candidate_nodes
    codes = (
        np.maximum(layout.starts[features + 1] - cells.take(ties + 1, mode="clip"), 0)
        * has_next
    )
    gains = (
        max_scores[candidate_nodes]
        - gradient[candidate_nodes] ** 2 / total_weight[candidate_nodes]
    ) * constraints.score_unit
    order = np.lexsort((layout.ranks[features], codes, candidate_nodes))
    best = order[
        (np.diff(candidate_nodes[order], prepend=-1) > 0) & (gains[order] > MIN_GAIN)
    ]
    split_fields = {
        "score": max_scores[candidate_nodes[best]],
        "gain": gains[best],
        "feature": layout.features[features[best]],
        "rank": layout.ranks[features[best]],
        "code": codes[best],
        "beyond": right_sums.T[ties[best]],
    }
    for name, values in split_fields.items():
        splits[name][candidate_nodes[best]] = values
    return splits


def find_best_split(
    histogram: Histogram,
    layout: CellLayout,
    feature_mask: np.ndarray,
    constraints: SplitConstraints,
) -> np.ndarray:
    """Return the ``SPLIT`` row for one node, considering only the layout's features selected by ``feature_mask``."""
    bounds = histogram.cells.searchsorted(layout.starts)
    cumulative = prefix_sums(histogram.sums)
    right_sums = cumulative[:, 1:] - cumulative.take(bounds[:-1], axis=1).repeat(
        np.diff(bounds), axis=1
    )
    (eligible,) = feature_mask.repeat(np.diff(bounds)).nonzero()
    candidates = (
        np.zeros_like(eligible),
        histogram.cells[eligible].astype(np.intp),
        right_sums.take(eligible, axis=1),
    )
    return best_cuts(histogram.totals[:, None], *candidates, layout, constraints)


def best_split_indices(splits: np.ndarray) -> np.ndarray:
    """Return the index of each node's best split, ordered by node. Ties go to the lowest code, then the lowest rank."""
    order = np.lexsort(
        (splits["rank"], splits["code"], -splits["score"], splits["node"])
    )
    return order[np.diff(splits["node"][order], prepend=-1) > 0]
