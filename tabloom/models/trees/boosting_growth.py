"""Tree growth for one boosting stage, using a single node table for all classes of all fits.

The table receives only each node's sums and best split, as computed by the executors. It uses them to decide
which nodes to split, for all trees at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np

from tabloom.models.trees.boosting_histograms import (
    GRADIENT,
    GRADIENT_STEP,
    HESSIAN,
    ROWS,
)
from tabloom.models.trees.boosting_splits import SPLIT, SplitConstraints
from tabloom.models.trees.nodes import Trees, splitmix64_hash, uniform


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters that, with the data, fully determine a fit. A leaf's value is -rate * G / (H + l2)."""

    rate: float
    limits: SplitConstraints
    max_depth: float
    max_leaves: float
    row_share: float
    feature_share: float
    seed: int

    def most_leaves(self, n_rows: int) -> int:
        """Return an upper bound on the leaf count of a tree trained on ``n_rows`` rows."""
        return int(
            max(
                1,
                min(
                    self.max_leaves,
                    2 ** min(self.max_depth, 62),
                    n_rows // self.limits.min_leaf,
                ),
            )
        )


class Stage(NamedTuple):
    """The boosting stage currently being trained for a fit."""

    fit: int
    number: int
    held_out: int
    rule: BoostingParams

    def drawn_rows(self, keys: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Return a mask of the rows sampled for this stage, excluding the held-out fold."""
        random_values = uniform(
            splitmix64_hash(splitmix64_hash(keys, self.rule.seed), self.number)
        )
        return (random_values < self.rule.row_share) & (folds != self.held_out)

    def drawn_features(self, n_classes: int, width: int) -> np.ndarray:
        """Return a mask of the features sampled for each class's tree."""
        return _sample_features(
            self.rule.seed, self.number, self.rule.feature_share, n_classes, width
        )


@lru_cache(maxsize=16)
def _sample_features(
    seed: int, stage_no: int, share: float, n_classes: int, width: int
) -> np.ndarray:
    random_values = np.random.default_rng([seed, stage_no]).random((n_classes, width))
    kth = max(1, round(share * width)) - 1
    return random_values <= np.partition(random_values, kth)[:, [kth]]


class Level(NamedTuple):
    """Newly split nodes. Rows whose bin code for ``features`` exceeds ``codes`` go to the right child.

    ``children``, ``sizes`` (row counts) and ``may_split`` have one column per child. ``floors`` holds the minimum
    gain per tree that a further split needs to rank among that tree's best.
    """

    parents: np.ndarray
    trees: np.ndarray
    features: np.ndarray
    codes: np.ndarray
    children: np.ndarray
    sizes: np.ndarray
    may_split: np.ndarray
    floors: np.ndarray


class NodeTable:
    """Nodes of all growing trees. Roots come first, ordered by stage and class, so a tree's ID is its root's ID."""

    def __init__(self, stages: Sequence[Stage], n_classes: int):
        self._n_classes = n_classes
        self._n_trees = len(stages) * n_classes
        stage_params = [stage.rule for stage in stages]
        settings = [
            (params.rate, params.max_depth, params.max_leaves, *params.limits[1:])
            for params in stage_params
        ]
        by_tree = np.repeat(settings, n_classes, axis=0).T
        (
            self._rate,
            self._max_depth,
            self._max_leaves,
            self._min_leaf,
            self._min_hessian,
            self._l2,
        ) = by_tree
        self._splits = np.zeros(self._n_trees, SPLIT)
        self._tree = np.arange(self._n_trees)
        self._left = np.zeros(self._n_trees, np.intp)
        self._levels: list[Level] = []

    def divide(self, splits: np.ndarray) -> Level:
        """Record the ``SPLIT`` rows of the newest nodes and split every node that best-first growth could select.

        This produces the same trees as leaf-wise growth, with one pass per level instead of one per leaf.
        """
        self._splits[splits["node"]] = splits
        is_split, min_gains = self._splitting()
        splits = splits[is_split[splits["node"]]]
        parents = splits["node"].astype(np.intp)
        trees = self._tree[splits["node"]]
        children = len(self._tree) + np.arange(2 * len(parents)).reshape(-1, 2)
        sums = np.stack([splits["totals"] - splits["beyond"], splits["beyond"]], axis=1)
        may_split = sums[..., ROWS] >= 2 * self._min_leaf[trees, None]
        may_split &= (
            sums[..., HESSIAN] * GRADIENT_STEP >= 2 * self._min_hessian[trees, None]
        )
        may_split &= len(self._levels) + 1 < self._max_depth[trees, None]

        child_splits = np.zeros(children.size, SPLIT)
        child_splits["totals"] = sums.reshape(-1, 3)
        self._left[parents] = children[:, 0]
        self._splits = np.concatenate([self._splits, child_splits])
        self._tree = np.concatenate([self._tree, trees.repeat(2)])
        self._left = np.concatenate([self._left, np.zeros(children.size, np.intp)])
        conditions = splits["feature"].copy(), splits["code"].copy()
        self._levels.append(
            Level(
                parents,
                trees,
                *conditions,
                children,
                sums[..., ROWS].copy(),
                may_split,
                min_gains,
            )
        )
        return self._levels[-1]

    def finish(self, width: int) -> tuple[np.ndarray, list[tuple[Trees, np.ndarray]]]:
        """Return each node's margin update, and each stage's trees with their total gain per feature.

        A node whose split was displaced by better splits is pruned to a leaf, and its descendants inherit its value.
        """
        (is_split, _), is_reachable = self._splitting(), np.ones(len(self._tree), bool)
        totals = self._splits["totals"] * GRADIENT_STEP
        curvature = totals[:, HESSIAN] + self._l2[self._tree]
        newton_steps = np.divide(
            totals[:, GRADIENT],
            curvature,
            out=np.zeros(len(totals)),
            where=curvature > 0,
        )
        values = -self._rate[self._tree] * newton_steps
        for level in self._levels:
            is_pruned = ~is_split[level.parents]
            values[level.children[is_pruned]] = values[level.parents[is_pruned], None]
            is_reachable[level.children[is_pruned]] = False

        stage_results = []
        stage_by_node = np.where(is_reachable, self._tree // self._n_classes, -1)
        for stage in range(self._n_trees // self._n_classes):
            nodes = np.flatnonzero(stage_by_node == stage)
            trees = Trees.of_leaves(values[nodes])
            is_internal = is_split[nodes]
            splits = self._splits[nodes[is_internal]]
            trees.feature[is_internal], trees.threshold[is_internal] = (
                splits["feature"],
                splits["code"],
            )
            trees.left[is_internal] = nodes.searchsorted(self._left[nodes[is_internal]])
            stage_results.append(
                (trees, np.bincount(splits["feature"], splits["gain"], width))
            )
        return values, stage_results

    def _splitting(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the nodes that best-first growth splits, given the gains known so far.

        Also return each tree's minimum gain among those nodes, or 0 if the tree is within its leaf limit.
        """
        is_split = self._splits["gain"] > 0
        min_gains = np.zeros(self._n_trees)
        exceeds_max_leaves = (
            np.bincount(self._tree[is_split], minlength=self._n_trees)
            >= self._max_leaves
        )
        if exceeds_max_leaves.any():
            gains = self._splits["gain"].tolist()
            left = self._left.tolist()
            is_split &= ~exceeds_max_leaves[self._tree]
            for root in np.flatnonzero(exceeds_max_leaves).tolist():
                selected = _select_splits_best_first(
                    root, gains, left, int(self._max_leaves[root]) - 1
                )
                is_split[selected], min_gains[root] = True, min(
                    gains[node] for node in selected
                )
        return is_split, min_gains


def _select_splits_best_first(
    root: int, gains: list[float], left: list[int], n_splits: int
) -> list[int]:
    tie_breaker, selected = count(), []
    heap = [(-gains[root], next(tie_breaker), root)]
    while heap and heap[0][0] < 0 and len(selected) < n_splits:
        selected.append(heapq.heappop(heap)[2])
        if left_child := left[selected[-1]]:
            for child in (left_child, left_child + 1):
                heapq.heappush(heap, (-gains[child], next(tie_breaker), child))
    return selected
