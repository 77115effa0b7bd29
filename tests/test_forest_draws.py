"""Nodes sample their candidate features without computing the min/max of every feature."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from tabloom.models.trees import forest_growth
from tabloom.models.trees.binning import BinnedBlock
from tabloom.models.trees.forest_growth import (
    BlockStatistics,
    Frontier,
    ForestBuilder,
    TreeParams,
)
from tabloom.runtime.passes import run_in_shared_passes


def grow_trees(codes: np.ndarray, params: TreeParams, handler) -> dict:
    keys = np.arange(len(codes))
    roots = np.arange(params.n_trees)
    block = BinnedBlock(keys, keys % 3, np.zeros_like(keys), codes)
    stats = BlockStatistics(
        block, params, [(roots, roots[:, None].repeat(len(keys), axis=1))]
    )
    frontier = Frontier.of_roots(params, len(keys))
    builder = ForestBuilder.of_roots(frontier, 3, codes.shape[1])
    while len(frontier.nodes):
        (frontier,) = run_in_shared_passes(
            [builder.grow_level(params, frontier)],
            partial(map, partial(handler, stats)),
        )
        stats.follow(builder.trees, frontier.nodes)
    return vars(builder.trees)


def in_full(measures: BlockStatistics, request) -> tuple:
    return request.decide(measures.measure(request))


def assert_same_trees_from_few_extremes(
    monkeypatch, n_features: int, density: float, random_cuts: bool
) -> None:
    def spy_extremes(measures, nodes):
        node_counts.append(len(nodes))
        return original_extremes(measures, nodes)

    rng = np.random.default_rng(0)
    node_counts = []
    original_extremes = BlockStatistics.extremes
    codes = (
        rng.integers(1, 30, (600, n_features))
        * (rng.random((600, n_features)) < density)
    ).astype(np.uint8)
    params = TreeParams(
        2,
        "gini",
        30,
        1,
        5,
        2 if random_cuts else 30,
        random_cuts,
        not random_cuts,
        np.ones(3),
        -1,
        42,
    )
    expected = grow_trees(
        codes.astype(float) if random_cuts else codes, params, in_full
    )
    monkeypatch.setattr(forest_growth, "VALUES_PER_STEP", 256)
    monkeypatch.setattr(BlockStatistics, "extremes", spy_extremes)
    np.testing.assert_equal(grow_trees(codes, params, BlockStatistics.answer), expected)
    assert 0 < sum(node_counts) < len(expected["feature"]) / 10


def test_extra_trees_on_sparse_features(monkeypatch):
    assert_same_trees_from_few_extremes(monkeypatch, 100, 0.6, random_cuts=True)


def test_bootstrapped_trees_on_sparse_features(monkeypatch):
    assert_same_trees_from_few_extremes(monkeypatch, 100, 0.6, random_cuts=False)


def test_bootstrapped_trees_on_few_dense_features(monkeypatch):
    assert_same_trees_from_few_extremes(monkeypatch, 29, 1, random_cuts=False)


@pytest.mark.parametrize("cut", [-300.0, -0.5, 0.0, 99.5, 255.0, 300.0, 1e12])
def test_uint8_block_supports_thresholds_of_any_magnitude(cut):
    keys, root = np.arange(256), np.zeros(1, int)
    params = TreeParams(1, "gini", 30, 1, 1, 2, True, False, np.ones(2), -1, 42)
    block = BinnedBlock(
        keys, keys % 2, np.zeros_like(keys), keys[:, None].astype(np.uint8)
    )
    stats = BlockStatistics(block, params, [(root, np.zeros((1, 256), int))])
    counts_above = stats.class_counts(root, root[None], np.array([[cut]]))[0, 0, 1]
    assert counts_above.tolist() == [
        *np.bincount(block.labels[keys > cut], minlength=2),
        (keys > cut).sum(),
    ]
