"""Tests for per-task class counts against a row-by-row reference."""

from __future__ import annotations

import numpy as np
import pytest

from tabloom.models.trees.binning import BinnedBlock
from tabloom.models.trees.forest_growth import BlockStatistics, TreeParams


@pytest.mark.parametrize("bootstrap", [False, True])
@pytest.mark.parametrize("filled", [0, 0.2, 1])
def test_sparse_and_dense_class_counts_match_reference(bootstrap, filled):
    rng = np.random.default_rng(0)
    keys = np.arange(90)
    nodes = np.arange(4)
    codes = (rng.integers(1, 256, (90, 12)) * (rng.random((90, 12)) < filled)).astype(
        np.uint8
    )
    labels = rng.integers(0, 3, 90)
    features = rng.integers(0, 12, (4, 5))
    params = TreeParams(1, "gini", 30, 1, 5, 256, False, bootstrap, np.ones(3), -1, 42)
    expected = np.zeros((4, 5, 256, 4))
    for key, sample_count in zip(keys, params.sample_counts(keys, np.arange(1))[0]):
        for candidate, code in enumerate(codes[key, features[key % 4]]):
            expected[key % 4, candidate, code, [labels[key], -1]] += (
                sample_count,
                sample_count > 0,
            )

    stats = BlockStatistics(
        BinnedBlock(keys, labels, np.zeros(90), codes),
        params,
        [(np.arange(1), keys[None] % 4)],
    )
    totals, cells, counts = stats.occupied_cells(nodes, features)
    np.testing.assert_array_equal(stats.class_counts(nodes, features, None), expected)
    np.testing.assert_array_equal(totals, expected[:, 0].sum(axis=1))
    np.testing.assert_array_equal(cells, np.flatnonzero(expected[..., -1]))
    np.testing.assert_array_equal(counts, expected.reshape(-1, 4)[cells])
