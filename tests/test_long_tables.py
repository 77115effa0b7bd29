"""Passes over dense tables with many rows read only the data they need."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from tabloom.models.trees import forest_trunks
from tabloom.models.trees.binning import BinnedBlock
from tabloom.models.trees.boosting_by_rows import DenseShard, SparseShard
from tabloom.models.trees.boosting_histograms import CellLayout
from tabloom.models.trees.forest_growth import Frontier, TreeParams, NodeRequest
from tabloom.models.trees.nodes import Trees


def test_dense_shard_uses_one_byte_per_code_and_matches_sparse_sums():
    rng = np.random.default_rng(0)
    layout = CellLayout(np.arange(3), np.arange(3), np.array([0, 255, 256, 296]))
    codes = rng.integers(0, 256, (100_000, 3), np.uint8)
    row_idx = np.flatnonzero(rng.random(100_000) < 0.8)
    grad_hess = rng.integers([-(2**24), 0], [2**24, 2**22], (len(row_idx), 2), np.int32)
    dense = DenseShard.of(codes, layout)
    np.testing.assert_array_equal(
        dense.sums(row_idx, grad_hess),
        SparseShard.of(codes, layout).sums(row_idx, grad_hess),
    )
    assert len(pickle.dumps(dense)) < 1.01 * codes.nbytes


@pytest.mark.parametrize("is_rare", [False, True])
def test_feature_sampling_scans_all_rows_only_if_a_feature_might_be_constant(is_rare):
    keys, root = np.arange(50_000), np.zeros(1, int)
    codes = np.random.default_rng(0).integers(0, 256, (len(keys), 4), np.uint8)
    if is_rare:
        codes[:, 2] = keys == 777
    params = TreeParams(1, "gini", 30, 1, 4, 256, False, False, np.ones(2), -1, 42)
    request = NodeRequest(
        params, Trees.of_leaves(np.zeros(1)), Frontier.of_roots(params, len(keys)), 8
    )
    stats = forest_trunks._get_block_statistics(
        request, BinnedBlock(keys, keys % 2, np.zeros_like(keys), codes)
    )
    features, _ = request.decide(stats.measure(request))
    n_read = stats.occupied_cells(root, features).totals[0, -1]
    assert sorted(features[0]) == [0, 1, 2, 3]
    assert n_read == len(keys) if is_rare else n_read < len(keys) / 10
