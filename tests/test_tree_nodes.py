"""Tests for tree traversal on large batches of rows."""

from __future__ import annotations

import numpy as np

from tabloom.models.trees.nodes import Trees


def test_bulk_partitioning_of_large_nodes_matches_per_row_traversal(monkeypatch):
    rng = np.random.default_rng(0)
    roots = np.arange(2)
    bins = rng.integers(0, 256, (20_000, 5), np.uint8)
    trees = Trees.of_leaves(np.zeros(2))
    leaves = roots
    for _ in range(7):
        split_conditions = rng.integers(0, 5, len(leaves)), rng.integers(
            0, 256, len(leaves)
        )
        leaves = trees.split(leaves, *split_conditions, np.zeros(2 * len(leaves)))[1:]
    expected = [
        trees.descend(bins, np.arange(len(bins)), np.full(len(bins), root))
        for root in roots
    ]

    def spy_descend(self, features, rows, nodes):
        start_nodes.append(nodes)
        return original_descend(self, features, rows, nodes)

    start_nodes, original_descend = [], Trees.descend
    monkeypatch.setattr(Trees, "descend", spy_descend)
    np.testing.assert_array_equal(trees.leaves(bins, roots), expected)
    assert not np.isin(start_nodes, roots).any()
