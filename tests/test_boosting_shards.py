"""Tests that peak memory while building a row shard is bounded relative to its input size."""

from __future__ import annotations

import tracemalloc

import numpy as np

from tabloom.models.trees.boosting_by_rows import SparseShard
from tabloom.models.trees.boosting_histograms import CellLayout, RowCells


def test_shard_construction_has_bounded_peak_memory():
    codes = np.random.default_rng(0).integers(0, 256, (100_000, 29), np.uint8)
    layout = CellLayout(np.arange(29), np.arange(29), np.arange(30) * 255)
    tracemalloc.start()
    row_cells = SparseShard.of(codes, layout).by_row
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_equal(
        row_cells, RowCells.of(len(codes), layout.size, *layout.occupied(codes))
    )
    assert peak_bytes < 10 * codes.nbytes
