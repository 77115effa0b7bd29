"""Tests for when a feature tile's histogram cells are aggregated into bands."""

from __future__ import annotations

import numpy as np
import pytest

from tabloom.models.trees.boosting_bands import BandedColumns
from tabloom.models.trees.boosting_histograms import CellLayout


@pytest.mark.parametrize(("width", "is_banded"), [(15, False), (200, True)])
def test_only_wide_tiles_use_banded_histograms(width, is_banded):
    codes = np.random.default_rng(0).integers(0, 256, (5000, width), np.uint8)
    layout = CellLayout(np.arange(width), np.arange(width), np.arange(width + 1) * 255)
    assert (
        BandedColumns.of(codes, layout, most_leaves=32).by_row.size < layout.size / 10
    ) == is_banded
