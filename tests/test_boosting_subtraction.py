"""Tests for histogram subtraction: tiles with many rows derive the larger child's sums from its parent and grow the same trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pytest
from pyspark import RDD

from tabloom.models.examples import Examples, LabelledTable
from tabloom.models.trees import boosting_by_columns
from tabloom.models.trees.boosting import LeafwiseBoosting
from tabloom.models.trees.boosting_bands import BandedColumns
from tabloom.models.trees.boosting_by_columns import NodeSearch
from tabloom.models.trees.boosting_histograms import HESSIAN, CellLayout, RowCells
from tabloom.models.trees.boosting_splits import SplitConstraints
from tabloom.models.trees.boosting_tiles import Gradients
from tabloom.runtime.tasks import PackedArray
from tests.support import evict_cached_blocks
from tests.test_boosting import extract_trees

BOOSTER = LeafwiseBoosting(2, num_leaves=6, min_samples_leaf=15, row_share=0.8)


@pytest.fixture
def examples(spark) -> Iterator[Examples]:
    df = spark.range(400).selectExpr(
        "id", "id % 3 AS y", "id % 3 * 40 + hash(id) % 90 AS a", "hash(-id) % 9 AS b"
    )
    with LabelledTable(df, "y", "id").examples() as dataset:
        yield dataset


@pytest.mark.parametrize("most_leaves", [1, np.inf])
def test_histogram_subtraction_skips_most_rows_of_larger_child(
    monkeypatch, most_leaves
):
    def sums_spy(cells, rows, *args):
        row_counts.append(len(rows))
        return original_sums(cells, rows, *args)

    def search(nodes, row_masks, families, parent_result=None):
        bitmaps = PackedArray.of(np.packbits(row_masks, axis=1))
        return NodeSearch(
            np.array(nodes), np.zeros_like(nodes), bitmaps, families, 0
        ).run(tile, gradients, parent_result)

    rng = np.random.default_rng(0)
    root_mask = np.ones((1, 4000), bool)
    row_counts = []
    original_sums = RowCells.sums
    layout = CellLayout(np.arange(8), np.arange(8), np.arange(9) * 255)
    tile = BandedColumns.of(
        rng.integers(0, 256, (4000, 8), np.uint8), layout, most_leaves
    )
    p, (is_positive, in_small_child) = (
        rng.uniform(0.05, 0.2, (1, 4000)),
        rng.random((2, 4000)) < 0.1,
    )
    derivatives = np.rint(
        np.stack([p - is_positive, p * (1 - p)], axis=2) * 2**24
    ).astype(np.int32)
    sample_bitmap = np.packbits(root_mask, axis=1)
    gradients = Gradients(
        derivatives,
        sample_bitmap,
        sample_bitmap[:, :1],
        [SplitConstraints(HESSIAN, 20, 1e-3)],
    )
    root = search([0], root_mask, {})
    expected = search([1, 2], [~in_small_child, in_small_child], {})
    monkeypatch.setattr(RowCells, "sums", sums_spy)
    np.testing.assert_equal(
        search([1, 2], [~in_small_child, in_small_child], {1: (0, 2)}, root), expected
    )
    assert (expected.report[0]["gain"] > 0).all() and sum(row_counts) < 1000


def test_histogram_subtraction_preserves_trees_after_eviction_without_leaking_cache(
    spark, examples, monkeypatch
):
    def evict_and_collect(rdd: RDD) -> list:
        evict_cached_blocks(spark)
        return original_collect(rdd)

    expected = extract_trees([BOOSTER.fit(examples).fit])
    original_collect = RDD.collect
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(boosting_by_columns, "MIN_LONG_ROWS", 0)
    monkeypatch.setattr(RDD, "collect", evict_and_collect)
    assert extract_trees([BOOSTER.fit(examples).fit]) == expected
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
