"""Tests for how boosting partitions tables that are too large for one task and broadcasts node data."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np

from tabloom.models.examples import LabelledTable
from tabloom.models.trees import boosting_by_columns
from tabloom.models.trees.binning import BinMapper
from tabloom.models.trees.boosting import SecondOrderBoosting
from tabloom.models.trees.boosting_by_columns import column_grid
from tabloom.models.trees.boosting_tiles import Workload
from tabloom.runtime.session import task_bytes
from tests.test_boosting import extract_trees


def assert_partitioned_by_features(
    spark, n_rows: int, n_fits: int, first_scored_stage: float, max_leaves: int
) -> None:
    """Assert that feature tiles fit the task memory budget for ten-class fits on 784-pixel images."""
    train = SimpleNamespace(rows=spark.range(0), n_rows=n_rows, n_folds=5)
    bin_mapper = BinMapper(
        np.dtype(np.uint8), rows_beyond=[np.array([n_rows // 5])] * 784
    )
    margins = np.zeros((n_fits, 10))
    workload = Workload(
        train,
        bin_mapper,
        np.full(784, 255),
        margins,
        np.full(n_fits, first_scored_stage),
        max_leaves,
    )
    n_groups, n_tiles = column_grid(workload)
    assert n_rows * workload.group(0, n_groups).row_bytes(784 / n_tiles) <= task_bytes(
        spark
    )


def test_large_hyperparameter_search_avoids_histogram_shuffle(spark):
    assert_partitioned_by_features(spark, 56_000, 40, 49, 32)


def test_broadcasting_nodes_produces_same_trees(spark, monkeypatch):
    df = spark.range(300).selectExpr(
        "id", "id % 3 AS y", "id % 3 + hash(id) % 4 AS a", "hash(id, 1) % 9 AS b"
    )
    booster = SecondOrderBoosting(2, max_depth=3)
    with LabelledTable(df, "y", "id").examples() as examples:
        expected = extract_trees([booster.fit(examples).fit])
        monkeypatch.setattr(boosting_by_columns, "MAX_INLINE_BYTES", 0)
        assert extract_trees([booster.fit(examples).fit]) == expected


def test_cross_validation_of_large_trees_avoids_histogram_shuffle(spark):
    assert_partitioned_by_features(spark, 70_000, 5, 0, 81)


def test_single_fit_of_large_trees_avoids_histogram_shuffle(spark):
    assert_partitioned_by_features(spark, 112_000, 1, np.inf, 81)
