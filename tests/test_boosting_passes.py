"""Tests for the cost of one pass over feature tiles: task count, record size and band pruning."""

from __future__ import annotations

import pickle
from types import SimpleNamespace

import numpy as np
import pytest

from tabloom.models.trees import boosting_by_columns
from tabloom.models.trees.binning import BinMapper
from tabloom.models.trees.boosting_bands import BandedColumns
from tabloom.models.trees.boosting_histograms import HESSIAN, CellLayout
from tabloom.models.trees.boosting_splits import SplitConstraints
from tabloom.models.trees.boosting_tiles import Workload
from tabloom.runtime.resident import dealt, derive_cached_rdd, zip_partitions
from tabloom.runtime.tasks import ship_package


@pytest.mark.parametrize("cores", [4, 6, 8, 12])
def test_five_folds_of_sparse_images_use_two_tiles_each(spark, monkeypatch, cores):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    train = SimpleNamespace(rows=spark.range(0), n_rows=70_000, n_folds=5)
    bin_mapper = BinMapper(np.dtype(np.uint8), rows_beyond=[np.array([14_000])] * 784)
    workload = Workload(
        train, bin_mapper, np.full(784, 255), np.zeros((5, 10)), np.zeros(5), 81
    )
    assert boosting_by_columns.column_grid(workload) == (5, 2)


def test_large_arrays_round_trip_through_small_cached_records(spark):
    def make_arrays(*_):
        return {
            "long": np.arange(300_001),
            "short": np.arange(3),
            "turned": np.arange(1e5).reshape(4, -1).T,
        }

    ship_package(spark)
    rdd = derive_cached_rdd(
        make_arrays, dealt(spark.sparkContext.parallelize([(0, 0), (1, 1)]), 2)
    )
    assert rdd.map(lambda record: len(pickle.dumps(record))).max() < 200_000
    np.testing.assert_equal(
        zip_partitions(lambda *values: values, rdd, rdd).collect(), [make_arrays()] * 4
    )


@pytest.mark.parametrize(
    "limits",
    [SplitConstraints(HESSIAN, 20, 1e-3), SplitConstraints(HESSIAN, 1, 1.0, 1.0)],
)
def test_min_gain_prunes_all_bands_if_unreachable_and_keeps_splits_if_met(limits):
    rng = np.random.default_rng(0)
    layout = CellLayout(np.arange(8), np.arange(8), np.arange(9) * 255)
    tile = BandedColumns.of(rng.integers(0, 256, (4000, 8), np.uint8), layout)
    p = rng.uniform(0.05, 0.2, (1, 4000))
    is_positive = rng.random(4000) < 0.1
    derivatives = np.rint(
        np.stack([p - is_positive, p * (1 - p)], axis=2) * 2**24
    ).astype(np.int32)
    search_args = (
        rng.random((30, 4000)) < 0.1,
        np.zeros(30, int),
        derivatives,
        np.ones((30, 8), bool),
        limits,
    )
    splits = tile.best_cuts(*search_args)
    np.testing.assert_array_equal(
        tile.best_cuts(*search_args, floors=splits["gain"]), splits
    )
    assert (
        splits["gain"].all()
        and not tile.best_cuts(*search_args, floors=100 * splits["gain"])["gain"].any()
    )
