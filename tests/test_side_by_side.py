"""Tests that candidate models trained concurrently share bin edges and CPU cores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tabloom.models.examples import LabelledTable
from tabloom.models.trees import binning, boosting_by_columns, boosting_training
from tabloom.models.trees.binning import BinMapper
from tabloom.models.trees.boosting import GradientBoosting
from tabloom.models.trees.forest_growth import POISSON_CDF, TreeParams
from tabloom.models.trees.nodes import splitmix64_hash, uniform
from tabloom.runtime.session import get_core_count
from tabloom.runtime.tasks import to_arrow
from tabloom.workflows.classification import CandidateModel, Evaluator


def test_concurrent_boosters_compute_bin_edges_once_and_each_plan_for_half_the_cores(
    spark, tmp_path, monkeypatch
):
    def spy_bin_edges(*args):
        edge_tables.append(compute_bin_edges(*args))
        return edge_tables[-1]

    def spy_column_grid(workload):
        grid = boosting_by_columns.column_grid(workload)
        grids.append(grid)
        return grid

    edge_tables = []
    grids = []
    compute_bin_edges = binning._cut_table
    n_cores = get_core_count(spark)
    monkeypatch.setattr(binning, "_cut_table", spy_bin_edges)
    monkeypatch.setattr(boosting_training, "column_grid", spy_column_grid)
    monkeypatch.setattr(boosting_by_columns, "VALUES_PER_TILE", 1)
    df = spark.range(200).selectExpr(
        "id", "id % 2 AS y", *[f"hash(id, {n}) % 9 AS x{n}" for n in range(8)]
    )
    booster = GradientBoosting(1, max_depth=1)
    with LabelledTable(df, "y", "id").examples() as examples:
        evaluator = Evaluator(examples, str(tmp_path))
        evaluator.evaluate([CandidateModel(name, booster) for name in "abcd"])
        booster.fit(evaluator.split()[1])
    assert len(edge_tables) == 1 and grids == [(1, n_cores // 2)] * 4 + [(1, n_cores)]


@pytest.mark.parametrize(("low", "high"), [(0, 256), (-1, 256), (0, 257)])
def test_small_integer_bin_index_equals_number_of_edges_below_value(low, high):
    values = np.arange(low, high, dtype=np.int16).repeat(300).reshape(-1, 3)
    bin_edges = [np.array([]), np.array([-0.5, 7, 255.5]), np.arange(255) + 0.5]
    bins = BinMapper(np.dtype(np.uint8), bin_edges).encode(
        pa.record_batch({"features": to_arrow(values)})
    )
    np.testing.assert_array_equal(
        bins.T,
        [(edges[:, None] < x).sum(axis=0) for edges, x in zip(bin_edges, values.T)],
    )


def test_bootstrap_counts_match_poisson_inverse_cdf_of_uniform_draws():
    keys, tree_ids = np.arange(50_000), np.arange(3)
    params = TreeParams(3, "gini", 30, 1, 5, 256, False, True, np.ones(3), -1, 42)
    uniform_draws = uniform(
        splitmix64_hash(splitmix64_hash(keys, 42), tree_ids[:, None])
    )
    np.testing.assert_array_equal(
        params.sample_counts(keys, tree_ids), POISSON_CDF.searchsorted(uniform_draws)
    )
