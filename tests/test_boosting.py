from __future__ import annotations

import pickle
from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import RDD

from tabloom.models.examples import LabelledTable
from tabloom.models.trees import boosting_histograms, boosting_training
from tabloom.models.trees.binning import BinMapper
from tabloom.models.trees.boosting import (
    GradientBoosting,
    LeafwiseBoosting,
    SecondOrderBoosting,
)
from tabloom.models.trees.boosting_bands import BandedColumns
from tabloom.models.trees.boosting_histograms import (
    HESSIAN,
    ROWS,
    CellLayout,
    Histogram,
    RowCells,
)
from tabloom.models.trees.boosting_splits import SplitConstraints, find_best_split
from tabloom.models.trees.boosting_training import BoostingRun, advance_fits
from tabloom.plans.inputs import load_labelled_digits
from tabloom.runtime.session import BROADCAST_BYTES_SETTING, overridden
from tests import brute_force
from tests.support import counted_jobs, data_dir

FEATURES = list("abcd")


@pytest.fixture(scope="module")
def noisy() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    labels = rng.choice(3, 400, p=[0.5, 0.3, 0.2])
    values = (labels[:, None] + rng.normal(0, 2, (400, 4))).round().clip(-2, 4)
    return pd.DataFrame(values, columns=FEATURES).assign(y=labels, id=np.arange(400))


@pytest.fixture(params=["by_columns", "by_rows"])
def either_tiling(spark, request) -> Iterator[None]:
    with overridden(
        spark, {BROADCAST_BYTES_SETTING: 0} if request.param == "by_rows" else {}
    ):
        yield


@pytest.fixture
def passes(monkeypatch) -> list[tuple[int, int]]:
    """Record the task count and collected bytes of each pass, excluding counts that materialize a checkpoint."""

    def collect_spy(rdd: RDD) -> list:
        result = original_collect(rdd)
        if not isinstance(result[0], int):
            pass_stats.append((rdd.getNumPartitions(), len(pickle.dumps(result))))
        return result

    pass_stats, original_collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", collect_spy)
    return pass_stats


def extract_trees(fits) -> list:
    return [
        [[values.tolist() for values in vars(trees).values()] for trees in fit.stages]
        for fit in fits
    ]


def make_examples(spark, pdf: pd.DataFrame):
    return LabelledTable(
        spark.createDataFrame(pdf).repartition(3), "y", "id"
    ).examples()


def reference_newton_steps(
    x,
    gradient,
    hessian,
    weight,
    l2,
    max_depth=99,
    max_leaves=99,
    min_rows=1,
    min_hessian=0.0,
):
    """Return each row's Newton step from a tree grown leaf-wise (best-first)."""

    def score(mask: np.ndarray) -> float:
        return gradient[mask].sum() ** 2 / (weight[mask].sum() + l2)

    leaves = [(np.ones(len(x), bool), 0)]
    while len(leaves) < max_leaves:
        splits = [
            (score(children[0]) + score(children[1]) - score(mask), leaf_idx, children)
            for leaf_idx, (mask, depth) in enumerate(leaves)
            for children in (
                (mask & (values <= threshold), mask & (values > threshold))
                for values in x.T
                for threshold in set(values)
            )
            if depth < max_depth
            and all(
                c.sum() >= min_rows and hessian[c].sum() >= min_hessian
                for c in children
            )
        ]
        gain, leaf_idx, children = max(
            splits, key=lambda split: split[0], default=(0, 0, ())
        )
        if gain <= 1e-9:
            break
        _, depth = leaves.pop(leaf_idx)
        leaves += [(child, depth + 1) for child in children]
    return sum(
        mask * -gradient[mask].sum() / (hessian[mask].sum() + l2) for mask, _ in leaves
    )


@pytest.mark.parametrize(
    ("booster", "step"),
    [
        (
            GradientBoosting(4),
            lambda x, g, h: 0.1
            * 2
            / 3
            * reference_newton_steps(x, g, h, np.ones(len(x)), 0, max_depth=3),
        ),
        (
            SecondOrderBoosting(4, max_depth=4),
            lambda x, g, h: 0.3
            * reference_newton_steps(x, g, h, h, 1, max_depth=4, min_hessian=1),
        ),
        (
            LeafwiseBoosting(4, num_leaves=9, min_samples_leaf=10),
            lambda x, g, h: 0.1
            * reference_newton_steps(x, g, h, h, 0, max_leaves=9, min_rows=10),
        ),
    ],
)
def test_boosters_match_reference(spark, either_tiling, noisy, booster, step):
    x = noisy[FEATURES].to_numpy()
    y_onehot = np.eye(3)[noisy.y]
    margins = np.tile(np.log(y_onehot.mean(axis=0)), (len(x), 1))
    for _ in range(booster.n_estimators):
        p = brute_force.softmax(margins)
        margins += np.transpose(
            [step(x, g, h) for g, h in zip((p - y_onehot).T, (p * (1 - p)).T)]
        )
    with make_examples(spark, noisy) as examples:
        scored = booster.fit(examples).score(examples.rows).orderBy("key").toPandas()
    np.testing.assert_allclose(
        np.stack(scored.probability), brute_force.softmax(margins), atol=1e-7
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 1 << 32),
    st.sampled_from(
        [
            SplitConstraints(ROWS, 1),
            SplitConstraints(HESSIAN, 1, 0.2, 1.0),
            SplitConstraints(HESSIAN, 7, 1e-3),
        ]
    ),
)
def test_band_pruning_finds_same_split_as_full_histogram(seed, constraints):
    rng, n_rows = np.random.default_rng(seed), 400
    max_codes = rng.choice([1, 3, 40, 255], 6)
    codes = (
        rng.integers(0, max_codes + 1, (n_rows, 6)) * (rng.random((n_rows, 6)) < 0.8)
    ).astype(np.uint8)
    p = rng.random((2, n_rows)) ** rng.choice([0, 1, 8, 40]) / 2
    gradients = p - (rng.random((2, n_rows)) < rng.choice([0, 0.01, 0.4]))
    derivatives = np.rint(np.stack([gradients, p * (1 - p)], axis=2) * 2**24).astype(
        np.int32
    )
    row_masks = rng.random((5, n_rows)) < [[1], [0.6], [0.2], [0.04], [0]]
    feature_masks = rng.random((5, 6)) < 0.8
    layout = CellLayout(np.arange(6), np.arange(6), np.append(0, max_codes.cumsum()))
    trees = np.arange(5) % 2

    banded = BandedColumns.of(
        codes, layout, most_leaves=rng.choice([1, np.inf, np.inf])
    )
    splits = banded.best_cuts(row_masks, trees, derivatives, feature_masks, constraints)
    cells = RowCells.of(n_rows, layout.size, *layout.occupied(codes))
    for split, tree, rows, feature_mask in zip(
        splits, trees, map(np.flatnonzero, row_masks), feature_masks
    ):
        sums = cells.sums(rows, derivatives[tree, rows], np.zeros_like(rows), 1)[:, 0]
        assert (
            split
            == find_best_split(
                Histogram.of(sums[:, -1], sums[:, :-1]),
                layout,
                feature_mask,
                constraints,
            )[0]
        )


def test_sums_stay_exact_above_max_packed_rows():
    rows = np.arange(3 * boosting_histograms.MAX_PACKED_ROWS)
    extremes = np.tile([1 - 2**24, 2**22 - 1], (len(rows), 1))
    zeros = np.zeros_like(rows)
    sums = RowCells.of(len(rows), 1, rows, zeros).sums(rows, extremes, zeros, 1)
    assert sums[:, 0].T.tolist() == 2 * [[*extremes.sum(axis=0), len(rows)]]


def test_partitioning_preserves_trees_and_fit_order(spark, noisy, monkeypatch):
    boosters = [
        LeafwiseBoosting(1 + n % 2, learning_rate=0.1 * n, num_leaves=3, row_share=0.8)
        for n in (1, 2, 3)
    ]

    def train_trees(grid: tuple[int, int] | None) -> list:
        monkeypatch.setattr(boosting_training, "column_grid", lambda _: grid)
        stage_targets = [
            (booster.start(examples), booster.n_estimators)
            for booster in [*boosters, GradientBoosting(1)]
        ]
        return extract_trees(
            advance_fits(examples, BinMapper.by_quantile(examples), stage_targets)
        )

    with make_examples(spark, noisy) as examples:
        row_partitioned_trees = train_trees(None)
        assert row_partitioned_trees == train_trees((1, 4)) == train_trees((3, 2))
    assert list(map(len, row_partitioned_trees)) == [2, 1, 2, 1]


def test_forty_fits_on_all_pixels_bound_pass_count_and_result_size(
    spark, either_tiling, passes
):
    boosters = [SecondOrderBoosting(1, 0.1 + n / 20, max_depth=4) for n in range(8)]
    with load_labelled_digits(spark, data_dir("sf0.01")).examples() as examples:
        cv_examples = examples.with_folds()
        stage_targets = [
            (booster.start(cv_examples, fold), 1)
            for booster in boosters
            for fold in range(5)
        ]
        fits = advance_fits(
            cv_examples, BinMapper.by_quantile(cv_examples), stage_targets
        )
    task_counts, result_sizes = zip(*passes)
    max_concurrent_runs = spark.sparkContext.defaultParallelism // 2 + 1
    assert len(passes) <= 4 * max_concurrent_runs and min(task_counts) > 1
    assert sum(result_sizes) < 400 * sum(len(fit.stages[0]) for fit in fits)


def test_closing_run_unpersists_cached_rdds(spark, either_tiling, noisy):
    with make_examples(spark, noisy) as examples:
        bin_mapper = BinMapper.by_quantile(examples)
        fit = GradientBoosting(max_depth=2).start(examples)
        cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
        with closing(BoostingRun(examples, bin_mapper, [fit])) as run:
            run.advance([2])
        assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_fits_span_multiple_tasks_and_share_jobs(spark, noisy, passes):
    def count_cv_jobs(n_candidates: int, n_folds: int) -> int:
        cv_examples = examples.with_folds(n_folds)
        with counted_jobs(spark) as get_job_count:
            GradientBoosting.out_of_fold(
                [GradientBoosting(2, 0.1 / n) for n in range(1, n_candidates + 1)],
                cv_examples,
            )
            return get_job_count()

    with make_examples(spark, noisy) as examples:
        assert count_cv_jobs(1, 2) == count_cv_jobs(4, 5)
    assert len(passes) == 2 * 2 * 3 and min(n_tasks for n_tasks, _ in passes) > 1


def test_max_depth_minus_one_is_unlimited_and_invalid_params_raise():
    assert LeafwiseBoosting(max_depth=-1) == LeafwiseBoosting()
    for params in (
        {"max_depth": 0},
        {"n_estimators": 0},
        {"row_share": 1.5},
        {"learning_rate": 0},
        {"num_leaves": 1},
    ):
        with pytest.raises(ValueError):
            LeafwiseBoosting(**params)
    with pytest.raises(ValueError, match="limit"):
        GradientBoosting(max_depth=-1)


def test_constant_features_predict_class_priors(spark):
    df = spark.range(8).selectExpr("id", "0 AS x", "int(id < 2) AS y")
    with LabelledTable(df, "y", "id").examples() as examples:
        scored = GradientBoosting(2).fit(examples).score(examples.rows)
        assert scored.first().probability == pytest.approx([0.75, 0.25])
