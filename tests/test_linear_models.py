"""The linear classifiers converge to the optimum of their documented objective functions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tabloom.models.examples import LabelledTable
from tabloom.models.linear import OneVsRestLogistic, SoftmaxRegression
from tabloom.models.svm import LinearSvm
from tabloom.sources.datasets import TRAITS
from tests import brute_force
from tests.support import data_dir


@pytest.fixture(scope="module")
def respondents():
    """Return the trait matrix and label indices, both ordered by id, and the class names."""
    users = brute_force.load_respondents(data_dir("sf0.01"))
    class_names, labels = np.unique(users.personality_type, return_inverse=True)
    return users[list(TRAITS)].to_numpy(), labels, class_names


def run(spark, job, *output_dir):
    return (
        job(spark, data_dir("sf0.01"), *output_dir)
        .toPandas()
        .sort_values("id", ignore_index=True)
    )


def test_batched_fits_each_converge_to_their_own_optimum(spark):
    columns = [
        "id",
        "id % 5 % 3 AS y",
        "100 + id % 5 % 3 + hash(id) / 1e9 AS x",
        "hash(id, 1) / 1e9 AS z",
        "7 AS same",
    ]
    candidates = [
        SoftmaxRegression(0.05, tolerance=1e-12),
        SoftmaxRegression(2, balanced=True, tolerance=1e-12),
    ]
    with LabelledTable(
        spark.range(150).selectExpr(*columns), "y", "id"
    ).examples() as examples:
        cv_examples = examples.with_folds(2)
        pdf = cv_examples.rows.toPandas()
        scored_pdf = SoftmaxRegression.out_of_fold(candidates, cv_examples).toPandas()
    x = np.stack(pdf.features)
    y = pdf.label.to_numpy()
    for (candidate_idx, fold), held_out in scored_pdf.groupby(["candidate", "fold"]):
        is_train = (pdf.fold != fold).to_numpy()
        candidate = candidates[candidate_idx]
        weights = cv_examples.class_weights(candidate.balanced, fold)[y[is_train]]
        centred = x - x.mean(axis=0)
        optimum = brute_force.fit_softmax_newton(
            centred[is_train], y[is_train], weights, penalty=1 / candidate.c
        )
        expected = brute_force.softmax(
            brute_force.add_intercept_column(centred[~is_train]) @ optimum.T
        )
        np.testing.assert_allclose(np.stack(held_out.probability), expected, atol=1e-5)


def make_examples(spark, x: np.ndarray, y: np.ndarray):
    df = spark.createDataFrame(
        pd.DataFrame({"id": np.arange(len(y)), "y": y, "x": x.tolist()})
    )
    return LabelledTable(df, "y", "id", "x").examples()


@pytest.mark.parametrize("outlier", [1e5, 1e7])
def test_softmax_converges_despite_extreme_outlier(spark, respondents, outlier):
    x, y = respondents[0].copy(), respondents[1]
    x[np.argmax(y == 0), 0] = outlier
    with make_examples(spark, x, y) as examples:
        hyperplanes = SoftmaxRegression().fit(examples).planes
    # The L2 penalty makes the objective strongly convex, so the gradient bounds the distance to the optimum.
    residuals = brute_force.softmax(hyperplanes(x)) - np.eye(3)[y]
    assert (
        np.abs(residuals.T @ x + hyperplanes.weights).max() < 5e-3
        and np.abs(residuals.sum(axis=0)).max() < 1e-3
    )
    assert hyperplanes.converged and hyperplanes.iterations < 30


def test_fit_is_independent_of_other_candidates_and_reports_non_convergence(
    spark, caplog
):
    images, pixels = brute_force.load_digits(data_dir())
    candidates = [SoftmaxRegression(0.5, max_iter=4), SoftmaxRegression(2, max_iter=3)]
    with make_examples(spark, pixels, images.label.to_numpy()) as examples:
        cv_examples = examples.with_folds(2)
        batched = (
            SoftmaxRegression.out_of_fold(candidates, cv_examples)
            .where("candidate = 0")
            .toPandas()
        )
        standalone = SoftmaxRegression.out_of_fold(
            candidates[:1], cv_examples
        ).toPandas()
        hyperplanes = candidates[0].fit(examples).planes
    np.testing.assert_allclose(
        np.stack(batched.probability), np.stack(standalone.probability), atol=1e-9
    )
    assert (
        hyperplanes.convergence(spark).collect() == [(False, 4)]
        and "stopped before their optimum" in caplog.text
    )


def test_svm_converges_within_tolerance_on_784_features(spark):
    images, pixels = brute_force.load_digits(data_dir("sf0.01"))
    mask = images.label.isin([3, 8]).to_numpy()
    x = pixels[mask]
    signs = np.where(images.label[mask] == 3, 1, -1)
    with make_examples(spark, x, -signs) as examples:
        hyperplanes = LinearSvm().fit(examples).planes
    dual_target = (
        np.maximum(1 - signs * hyperplanes(x)[:, 0], 0).sum()
        + np.square(hyperplanes.weights).sum() / 2
    ) / 1.002
    assert (
        hyperplanes.converged
        and brute_force.svm_dual_bound(x - x.mean(axis=0), signs, dual_target)
        >= dual_target
    )


@pytest.mark.parametrize(
    "classifier", [SoftmaxRegression(), OneVsRestLogistic(), LinearSvm()]
)
def test_class_without_training_rows_is_never_predicted(spark, classifier):
    df = spark.range(12).selectExpr(
        "id", "id % 2 * 10 AS x", "1 AS same", "if(id % 2 = 0, 'b', 'c') AS kind"
    )
    with LabelledTable(df, "kind", "id", classes="abc").examples() as examples:
        scored = classifier.fit(examples).score(examples.rows).collect()
    assert [row.prediction for row in scored] == [row.label for row in scored]
