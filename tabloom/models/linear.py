"""Logistic classifiers: multinomial and one-versus-rest.

Both minimise ``c`` times the summed loss plus half the squared L2 norm of the weights, on unscaled features and with
unregularised intercepts. Single fits, cross-validation folds and hyperparameter search trials all use
:mod:`tabloom.models.softmax_solver`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.models.base import (
    SCORE_COLUMNS,
    Classifier,
    Model,
    fold_jobs,
    score_held_out,
    softmax,
    with_prediction,
)
from tabloom.models.descent import Hyperplanes, run_solvers
from tabloom.models.examples import NO_FOLD, Examples
from tabloom.models.softmax_solver import SoftmaxProblem, measure_trials, solve_softmax
from tabloom.operators.ranking_metrics import pairwise_auc
from tabloom.runtime.tasks import to_matrix, with_batch_columns


def _solve(train: Examples, problems: Sequence[SoftmaxProblem]) -> list[Hyperplanes]:
    return run_solvers(
        train,
        (solve_softmax(problem, train.width) for problem in problems),
        measure_trials,
    )


@dataclass(frozen=True)
class SoftmaxModel(Model):
    """A fitted multinomial logistic regression model. Scoring also adds a ``logits`` column."""

    planes: Hyperplanes

    def score(self, rows: DataFrame) -> DataFrame:
        def predict(batch: pa.RecordBatch) -> list[np.ndarray]:
            logits = self.planes(to_matrix(batch["features"]))
            return [logits, *with_prediction(softmax(logits))]

        return with_batch_columns(
            rows, predict, f"logits array<double>, {SCORE_COLUMNS}", ["features"]
        )

    def details(self, scored_df: DataFrame) -> dict[str, DataFrame]:
        auc_df = pairwise_auc(
            scored_df.where("is_test"), ["is_test"], len(self.planes.intercepts)
        )
        return {
            "pairwise_roc_auc": auc_df.agg(F.avg("pair_auc").alias("macro_auc")),
            "convergence": self.planes.convergence(scored_df.sparkSession),
        }


@dataclass(frozen=True)
class SoftmaxRegression(Classifier):
    """Multinomial logistic regression. ``balanced`` gives each class the same total weight."""

    c: float = 1.0
    max_iter: int = 100
    balanced: bool = False
    tolerance: float = 1e-6

    def fit(self, train: Examples) -> SoftmaxModel:
        return SoftmaxModel(*_solve(train, [self._problem(train, NO_FOLD)]))

    @classmethod
    def out_of_fold(cls, candidates: Sequence[Self], train: Examples) -> DataFrame:
        jobs = fold_jobs(candidates, train)
        fitted = _solve(
            train,
            [
                candidates[candidate_idx]._problem(train, fold)
                for candidate_idx, fold in jobs
            ],
        )
        return score_held_out(
            train, lambda batch: to_matrix(batch["features"]), dict(zip(jobs, fitted))
        )

    def _problem(self, train: Examples, held_out: int) -> SoftmaxProblem:
        counts = train.class_sizes(held_out)
        weights = self.c * train.class_weights(self.balanced, held_out)
        outcomes = np.arange(len(counts))
        return SoftmaxProblem(
            weights,
            outcomes,
            len(outcomes),
            counts,
            held_out,
            self.max_iter,
            self.tolerance,
        )


@dataclass(frozen=True)
class OneVsRestModel(Model):
    """A fitted one-versus-rest model. Scoring also adds ``margins``; probabilities are their normalised sigmoids."""

    planes: Hyperplanes

    def score(self, rows: DataFrame) -> DataFrame:
        def predict(batch: pa.RecordBatch) -> list[np.ndarray]:
            margins = self.planes(to_matrix(batch["features"]))
            log_sigmoids = -np.logaddexp(0, -margins)
            return [
                margins,
                softmax(log_sigmoids),
                margins.argmax(axis=1).astype(np.int32),
            ]

        return with_batch_columns(
            rows, predict, f"margins array<double>, {SCORE_COLUMNS}", ["features"]
        )

    def details(self, scored_df: DataFrame) -> dict[str, DataFrame]:
        return {"convergence": self.planes.convergence(scored_df.sparkSession)}


@dataclass(frozen=True)
class OneVsRestLogistic(Classifier):
    """One-versus-rest logistic regression, with one binary model per class."""

    c: float = 1.0
    max_iter: int = 100
    tolerance: float = 1e-6

    def fit(self, train: Examples) -> OneVsRestModel:
        """Fit each binary model as a two-class softmax with ``c / 2``, then take the difference of its hyperplanes."""
        counts = train.class_sizes()
        classes = np.arange(len(train.classes))
        weights = np.full(len(counts), self.c / 2)
        args = (NO_FOLD, self.max_iter, self.tolerance)
        fitted = _solve(
            train,
            [
                SoftmaxProblem(weights, (classes == label) * 1, 2, counts, *args)
                for label in classes
            ],
        )
        binary = [
            replace(
                p, weights=np.diff(p.weights, axis=0), intercepts=np.diff(p.intercepts)
            )
            for p in fitted
        ]
        return OneVsRestModel(Hyperplanes.joined(binary, train.width))
