"""Multiclass gradient-boosted trees: first-order, depth-wise second-order, and leaf-wise."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.models.base import (
    SCORE_COLUMNS,
    Classifier,
    Model,
    fold_jobs,
    score_held_out,
    softmax,
    with_prediction,
)
from tabloom.models.examples import NO_FOLD, Examples
from tabloom.models.trees.binning import DEFAULT_BINS, BinMapper
from tabloom.models.trees.boosting_growth import BoostingParams
from tabloom.models.trees.boosting_histograms import GRADIENT_STEP, HESSIAN, ROWS
from tabloom.models.trees.boosting_scoring import apply_all_but_last_batch
from tabloom.models.trees.boosting_splits import SplitConstraints
from tabloom.models.trees.boosting_training import BoostedFit, advance_fits
from tabloom.models.trees.explanations import importance_table
from tabloom.operators.metrics import PROBABILITY_EPSILON
from tabloom.runtime.tasks import with_batch_columns


@dataclass(frozen=True)
class BoostedModel(Model):
    """A fitted ensemble, shipped to tasks whole if it fits the broadcast limit and in batches of stages otherwise."""

    coding: BinMapper
    fit: BoostedFit
    feature_names: Sequence[str]
    compares_only: ClassVar[bool] = True

    def score(self, rows: DataFrame) -> DataFrame:
        rows, final_stages = apply_all_but_last_batch(
            rows, self.coding, {(0, None): self.fit}
        )

        def predict(batch: pa.RecordBatch) -> list[np.ndarray]:
            return with_prediction(softmax(final_stages.margins(batch)[:, 0]))

        return with_batch_columns(rows, predict, SCORE_COLUMNS, final_stages.inputs)

    def details(self, scored: DataFrame) -> dict[str, DataFrame]:
        return {
            "importances": importance_table(
                scored.sparkSession, self.feature_names, self.fit.gains
            )
        }


@dataclass(frozen=True)
class Boosting(Classifier):
    """Base class for boosted trees. Margins start at the log class priors, and each stage adds one tree per class.

    ``row_share`` is the fraction of rows sampled per stage, and ``feature_share`` the fraction of features per tree.
    A ``max_depth`` of None or -1 means unlimited depth.
    """

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = None
    min_samples_leaf: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    max_bins: int = DEFAULT_BINS
    seed: int = 42

    def __post_init__(self) -> None:
        if self.max_depth == -1:
            object.__setattr__(self, "max_depth", None)
        params = self._rule(n_classes=2)
        if (
            min(
                self.n_estimators,
                self.min_samples_leaf,
                params.max_depth,
                params.max_leaves - 1,
            )
            < 1
            or params.limits.l2 < 0
        ):
            raise ValueError(
                "Stages, leaf size and depth must be positive, leaves at least 2 and l2 not negative"
            )
        if not (
            self.learning_rate > 0
            and 0 < self.row_share <= 1
            and 0 < self.feature_share <= 1
        ):
            raise ValueError(
                "The learning rate must be positive, and shares must lie in (0, 1]"
            )
        if math.isinf(min(params.max_depth, params.max_leaves)):
            raise ValueError(
                "Boosted trees need a limit on their depth or on their leaves"
            )

    def fit(self, train: Examples) -> BoostedModel:
        mapper = BinMapper.by_quantile(train, self.max_bins)
        (fit,) = advance_fits(train, mapper, [(self.start(train), self.n_estimators)])
        return BoostedModel(mapper, fit, train.feature_names)

    @classmethod
    def out_of_fold(cls, candidates: Sequence[Self], train: Examples) -> DataFrame:
        if len({candidate.max_bins for candidate in candidates}) > 1:
            return super().out_of_fold(candidates, train)
        mapper = BinMapper.by_quantile(train, candidates[0].max_bins)
        jobs = fold_jobs(candidates, train)
        fit_specs = [
            (candidates[n].start(train, fold), candidates[n].n_estimators)
            for n, fold in jobs
        ]
        rows, final_stages = apply_all_but_last_batch(
            train.rows, mapper, dict(zip(jobs, advance_fits(train, mapper, fit_specs)))
        )
        margin_selectors = {
            (n, fold): partial(np.take, indices=n, axis=1) for n, fold in jobs
        }
        return score_held_out(
            replace(train, rows=rows),
            final_stages.margins,
            margin_selectors,
            final_stages.inputs,
        )

    def start(self, train: Examples, held_out: int = NO_FOLD) -> BoostedFit:
        """Initialize a fit with no stages from the rows outside the held-out fold."""
        class_counts = train.class_sizes(held_out)
        log_priors = np.log(
            np.maximum(class_counts / class_counts.sum(), PROBABILITY_EPSILON)
        )
        return BoostedFit(
            self._rule(len(class_counts)), held_out, log_priors, np.zeros(train.width)
        )

    def _rule(self, n_classes: int) -> BoostingParams:
        return BoostingParams(
            max_depth=math.inf if self.max_depth is None else self.max_depth,
            row_share=self.row_share,
            feature_share=self.feature_share,
            seed=self.seed,
            **self._tree_settings(n_classes),
        )

    @abstractmethod
    def _tree_settings(self, n_classes: int) -> dict:
        """Return the ``BoostingParams`` fields specific to this boosting variant."""


@dataclass(frozen=True)
class GradientBoosting(Boosting):
    """Least-squares trees on residuals, with the multinomial Newton step in each leaf (Friedman, 2001)."""

    max_depth: int | None = 3

    def _tree_settings(self, n_classes: int) -> dict:
        constraints = SplitConstraints(ROWS, self.min_samples_leaf)
        return {
            "rate": self.learning_rate * (n_classes - 1) / n_classes,
            "limits": constraints,
            "max_leaves": math.inf,
        }


@dataclass(frozen=True)
class SecondOrderBoosting(Boosting):
    """Depth-wise trees on gradients and Hessians with L2-regularized leaves (Chen and Guestrin, 2016)."""

    learning_rate: float = 0.3
    max_depth: int | None = 6
    l2: float = 1.0
    min_child_hessian: float = 1.0

    def _tree_settings(self, n_classes: int) -> dict:
        constraints = SplitConstraints(
            HESSIAN,
            self.min_samples_leaf,
            max(self.min_child_hessian, GRADIENT_STEP),
            self.l2,
        )
        return {
            "rate": self.learning_rate,
            "limits": constraints,
            "max_leaves": math.inf,
        }


@dataclass(frozen=True)
class LeafwiseBoosting(Boosting):
    """Second-order trees that always split the leaf with the highest gain next (Ke et al., 2017).

    Leaves are not regularized, so ``min_child_hessian`` is needed to keep G / H bounded when a leaf holds only a few
    confidently misclassified rows.
    """

    min_samples_leaf: int = 20
    num_leaves: int = 31
    min_child_hessian: float = 1e-3

    def _tree_settings(self, n_classes: int) -> dict:
        constraints = SplitConstraints(
            HESSIAN, self.min_samples_leaf, max(self.min_child_hessian, GRADIENT_STEP)
        )
        return {
            "rate": self.learning_rate,
            "limits": constraints,
            "max_leaves": self.num_leaves,
        }
