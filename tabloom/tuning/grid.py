"""Exhaustive grid search, implemented as a classifier that refits its best candidate."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.models.base import Classifier, Model
from tabloom.models.examples import Examples
from tabloom.tuning.cross_validation import ACCURACY, Scorer


@dataclass(frozen=True)
class GridSearchModel(Model):
    """The refitted best model, the scored parameter ``grid``, and the training rows' fold assignments."""

    best: Model
    grid: DataFrame
    folds: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        return self.best.score(df)

    def details(self, scored_df: DataFrame) -> dict[str, DataFrame]:
        splits_df = scored_df.select("key", "is_test").join(self.folds, "key", "left")
        return {
            **self.best.details(scored_df),
            "grid": self.grid,
            "sides_and_folds": splits_df,
        }


@dataclass(frozen=True)
class GridSearch(Classifier):
    """Cross-validates ``base`` with every parameter combination in ``grid``. Ties go to the first combination."""

    base: Classifier
    grid: Mapping[str, Sequence]
    scorer: Scorer = ACCURACY
    n_folds: int = 5

    def fit(self, train: Examples) -> GridSearchModel:
        param_maps = [
            dict(zip(self.grid, values)) for values in product(*self.grid.values())
        ]
        candidates = [dataclasses.replace(self.base, **params) for params in param_maps]
        cv_examples = train.with_folds(self.n_folds)
        scores = self.scorer.fold_means(
            type(self.base).out_of_fold(candidates, cv_examples), len(param_maps)
        )
        best_index = self.scorer.best(scores)
        cv_results = (
            pa.Table.from_pylist(param_maps)
            .append_column(f"cv_{self.scorer.name}", pa.array(scores, pa.float64()))
            .append_column(
                "is_best", pa.array([i == best_index for i in range(len(param_maps))])
            )
        )
        grid_df = train.rows.sparkSession.createDataFrame(cv_results)
        return GridSearchModel(
            candidates[best_index].fit(cv_examples),
            grid_df,
            cv_examples.rows.select("key", "fold"),
        )
