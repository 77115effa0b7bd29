"""The common classifier interface and a majority-class baseline."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.models.examples import Examples
from tabloom.operators.cells import union_by_name
from tabloom.runtime.frames import run_concurrently
from tabloom.runtime.tasks import to_vector, with_batch_columns

SCORE_COLUMNS = "probability array<double>, prediction int"
OUT_OF_FOLD_COLUMNS = ("candidate", "fold", "label", "probability", "prediction")


class Model(ABC):
    """A fitted classifier."""

    # True if the model only compares features with thresholds, so large values cannot cause overflow.
    compares_only: ClassVar[bool] = False

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Score the examples, replacing ``features`` with ``probability`` and ``prediction`` (a class index)."""

    def details(self, scored_df: DataFrame) -> dict[str, DataFrame]:
        """Return this model's diagnostic tables by name, given its scored rows with an ``is_test`` column."""
        return {}


class Classifier(ABC):
    """The hyperparameters of a learning algorithm, as a frozen dataclass that compares by value."""

    @abstractmethod
    def fit(self, train: Examples) -> Model:
        """Fit a model on all the training examples."""

    @classmethod
    def out_of_fold(cls, candidates: Sequence[Self], train: Examples) -> DataFrame:
        """Return ``OUT_OF_FOLD_COLUMNS`` for each row and candidate, from a model trained without the row's fold.

        Override this for algorithms that can share work between fits.
        """

        def fit_and_score(job: tuple[int, int]) -> DataFrame:
            candidate_index, fold = job
            model = candidates[candidate_index].fit(train.where(F.col("fold") != fold))
            scored_df = model.score(
                train.rows.where(F.col("fold") == fold).drop("is_test")
            )
            return scored_df.withColumn("candidate", F.lit(candidate_index)).select(
                *OUT_OF_FOLD_COLUMNS
            )

        return union_by_name(
            run_concurrently(
                train.rows.sparkSession, fit_and_score, fold_jobs(candidates, train)
            )
        )


def fold_jobs(candidates: Sequence, train: Examples) -> list[tuple[int, int]]:
    """Return (candidate index, held-out fold) for every cross-validation fit, skipping empty folds."""
    return list(
        product(
            range(len(candidates)), np.flatnonzero(train.sizes.any(axis=1)).tolist()
        )
    )


def score_held_out(
    train: Examples,
    read_features: Callable[[pa.RecordBatch], np.ndarray],
    predictors: Mapping[tuple[int, int], Callable[[np.ndarray], np.ndarray]],
    input_columns: Sequence[str] = ("features",),
) -> DataFrame:
    """Compute out-of-fold scores in one pass, given a features-to-logits function for each fold job.

    ``read_features`` receives the columns in ``input_columns``. The output also includes each row's log ``loss``,
    which stays accurate even when a probability underflows a double.
    """
    n_candidates = 1 + max(candidate_index for candidate_index, _ in predictors)
    n_classes = len(train.classes)

    def predict(batch: pa.RecordBatch) -> list[np.ndarray]:
        features = read_features(batch)
        folds = to_vector(batch["fold"])
        logits = np.zeros((len(batch), n_candidates, n_classes))
        for (candidate_index, fold), predictor in predictors.items():
            logits[folds == fold, candidate_index] = predictor(features[folds == fold])
        losses = (
            np.logaddexp.reduce(logits, axis=2)
            - logits[np.arange(len(batch)), :, to_vector(batch["label"])]
        )
        probabilities = softmax(logits.reshape(-1, n_classes)).reshape(logits.shape)
        return [
            probabilities.reshape(len(batch), -1),
            probabilities.argmax(axis=2).astype(np.int32),
            losses,
        ]

    output_schema = (
        "probabilities array<double>, predictions array<int>, losses array<double>"
    )
    return (
        with_batch_columns(
            train.rows.select("fold", "label", *input_columns),
            predict,
            output_schema,
            input_columns,
        )
        .select("*", F.posexplode("predictions").alias("candidate", "prediction"))
        .withColumn(
            "probability",
            F.slice("probabilities", F.col("candidate") * n_classes + 1, n_classes),
        )
        .select(*OUT_OF_FOLD_COLUMNS, F.col("losses")[F.col("candidate")].alias("loss"))
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def with_prediction(probabilities: np.ndarray) -> list[np.ndarray]:
    """Return the ``SCORE_COLUMNS`` values: the probabilities and the most probable class (lowest index on ties)."""
    return [probabilities, probabilities.argmax(axis=1).astype(np.int32)]


@dataclass(frozen=True)
class PriorModel(Model):
    """Predicts the training set's class priors for every row."""

    priors: list[float]

    @property
    def guess(self) -> int:
        """The majority class, with ties broken by lowest index."""
        return self.priors.index(max(self.priors))

    def score(self, df: DataFrame) -> DataFrame:
        scores = {
            "probability": collection_literal(self.priors, "array<double>"),
            "prediction": F.lit(self.guess),
        }
        return df.drop("features").withColumns(scores)


@dataclass(frozen=True)
class MajorityClass(Classifier):
    """A baseline that always predicts the most frequent class, with ties broken by lowest index."""

    def fit(self, train: Examples) -> PriorModel:
        return PriorModel((train.class_sizes() / train.n_rows).tolist())
