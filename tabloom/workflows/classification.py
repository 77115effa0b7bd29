"""Train, evaluate and report on classifiers selected by name."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.models.base import Classifier, MajorityClass, Model
from tabloom.models.examples import Examples, LabelledTable
from tabloom.models.linear import OneVsRestLogistic, SoftmaxRegression
from tabloom.models.neighbours.classifier import KNearestNeighbours
from tabloom.models.svm import LinearSvm
from tabloom.models.trees.boosting import (
    Boosting,
    GradientBoosting,
    LeafwiseBoosting,
    SecondOrderBoosting,
)
from tabloom.models.trees.forests import DecisionTree, ExtraTrees, RandomForest
from tabloom.operators.cells import union_by_name
from tabloom.operators.metrics import evaluate_models
from tabloom.runtime.frames import run_concurrently
from tabloom.runtime.session import cores_shared_by
from tabloom.runtime.storage import checkpoint, make_unique_path
from tabloom.sources.snapshots import write_tables
from tabloom.tuning.grid import GridSearch
from tabloom.workflows.results import ResultStore

logger = logging.getLogger(__name__)

# Hyperparameter grid for k-nearest neighbours, listed in tie-breaking order.
NEIGHBOUR_GRID = {
    "metric": ("euclidean", "manhattan"),
    "n_neighbors": (3, 5, 7, 9, 11),
    "weights": ("uniform", "distance"),
}

_classifiers: dict[str, Classifier] = {
    "dummy_classifier": MajorityClass(),
    "logistic_regression": SoftmaxRegression(),
    "logistic_regression_softmax": SoftmaxRegression(),
    "logistic_regression_one_vs_rest": OneVsRestLogistic(),
    "support_vector_machine": LinearSvm(),
    "k_neighbors": GridSearch(KNearestNeighbours(), NEIGHBOUR_GRID),
    "k_nearest_neighbors": KNearestNeighbours(standardise=True),
    "decision_tree": DecisionTree(),
    "random_forest": RandomForest(),
    "extra_trees": ExtraTrees(),
    "gradient_boosting": GradientBoosting(),
    "extreme_gradient_boosting": SecondOrderBoosting(),
    "light_gradient_boosting_machine": LeafwiseBoosting(),
}

Specification = Mapping[str, Mapping[str, Any]]


def register_classifier(name: str, classifier: Classifier) -> None:
    """Register a classifier with its default hyperparameters so that specifications can refer to it by name."""
    _classifiers[name] = classifier


def get_classifier(name: str, **overrides: Any) -> Classifier:
    """Return a copy of the registered classifier with the given hyperparameters overridden."""
    if name not in _classifiers:
        raise ValueError(
            f"Unknown classifier {name!r}; registered are {sorted(_classifiers)}"
        )
    return dataclasses.replace(_classifiers[name], **overrides)


class Holdout(NamedTuple):
    """Train/test split configuration."""

    test_share: float = 0.2
    stratified: bool = True


class CandidateModel(NamedTuple):
    """A classifier to evaluate, with its result title and holdout configuration."""

    title: str
    classifier: Classifier
    holdout: Holdout = Holdout()

    @classmethod
    def of(cls, name: str, title: str | None = None, **options: Any) -> CandidateModel:
        """Create a candidate from a registered classifier. ``options`` are holdout fields and hyperparameters."""
        holdout = Holdout(
            **{
                field: options.pop(field)
                for field in Holdout._fields
                if field in options
            }
        )
        return cls(title or name, get_classifier(name, **options), holdout)


@dataclass(frozen=True)
class Evaluation:
    """A fitted model with all ``scored`` rows, its single-row test ``result`` and its saved ``details`` tables."""

    train: Examples
    model: Model
    scored: DataFrame
    details: dict[str, DataFrame]
    result: DataFrame

    def labelled_rows(self, key: str) -> DataFrame:
        """Return the scored rows with ``label`` and the prediction columns decoded to the original labels."""
        encoded_columns = [
            name
            for name in self.scored.columns
            if name == "label" or name.endswith("prediction")
        ]
        decoded_df = self.scored.withColumns(
            {name: self.train.class_name(F.col(name)) for name in encoded_columns}
        )
        return decoded_df.withColumnRenamed("key", key)


class Evaluator:
    """Evaluates classifiers on one set of examples, writing to ``folder``.

    Results go to the store in 'results', and each model's detail tables to 'models/<title>'.
    """

    def __init__(self, examples: Examples, folder: str | None = None):
        self.examples = examples
        self.spark = examples.rows.sparkSession
        self.folder = folder or make_unique_path(self.spark, "classifiers")
        self.store = ResultStore(self.spark, f"{self.folder}/results")
        self._splits: dict[Holdout, tuple[Examples, Examples]] = {}

    def split(self, holdout: Holdout = Holdout()) -> tuple[Examples, Examples]:
        """Return all examples with an ``is_test`` flag, and the training set. Splits are cached per holdout."""
        if holdout not in self._splits:
            split_examples = self.examples.with_holdout(*holdout)
            self._splits[holdout] = split_examples, split_examples.where("NOT is_test")
        return self._splits[holdout]

    def evaluate(self, candidates: Sequence[CandidateModel]) -> dict[str, Evaluation]:
        """Train the candidates concurrently, compute all their metrics in one job, and save the results."""
        by_title = {candidate.title: candidate for candidate in candidates}
        run_concurrently(
            self.spark, self.split, {candidate.holdout for candidate in candidates}
        )
        with cores_shared_by(
            self.spark,
            sum(isinstance(c.classifier, Boosting) for c in by_title.values()),
        ):
            trained = dict(
                zip(
                    by_title,
                    run_concurrently(self.spark, self._train, by_title.values()),
                )
            )
        test_predictions_df = union_by_name(
            scored_df.where("is_test").select(
                F.lit(title).alias("title"), "label", "prediction", "probability"
            )
            for title, (_, _, scored_df, _) in trained.items()
        )
        self.store.save(
            evaluate_models(test_predictions_df, ["title"], self.examples.classes)
        )
        results_df = self.store.load(list(trained))
        return {
            title: Evaluation(
                *trained[title], results_df.where(F.col("title") == title)
            )
            for title in trained
        }

    def _train(
        self, candidate: CandidateModel
    ) -> tuple[Examples, Model, DataFrame, dict[str, DataFrame]]:
        """Fit a candidate and return the training set, the model, all scored rows and the saved detail tables."""
        split_examples, train = self.split(candidate.holdout)
        logger.info(
            "Training %s as %s on %d rows",
            candidate.classifier,
            candidate.title,
            train.n_rows,
        )
        model = candidate.classifier.fit(train)
        scored_df = checkpoint(model.score(split_examples.rows))
        model_dir = f"{self.folder}/models/{quote(candidate.title, safe='')}"
        return (
            train,
            model,
            scored_df,
            write_tables(self.spark, model.details(scored_df), model_dir),
        )


def compare_classifiers(
    table: LabelledTable, specification: Specification, output_dir: str | None = None
) -> dict[str, Evaluation]:
    """Evaluate each ``{classifier name: options}`` on the table and return the evaluations by title.

    Options are the classifier's hyperparameters, plus ``title``, ``test_share`` and ``stratified``.
    """
    candidates = [
        CandidateModel.of(name, **options) for name, options in specification.items()
    ]
    with table.examples() as examples:
        return Evaluator(examples, output_dir).evaluate(candidates)
