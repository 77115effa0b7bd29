"""K-nearest-neighbours classification with uniform or distance-weighted voting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.arrays import first_greatest
from tabloom.functions.columns import collection_literal
from tabloom.models.base import OUT_OF_FOLD_COLUMNS, Classifier, Model
from tabloom.models.examples import Examples
from tabloom.models.neighbours.distances import METRICS
from tabloom.models.neighbours.search import NeighbourIndex, MetricSpace
from tabloom.operators.cells import union_by_name
from tabloom.runtime.frames import run_concurrently
from tabloom.runtime.storage import checkpoint

VOTE_WEIGHTS = ("uniform", "distance")
# The sample needed to validate a recall target grows as the target nears 1; this cap keeps it below 6,000 rows.
MAX_RECALL = 0.99
# The Minkowski distance uses p=2.
METRIC_ALIASES = {"minkowski": "euclidean"}


def add_vote_predictions(
    df: DataFrame, n_classes: int, weight_by_distance: Column
) -> DataFrame:
    """Add ``probability`` and ``prediction`` from the ``neighbours``; ties go to the first class.

    Votes are uniform, or weighted by 1 / distance where ``weight_by_distance`` is true. In that case, if any
    neighbours are at distance 0, only their votes count.
    """

    def add_vote(total: Column, neighbour: Column) -> Column:
        has_exact_match = F.get("neighbours", 0)["distance"] == 0
        return total + (
            F.when(~weight_by_distance, 1.0)
            .when(has_exact_match, (neighbour["distance"] == 0).cast("double"))
            .otherwise(1 / neighbour["distance"])
        )

    def compute_probability(label: Column) -> Column:
        class_neighbours = F.filter(
            "neighbours", lambda neighbour: neighbour["label"] == label
        )
        return F.aggregate(class_neighbours, F.lit(0.0), add_vote) / F.col("_votes")

    probabilities = F.transform(
        F.sequence(F.lit(0), F.lit(n_classes - 1)), compute_probability
    )
    return (
        df.withColumn("_votes", F.aggregate("neighbours", F.lit(0.0), add_vote))
        .withColumn("probability", F.when(F.col("_votes") > 0, probabilities))
        .withColumn("prediction", first_greatest(F.col("probability")))
        .drop("_votes")
    )


@dataclass(frozen=True)
class NeighbourModel(Model):
    """A k-NN model backed by the indexed training table. Scoring also adds a ``neighbours`` column.

    Rows that ``is_test`` marks as training rows would match themselves, so their scores are null.
    """

    settings: KNearestNeighbours
    index: NeighbourIndex
    n_classes: int

    def score(self, rows: DataFrame) -> DataFrame:
        recall = self.settings.recall
        queries_df = rows.where("is_test") if "is_test" in rows.columns else rows
        neighbours_df = (
            self.index.exact(queries_df)
            if recall is None
            else self.index.approximate(queries_df, recall)
        )
        joined_df = rows.drop("features").join(neighbours_df, "key", "left")
        return add_vote_predictions(
            joined_df, self.n_classes, F.lit(self.settings.weights == "distance")
        )


@dataclass(frozen=True)
class KNearestNeighbours(Classifier):
    """A k-NN classifier that uses exact search, or approximate search if a minimum ``recall`` is given.

    ``standardise`` divides each feature by its population standard deviation in the training rows (1 if constant).
    """

    n_neighbors: int = 5
    weights: str = "uniform"
    metric: str = "euclidean"
    standardise: bool = False
    recall: float | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "metric", METRIC_ALIASES.get(self.metric, self.metric))
        if (
            self.metric not in METRICS
            or self.weights not in VOTE_WEIGHTS
            or self.n_neighbors < 1
        ):
            raise ValueError(
                f"Choose a metric of {METRICS}, weights of {VOTE_WEIGHTS} and a positive count"
            )
        if self.recall is not None and not 0 < self.recall <= MAX_RECALL:
            raise ValueError(
                f"A recall must lie in (0, {MAX_RECALL}]; leave it out for exact neighbours"
            )

    def fit(self, train: Examples) -> NeighbourModel:
        space = MetricSpace(
            self.metric, _feature_stddevs(train) if self.standardise else 1.0
        )
        build_index = (
            NeighbourIndex.for_approximate_search
            if self.recall
            else NeighbourIndex.for_exact_search
        )
        return NeighbourModel(
            self, build_index(train, space, self.n_neighbors), len(train.classes)
        )

    @classmethod
    def out_of_fold(cls, candidates: Sequence[Self], train: Examples) -> DataFrame:
        if any(candidate.standardise or candidate.recall for candidate in candidates):
            return super().out_of_fold(candidates, train)
        max_k = max(candidate.n_neighbors for candidate in candidates)
        return FoldNeighbours(train, max_k).scores(candidates)


class FoldNeighbours:
    """Caches each training row's ``k`` nearest out-of-fold neighbours, so candidates share one search per metric."""

    def __init__(self, train: Examples, k: int):
        self._train, self._k = train, k
        self._lists: dict[str, DataFrame] = {}

    def scores(self, candidates: Sequence[KNearestNeighbours]) -> DataFrame:
        """Return out-of-fold scores for exact, unscaled candidates with up to ``k`` neighbours."""
        metrics = sorted({candidate.metric for candidate in candidates})
        uncached = [metric for metric in metrics if metric not in self._lists]
        self._lists.update(
            zip(
                uncached,
                run_concurrently(self._train.rows.sparkSession, self._search, uncached),
            )
        )
        metric_dfs = []
        for metric in metrics:
            params = [
                {
                    "candidate": candidate_idx,
                    "k": candidate.n_neighbors,
                    "weights": candidate.weights,
                }
                for candidate_idx, candidate in enumerate(candidates)
                if candidate.metric == metric
            ]
            param_cols = F.inline(
                collection_literal(
                    params, "array<struct<candidate: int, k: int, weights: string>>"
                )
            )
            metric_dfs.append(self._lists[metric].select("*", param_cols))
        top_k_df = union_by_name(metric_dfs).withColumn(
            "neighbours", F.slice("neighbours", 1, F.col("k"))
        )
        scored_df = add_vote_predictions(
            top_k_df, len(self._train.classes), F.col("weights") == "distance"
        )
        return scored_df.select(*OUT_OF_FOLD_COLUMNS)

    def _search(self, metric: str) -> DataFrame:
        index = NeighbourIndex.for_exact_search(
            self._train, MetricSpace(metric), self._k
        )
        neighbours_df = index.exact(self._train.rows, across_folds=True)
        return checkpoint(
            self._train.rows.select("key", "fold", "label").join(neighbours_df, "key")
        )


def _feature_stddevs(train: Examples) -> np.ndarray:
    """Return each feature's population standard deviation, or 1 if the feature is constant."""
    summary = Summarizer.metrics("variance", "min", "max").summary(
        array_to_vector(F.col("features"))
    )
    variance, mins, maxs = (
        vector.toArray() for vector in train.rows.agg(summary).first()[0]
    )
    return np.where(
        mins < maxs, np.sqrt(variance * (train.n_rows - 1) / train.n_rows), 1.0
    )
