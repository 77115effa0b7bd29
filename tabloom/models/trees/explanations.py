"""Tables that explain tree models: ranked feature importances and human-readable tree nodes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabloom.models.trees.forest_growth import ForestBuilder
from tabloom.models.trees.nodes import LEAF, Trees
from tabloom.runtime.frames import create_local_dataframe

# The weakest features are marked unimportant while their cumulative importance is at most this fraction.
NEGLIGIBLE_IMPORTANCE = 0.1
IMPORTANCE_SCHEMA = "feature string, importance double, place int, running_sum double, is_important boolean"
NODE_SCHEMA = """path string, depth int, feature string, threshold double, n_rows bigint,
    class_counts array<bigint>, gini double, prediction int"""


def importance_table(
    spark: SparkSession, feature_names: Sequence[str], gains: np.ndarray
) -> DataFrame:
    """Return each feature's share of the model's impurity decrease, ranked in ascending order with a cumulative sum."""
    ranked = sorted(zip((gains / (gains.sum() or 1)).tolist(), feature_names))
    cumulative_sums = accumulate(importance for importance, _ in ranked)
    rows = [
        (name, importance, rank, total, total > NEGLIGIBLE_IMPORTANCE)
        for rank, ((importance, name), total) in enumerate(
            zip(ranked, cumulative_sums), 1
        )
    ]
    return create_local_dataframe(spark, rows, IMPORTANCE_SCHEMA)


def node_paths(trees: Trees, root_paths: Sequence[str]) -> dict[int, str]:
    """Map each node to its path: the root's path followed by '.L' or '.R' for each branch taken."""
    paths = dict(enumerate(root_paths))
    for node in np.flatnonzero(trees.feature != LEAF):
        paths[trees.left[node]] = f"{paths[node]}.L"
        paths[trees.left[node] + 1] = f"{paths[node]}.R"
    return paths


def node_rows(
    forest: ForestBuilder,
    paths: Mapping[int, str],
    feature_names: Sequence[str],
    thresholds: Sequence[np.ndarray],
    class_weights: np.ndarray,
) -> Iterator[dict]:
    """Yield a ``NODE_SCHEMA`` row for each node in ``paths``. Values at or below the threshold go left."""
    for node, path in paths.items():
        feature = forest.trees.feature[node]
        counts = forest.counts[node]
        yield {
            "path": path,
            "depth": path.count("."),
            "feature": None if feature == LEAF else feature_names[feature],
            "threshold": (
                None
                if feature == LEAF
                else thresholds[feature][int(forest.trees.threshold[node])]
            ),
            "n_rows": counts.sum(),
            "class_counts": counts,
            "gini": 1 - np.square(counts / counts.sum()).sum(),
            "prediction": np.argmax(counts * class_weights),
        }
