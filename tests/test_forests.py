from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pytest

from tabloom.models.base import Classifier
from tabloom.models.examples import LabelledTable
from tabloom.models.trees import forest_training, forest_trunks
from tabloom.models.trees.binning import DEFAULT_BINS, BinMapper
from tabloom.models.trees.forests import DecisionTree, ExtraTrees, RandomForest
from tabloom.runtime.session import (
    BROADCAST_BYTES_SETTING,
    TASK_BYTES_SETTING,
    overridden,
)
from tabloom.runtime.tiling import apply_to_tiles
from tests.support import assert_same_table, data_dir, get_shuffle_ids_on_disk

# Limit each task to about a third of the clustered table and disable forest broadcasts.
SMALL_TASKS = {TASK_BYTES_SETTING: 22_000, BROADCAST_BYTES_SETTING: 0}


@pytest.fixture(scope="module")
def clustered() -> pd.DataFrame:
    """Three overlapping classes and a constant feature. A third of the rows have equal features but mixed labels."""
    rng = np.random.default_rng(2)
    labels = rng.choice(3, 450, p=[0.5, 0.3, 0.2])
    pdf = pd.DataFrame(
        (2 * labels[:, None] + rng.normal(0, 2, (450, 3))).round(), columns=list("abc")
    )
    pdf.iloc[::3] = 1.0
    return pdf.assign(same=7.0, y=labels, id=np.arange(450) - 100)


def make_examples(spark, pdf: pd.DataFrame, n_partitions: int = 3):
    return LabelledTable(
        spark.createDataFrame(pdf).repartition(n_partitions), "y", "id"
    ).examples()


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_every_split_minimises_impurity(spark, clustered, criterion):
    def impurity(labels: pd.Series) -> float:
        probs = labels.value_counts(normalize=True)
        return len(labels) * (
            1 - probs @ probs if criterion == "gini" else -probs @ np.log(probs)
        )

    with make_examples(spark, clustered) as examples:
        model = DecisionTree(criterion=criterion, max_depth=4, min_samples_leaf=5).fit(
            examples
        )
        nodes = model.details(examples.rows)["nodes"].orderBy("depth").collect()
    rows_by_path = {"root": clustered}
    for node in nodes:
        rows = rows_by_path[node.path]
        assert node.class_counts == np.bincount(rows.y, minlength=3).tolist()
        assert node.n_rows >= 5 and node.prediction == np.argmax(node.class_counts)
        masks = [rows[name] <= value for name in "abc" for value in set(rows[name])]
        impurities = [
            impurity(rows.y[m]) + impurity(rows.y[~m])
            for m in masks
            if 5 <= m.sum() <= len(rows) - 5
        ]
        if node.feature is None:
            assert node.depth == 4 or node.gini == 0 or not impurities
            continue
        left = rows[node.feature] <= node.threshold
        assert impurity(rows.y[left]) + impurity(rows.y[~left]) == pytest.approx(
            min(impurities)
        )
        rows_by_path |= {f"{node.path}.L": rows[left], f"{node.path}.R": rows[~left]}


@pytest.mark.parametrize(
    "forest", [RandomForest(6, balanced=True), ExtraTrees(4, "entropy", 6, 2)]
)
def test_partitioned_training_and_shuffle_scoring_match_single_partition(
    spark, clustered, forest
):
    def fit_and_score(n_partitions: int):
        with make_examples(spark, clustered, n_partitions) as examples:
            model = forest.fit(examples)
            return model.score(examples.rows).toArrow(), model.importances().toArrow()

    expected = fit_and_score(1)
    with overridden(spark, SMALL_TASKS):
        for actual_table, expected_table in zip(fit_and_score(5), expected):
            assert_same_table(actual_table, expected_table)


def test_tile_and_shuffle_sizes_are_bounded(spark, clustered, monkeypatch):
    def spy_apply_to_tiles(df, *args):
        shuffles.append(df.groupBy("tile").count().toPandas()["count"])
        return apply_to_tiles(df, *args)

    shuffles = []
    monkeypatch.setattr(forest_training, "apply_to_tiles", spy_apply_to_tiles)
    # The combined memory budget of the cluster's tasks fits 80 copies of this table.
    with make_examples(spark, clustered) as examples, overridden(
        spark, {TASK_BYTES_SETTING: 720_000}
    ):
        ExtraTrees(400, max_depth=2).fit(examples)
    assert len(shuffles) == 5
    assert max(tile_sizes.sum() for tile_sizes in shuffles) <= 80 * len(clustered)
    assert max(tile_sizes.max() for tile_sizes in shuffles) <= len(clustered) / 2


@pytest.mark.parametrize(
    "forest", [RandomForest(100), ExtraTrees(100, min_samples_leaf=5)]
)
def test_trees_share_shuffled_rows_and_collect_only_split_decisions(
    spark, monkeypatch, forest
):
    def spy_apply_to_tiles(df, *args):
        shuffles.append(df.groupBy("tile").count().toPandas()["count"])
        return apply_to_tiles(df, *args)

    def spy_decide_on_cluster(*args):
        decisions = forest_trunks.decide_on_cluster(*args)
        bytes_per_node.append(
            len(pickle.dumps(decisions))
            / sum(len(request.leaves.nodes) for request in args[-1])
        )
        return decisions

    shuffles = []
    bytes_per_node = []
    rng = np.random.default_rng(5)
    labels = rng.choice(3, 4000)
    pdf = pd.DataFrame(
        labels[:, None] + rng.normal(0, 1.5, (4000, 9)), columns=list("abcdefghi")
    )
    monkeypatch.setattr(forest_training, "apply_to_tiles", spy_apply_to_tiles)
    monkeypatch.setattr(forest_training, "decide_on_cluster", spy_decide_on_cluster)
    with make_examples(spark, pdf.assign(y=labels, id=pdf.index)) as examples:
        forest.fit(examples)
    (tile_sizes,) = shuffles
    assert (
        tile_sizes.sum() < 0.35 * forest.n_estimators * len(pdf)
        and tile_sizes.max() <= len(pdf) / 2
    )
    assert max(bytes_per_node) < 1000


def test_tree_too_large_to_broadcast_has_same_nodes(spark, clustered):
    with make_examples(spark, clustered) as examples:
        expected = DecisionTree().fit(examples).nodes().toArrow()
        with overridden(spark, SMALL_TASKS):
            assert_same_table(
                DecisionTree().fit(examples).details(examples.rows)["nodes"].toArrow(),
                expected,
            )
    assert len(expected) > 100


def test_bin_edges_use_all_rows_and_dominant_value_gets_one_bin(spark):
    features = ["int(id = 321987)", "if(id % 50 = 0, 1 + id DIV 50 % 255, 0)"]
    features += ["1e9 + id / 1e3", "if(id = 5, 1e12, id)", "7"]
    df = spark.range(500_000).selectExpr(
        "id", "id % 2 AS y", *[f"{expr} AS x{i}" for i, expr in enumerate(features)]
    )
    with LabelledTable(df, "y", "id").examples() as examples:
        bin_mapper = BinMapper.by_quantile(examples)
    rare, sparse, _, _, constant = bin_mapper.cuts
    assert (
        rare.tolist(),
        bin_mapper.rows_beyond[0].tolist(),
        sparse[0],
        len(constant),
    ) == ([0.5], [1], 0.5, 0)
    assert DEFAULT_BINS - 2 <= len(sparse) < DEFAULT_BINS
    for counts_above in bin_mapper.rows_beyond[2:4]:
        np.testing.assert_allclose(
            counts_above,
            np.arange(DEFAULT_BINS - 1, 0, -1) * 500_000 / DEFAULT_BINS,
            atol=500,
        )


def test_bin_count_is_independent_of_feature_count(spark):
    df = spark.range(1024).selectExpr("id", "id % 2 AS y", "array_repeat(id, 600) AS x")
    with LabelledTable(df, "y", "id", "x").examples() as examples:
        assert set(BinMapper.by_quantile(examples).cut_counts) == {DEFAULT_BINS - 1}


@pytest.mark.parametrize("boundary", [4, 500, 1020])
def test_class_boundary_is_found_at_256_bin_resolution(spark, boundary):
    df = spark.range(1024).selectExpr("id", f"int(id >= {boundary}) AS y", "id AS x")
    with LabelledTable(df, "y", "id").examples() as examples:
        nodes = DecisionTree(max_depth=1).fit(examples).nodes()
        assert [
            row.threshold for row in nodes.where("threshold IS NOT NULL").collect()
        ] == [boundary - 0.5]


def test_batched_cross_validation_matches_separate_fits(spark, clustered):
    candidates = [
        ExtraTrees(3, max_depth=1),
        ExtraTrees(2, max_depth=4),
        ExtraTrees(2, "entropy", max_depth=2),
    ]
    with make_examples(spark, clustered) as examples:
        cv_examples = examples.with_folds(2)
        expected = Classifier.out_of_fold(candidates, cv_examples).toArrow()
        assert_same_table(
            ExtraTrees.out_of_fold(candidates, cv_examples).toArrow(), expected
        )
        with overridden(spark, SMALL_TASKS):
            assert_same_table(
                ExtraTrees.out_of_fold(candidates, cv_examples).toArrow(), expected
            )


def test_tree_groups_grow_top_levels_in_shared_passes(spark, clustered, monkeypatch):
    def spy_decide_on_cluster(*args):
        requests_per_pass.append(len(args[-1]))
        return forest_trunks.decide_on_cluster(*args)

    requests_per_pass = []
    monkeypatch.setattr(forest_training, "decide_on_cluster", spy_decide_on_cluster)
    with make_examples(spark, clustered) as examples, overridden(spark, SMALL_TASKS):
        assert len(ExtraTrees(12, max_depth=1).fit(examples).groups) == 3
    assert requests_per_pass == [3, 3]


def test_shuffle_files_of_completed_passes_are_cleaned_up(
    spark, clustered, monkeypatch
):
    def spy_decide_on_cluster(*args):
        snapshots.append(get_shuffle_ids_on_disk(spark))
        return forest_trunks.decide_on_cluster(*args)

    snapshots = []
    monkeypatch.setattr(forest_training, "decide_on_cluster", spy_decide_on_cluster)
    with make_examples(spark, clustered) as examples:
        RandomForest(4, max_depth=3).fit(examples)
    assert (
        len(snapshots) == 6
        and max(len(shuffle_ids - snapshots[0]) for shuffle_ids in snapshots) <= 2
    )
