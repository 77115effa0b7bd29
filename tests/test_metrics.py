from __future__ import annotations

import numpy as np
import pytest

from tabloom.functions.arrays import first_greatest
from tabloom.operators.metrics import evaluate_models
from tabloom.operators.ranking_metrics import (
    approximate_macro_auc,
    macro_auc,
    pairwise_auc,
)
from tabloom.plans.scores import approx_ranking_metrics
from tabloom.plans.sql import load_equivalent_statements
from tabloom.runtime.frames import create_local_dataframe
from tabloom.workflows.results import ResultNotFoundError, ResultStore
from tests import brute_force
from tests.support import rows_of, run_sql

SCORED_SCHEMA = "title string, label int, probability array<double>"
TIED_SCORES = [
    (0, [0.7, 0.2, 0.1]),
    (0, [0.4, 0.4, 0.2]),
    (0, [0.2, 0.5, 0.3]),
    (1, [0.4, 0.5, 0.1]),
    (1, [0.1, 0.3, 0.6]),
    (2, [0.2, 0.2, 0.6]),
    (2, [0.5, 0.1, 0.4]),
]


def test_metrics_match_hand_computed_values(spark, many_partitions):
    scored_df = create_local_dataframe(
        spark, [("model", *row) for row in TIED_SCORES], SCORED_SCHEMA
    )
    scored_df = scored_df.withColumn(
        "prediction", first_greatest(scored_df.probability)
    )
    result = evaluate_models(scored_df, ["title"], "abc").first()
    assert (result.classes, result.confusion) == (
        ["a", "b", "c"],
        [[2, 1, 0], [0, 1, 1], [1, 0, 1]],
    )
    actual = [result.accuracy, result.log_loss, result.roc_auc, result.pr_auc]
    assert actual == pytest.approx([0.571429, 0.886663, 0.755556, 0.583333], abs=1e-6)
    assert macro_auc(scored_df, []).first().pr_trapezoid == pytest.approx(
        0.638889, abs=1e-6
    )
    assert pairwise_auc(scored_df, [], 3).toPandas().pair_auc.mean() == pytest.approx(
        0.756944, abs=1e-6
    )


def test_approximate_auc_is_within_tolerance_across_score_distributions(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 3, 1500)
    logits = np.eye(3)[labels] + rng.normal(size=(1500, 3))
    scores = {
        "smooth": brute_force.softmax(logits),
        "extreme": brute_force.softmax(400 * logits),
        "tied": brute_force.softmax(logits).round(1),
        "packed": 0.3 + 1e-9 * logits,
    }
    rows = [
        (title, *row)
        for title, probs in scores.items()
        for row in zip(labels.tolist(), probs.tolist())
    ]
    results = approximate_macro_auc(
        create_local_dataframe(spark, rows, SCORED_SCHEMA), ["title"]
    ).collect()
    assert sorted((row.title, row.n) for row in results) == [
        (title, 1500) for title in sorted(scores)
    ]
    for row in results:
        assert row.roc_auc == pytest.approx(
            brute_force.macro_roc_auc(labels, scores[row.title]), abs=0.005
        )
        assert row.pr_auc == pytest.approx(
            brute_force.macro_average_precision(labels, scores[row.title]), abs=0.005
        )


def test_approx_ranking_metrics_are_close_to_exact_sql(spark, odd_dir):
    estimates = (
        approx_ranking_metrics(spark, odd_dir).toPandas().set_index(["title", "run_no"])
    )
    exact_columns = {
        "roc_auc": ("roc_auc_ovr", "auc"),
        "pr_auc": ("average_precision", "average_precision"),
    }
    for metric, (job, col_name) in exact_columns.items():
        exact = (
            run_sql(odd_dir, load_equivalent_statements()[job])
            .to_pandas()
            .groupby(["title", "run_no"])[col_name]
        )
        np.testing.assert_allclose(
            estimates[metric], exact.mean().reindex(estimates.index), atol=0.005
        )


def test_result_store_ranking_handles_missing_results_and_ties(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    with pytest.raises(ResultNotFoundError):
        store.load()
    results = [
        ("a", 9, 0.9),
        ("b", 9, 0.5),
        ("b_tuned", 9, 0.9 + 1e-12),
        ("c_tuned", 9, 0.9),
        ("other", 9, 1.0),
    ]
    store.save(
        create_local_dataframe(spark, results, "title string, n int, pr_auc double")
    )
    leaderboard_df = store.leaderboard(["pr_auc"], "acb").select(
        "place", "algorithm", "ranked_by"
    )
    assert rows_of(leaderboard_df) == [
        (1, "a", "tuned"),
        (2, "c", "tuned"),
        (3, "b", "tuned"),
    ]
    assert store.best_title(algorithms="acb") == "c_tuned"
    with pytest.raises(ResultNotFoundError):
        store.report("c")
