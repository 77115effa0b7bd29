"""Tests that batched scoring of boosted models above the broadcast limit exactly matches unbatched scoring."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pytest

from tabloom.models.examples import Examples, LabelledTable
from tabloom.models.trees.boosting import GradientBoosting
from tabloom.models.trees.boosting_scoring import apply_all_but_last_batch
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.session import BROADCAST_BYTES_SETTING, overridden

LIMIT = 1200


@pytest.fixture(scope="module")
def examples(spark) -> Iterator[Examples]:
    points = np.random.default_rng(0).normal(size=(150, 4))
    rows = [
        (key, int(np.argmax(point[:3])), point)
        for key, point in enumerate(points.tolist())
    ]
    table = LabelledTable(
        create_local_dataframe(spark, rows, "id bigint, y int, x array<double>"),
        "y",
        "id",
        "x",
    )
    with table.examples() as dataset:
        yield dataset.with_folds()


def test_model_above_broadcast_limit_is_scored_in_stage_batches(spark, examples):
    model = GradientBoosting(n_estimators=5, max_depth=2).fit(examples)
    expected = model.score(examples.rows).orderBy("key").collect()
    with overridden(spark, {BROADCAST_BYTES_SETTING: LIMIT}):
        _, last_batch = apply_all_but_last_batch(
            examples.rows, model.coding, {(0, None): model.fit}
        )
        assert model.score(examples.rows).orderBy("key").collect() == expected
        assert model.score(examples.rows.where("key < 0")).isEmpty()
    assert (
        last_batch.resumes
        and sum(trees.nbytes for trees in last_batch.fits[0, None].stages) <= LIMIT
    )


def test_batching_preserves_out_of_fold_scores_for_different_stage_counts(
    spark, examples
):
    candidates = [
        GradientBoosting(n_estimators=n_stages, max_depth=1) for n_stages in (1, 3)
    ]
    expected = GradientBoosting.out_of_fold(candidates, examples).collect()
    with overridden(spark, {BROADCAST_BYTES_SETTING: LIMIT}):
        assert sorted(
            GradientBoosting.out_of_fold(candidates, examples).collect()
        ) == sorted(expected)
    assert len(expected) == 2 * examples.n_rows
