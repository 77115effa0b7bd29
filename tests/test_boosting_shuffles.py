"""Tests that row-partitioned boosting cleans up its histogram shuffle files."""

from __future__ import annotations

from tabloom.models.examples import LabelledTable
from tabloom.models.trees import boosting_by_rows
from tabloom.models.trees.boosting import SecondOrderBoosting
from tabloom.runtime.resident import dealt
from tabloom.runtime.session import BROADCAST_BYTES_SETTING, overridden
from tests.support import get_shuffle_ids_on_disk


def test_shuffle_files_of_completed_levels_do_not_accumulate(spark, monkeypatch):
    def partition_spy(*args):
        shuffle_counts.append(len(get_shuffle_ids_on_disk(spark) - shuffles_before))
        return dealt(*args)

    df = spark.range(300).selectExpr(
        "id", "id % 3 AS y", "id % 3 + hash(id) % 4 AS a", "hash(id, 1) % 9 AS b"
    )
    with LabelledTable(df, "y", "id").examples() as examples, overridden(
        spark, {BROADCAST_BYTES_SETTING: 0}
    ):
        SecondOrderBoosting(1, max_depth=1).fit(examples)
        shuffle_counts = []
        shuffles_before = get_shuffle_ids_on_disk(spark)
        monkeypatch.setattr(boosting_by_rows, "dealt", partition_spy)
        SecondOrderBoosting(1, max_depth=6, min_child_hessian=0.01).fit(examples)
    assert len(shuffle_counts) == 6 and max(shuffle_counts) <= 3
