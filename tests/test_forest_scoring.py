"""A forest that exceeds the broadcast limit is scored in as few passes as the limit allows."""

from __future__ import annotations

from tabloom.models.examples import LabelledTable
from tabloom.models.trees import forest_model, forest_training
from tabloom.models.trees.forests import RandomForest
from tabloom.runtime.session import BROADCAST_BYTES_SETTING, overridden
from tests.support import assert_same_table


def test_tree_groups_in_one_broadcast_share_a_pass_over_binned_rows(spark, monkeypatch):
    def spy_with_votes(binned_df, bin_mapper, forests):
        passes.append((binned_df.columns, len(forests)))
        return original_with_votes(binned_df, bin_mapper, forests)

    passes = []
    original_with_votes = forest_model._with_votes
    monkeypatch.setattr(forest_training, "GROUP_TASKS_PER_CORE", 1e-9)
    df = spark.range(200).selectExpr(
        "id", "id % 3 AS y", "id % 3 + hash(id) % 4 AS a", "hash(id, 1) % 9 AS b"
    )
    with LabelledTable(df, "y", "id").examples() as examples:
        model = RandomForest(12, max_depth=2).fit(examples)
        expected = model.score(examples.rows).toArrow()
        monkeypatch.setattr(forest_model, "_with_votes", spy_with_votes)
        with overridden(spark, {BROADCAST_BYTES_SETTING: sum(model._sizes) - 1}):
            assert_same_table(model.score(examples.rows).toArrow(), expected)
    assert passes == [(["key", "codes"], 2), (["key", "codes"], 1)]
