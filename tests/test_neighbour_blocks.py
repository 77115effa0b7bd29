"""Tests for batching queries into blocks before searching the other index cells."""

from __future__ import annotations

import numpy as np

from tabloom.models.examples import LabelledTable
from tabloom.models.neighbours import search
from tabloom.models.neighbours.search import NeighbourIndex, MetricSpace
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.session import TASK_BYTES_SETTING, overridden
from tabloom.runtime.tiling import apply_to_block_pairs
from tests import brute_force


def test_cells_with_few_queries_share_a_block(spark, monkeypatch):
    def spy_apply_to_block_pairs(query_blocks, index_blocks, *args):
        block_counts.extend([query_blocks.count(), index_blocks.count()])
        return apply_to_block_pairs(query_blocks, index_blocks, *args)

    block_counts = []
    points = np.random.default_rng(0).normal(size=(640, 3))
    rows = [(key, key % 2, point) for key, point in enumerate(points.tolist())]
    table = LabelledTable(
        create_local_dataframe(spark, rows, "id bigint, y int, x array<double>"),
        "y",
        "id",
        "x",
    )
    monkeypatch.setattr(search, "apply_to_block_pairs", spy_apply_to_block_pairs)
    with overridden(spark, {TASK_BYTES_SETTING: 10_000}), table.examples() as examples:
        index = NeighbourIndex.for_exact_search(
            examples.where("key < 600"), MetricSpace(), 5
        )
        actual = dict(
            index.exact(examples.rows.where("key >= 600"))
            .select("key", "neighbours.neighbour")
            .collect()
        )
    assert block_counts[0] == 1 and block_counts[1] >= 10
    for key in range(600, 640):
        assert (
            actual[key]
            == brute_force.neighbours(points[key], points[:600], 5, "euclidean")[
                0
            ].tolist()
        )
