from __future__ import annotations
from pathlib import Path

import pytest
from tabloom.runtime.frames import create_local_dataframe
from tabloom.sources import keyed_table
from tabloom.sources.keyed_table import KeyedTable
from tabloom.sources.snapshots import (
    get_next_snapshot_path,
    read_snapshot,
    write_snapshot,
)
from tests.support import rows_of


def test_incomplete_snapshot_is_ignored_and_unrelated_files_are_preserved(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path))
    write_snapshot(spark.range(2), str(tmp_path))
    Path(get_next_snapshot_path(spark, str(tmp_path))).mkdir()
    assert read_snapshot(spark, str(tmp_path)).count() == 2
    write_snapshot(spark.range(3), str(tmp_path))
    assert read_snapshot(spark, str(tmp_path)).count() == 3
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("writes_per_compaction", [32, 2])
def test_upsert_replaces_only_matching_keys(
    spark, tmp_path, monkeypatch, writes_per_compaction
):
    monkeypatch.setattr(keyed_table, "WRITES_PER_COMPACTION", writes_per_compaction)
    table = KeyedTable(spark, str(tmp_path / "table"), ["name"])
    schema = "name string, turn int"
    table.upsert(
        create_local_dataframe(
            spark, [("a", 9), ("a", 2), (None, 1), ("b", 1)], schema
        ),
        order_by="turn",
    )
    for _ in range(2):
        table.upsert(create_local_dataframe(spark, [(None, 0), ("b", None)], schema))
    assert rows_of(table.read()) == [(None, 0), ("a", 9), ("b", None)]
    assert (keyed_table.COMPACTED in table.read().inputFiles()[0]) == (
        writes_per_compaction == 2
    )
