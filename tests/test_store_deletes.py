"""Tests for deletes on tables with foreign key constraints."""

from __future__ import annotations

import pytest
from tabloom.runtime.frames import create_local_dataframe
from tabloom.sources.constrained_store import (
    DELETIONS,
    ConstrainedStore,
    TableDefinition,
)
from tests.support import data_dir, rows_of

COLUMNS = {"id": "BIGINT", "parent": "BIGINT"}
TABLES = {
    "users": (TableDefinition(COLUMNS, "id"), [(1, None), (2, None), (3, 0)]),
    "orders": (
        TableDefinition(
            COLUMNS, "id", references={"parent": "users"}, on_delete_cascade=["parent"]
        ),
        [(10, 1), (11, 1), (20, 2), (30, None)],
    ),
    "lines": (
        TableDefinition(
            COLUMNS, "id", references={"parent": "orders"}, on_delete_cascade=["parent"]
        ),
        [(100, 10), (300, 30)],
    ),
    "invoices": (
        TableDefinition(COLUMNS, "id", references={"parent": "orders"}),
        [(200, 20)],
    ),
}


def test_cascading_delete_is_atomic_in_reopened_store(spark, tmp_path):
    def write_rows(name: str, rows: list[tuple]) -> list[tuple]:
        return rows_of(
            store.write(
                name, create_local_dataframe(spark, rows, "id bigint, parent bigint")
            )
        )

    def get_stored_keys() -> list[int]:
        return [key for name in TABLES for key, _ in rows_of(store.table(name))]

    store = ConstrainedStore(spark, str(tmp_path))
    for name, (definition, rows) in TABLES.items():
        store.create_table(name, definition)
        write_rows(name, rows)
    store, initial_keys = ConstrainedStore(spark, str(tmp_path)), get_stored_keys()
    with pytest.raises(ValueError, match="rows of invoices"):
        store.delete("users", "id < 3")
    assert get_stored_keys() == initial_keys

    # The predicate evaluates to null for user 2, so that row is not deleted.
    deleted_keys = store.delete("users", "id = 1 OR parent > 0")
    assert [rows_of(deleted_keys[name]) for name in TABLES] == [
        [(1,)],
        [(10,), (11,)],
        [(100,)],
        [],
    ]
    # Remove the deletion's _SUCCESS marker to simulate a writer that failed just before committing.
    next(tmp_path.glob(f"{DELETIONS}/*/_SUCCESS")).unlink()
    assert get_stored_keys() == initial_keys

    store.delete("users", "id = 1")
    assert store.delete("users", "id = 1")["orders"].isEmpty()
    assert write_rows("orders", [(10, 1), (11, 3), (20, 2)]) == [
        (10, "no_parent"),
        (11, "stored"),
        (20, "duplicate_key"),
    ]
    assert get_stored_keys() == [2, 3, 11, 20, 30, 300, 200]


def test_on_delete_cascade_requires_foreign_key():
    with pytest.raises(ValueError, match="parent"):
        TableDefinition(COLUMNS, "id", on_delete_cascade=["parent"])
