"""End-to-end tests for the ingest, import, prediction and ranking jobs."""

from __future__ import annotations

import csv
import math

import numpy as np
import pandas as pd
import pytest
from tabloom.runtime.frames import create_local_dataframe
from tabloom.sources.constrained_store import ConstrainedStore, TableDefinition
from tests.support import data_dir, rows_of


def test_reopened_store_enforces_persisted_constraints(spark, tmp_path):
    store = ConstrainedStore(spark, str(tmp_path))
    columns = {
        "id": "BIGINT",
        "name": "STRING",
        "size": "DOUBLE",
        "origin": "STRING DEFAULT 'import'",
    }
    store.create_table("parents", TableDefinition(columns, "id", ["size"], {"name": 2}))
    store.create_table(
        "children",
        TableDefinition(
            {"id": "INT", "of": "BIGINT"}, "id", references={"of": "parents"}
        ),
    )
    store = ConstrainedStore(spark, f"{tmp_path}/")

    rows = [
        *[(1, "🙂 ", math.inf)] * 2,
        (2, "abc", math.nan),
        (3, "ab ", 0.0),
        (None, "", 0.0),
        (4, None, 0.0),
    ]
    status_df = store.write(
        "parents",
        create_local_dataframe(spark, rows, "id int, name string, size double"),
    )
    expected_rejections = [
        (None, "not_null"),
        (1, "duplicate_key"),
        (2, "not_null"),
        (3, "too_long"),
    ]
    assert rows_of(status_df.where("status != 'stored'")) == expected_rejections
    assert (
        rows_of(store.refused("parents").select("id", "reason")) == expected_rejections
    )
    store.write(
        "parents",
        create_local_dataframe(
            spark,
            [(4, "", 1.0, None), (5, "", 1.0, None)],
            store.table("parents").schema,
        ),
    )
    expected_rows = [
        (1, "🙂 ", math.inf, "import"),
        (4, None, 0.0, "import"),
        (5, "", 1.0, None),
    ]
    assert rows_of(store.table("parents")) == expected_rows

    status_df = store.write(
        "children",
        create_local_dataframe(spark, [(1, 1), (2, 3), (3, None)], "id int, of int"),
    )
    assert rows_of(status_df) == [(1, "stored"), (2, "no_parent"), (3, "stored")]
    with pytest.raises(ValueError, match="Unknown columns"):
        store.write("parents", spark.range(1))
