from __future__ import annotations

import math

import numpy as np
import pytest

from tabloom.operators import correlation, distributions
from tabloom.plans.profiles import approx_column_profile
from tabloom.runtime.frames import create_local_dataframe
from tabloom.sources.snapshots import read_snapshot
from tabloom.workflows.profile import write_profile
from tabloom.workflows.quality import STANDARD_SECTIONS, QualityReport
from tests.support import rows_of


@pytest.fixture
def degenerate(spark):
    """Return a DataFrame with regular, constant and all-null columns, plus one with a single non-null value."""
    values = [1.0, 2.0, 2.0, None, 4.0, 5.0, 100.0, math.nan]
    rows = [
        (key, x, 0.1, 3 if key == 0 else None, None, "kind")
        for key, x in enumerate(values)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "row_id bigint, x double, same double, lone int, void double, word string",
    )


def test_distributions_of_degenerate_columns(degenerate):
    assert rows_of(distributions.box_statistics(degenerate, ["x", "void"])) == [
        ("void", 0, None, None, None, None, None, 0, 0),
        ("x", 6, 2, 3, 4.75, 1, 5, 0, 1),
    ]
    assert rows_of(distributions.histograms(degenerate, ["same", "void"])) == [
        ("same", 0, 0.1, 0.1, 8)
    ]


def test_associations_of_degenerate_columns_are_null(degenerate):
    assert rows_of(
        correlation.pairwise_correlations(degenerate, ["x", "same", "void"], "row_id")
    ) == [
        ("same", "void", 0, None, None),
        ("same", "x", 6, None, None),
        ("void", "x", 0, None, None),
    ]
    associations = rows_of(correlation.cramers_v(degenerate, ["x", "void"], "word"))
    assert associations == [("void", 0, None, None), ("x", 6, None, None)]


def test_sections_run_in_order_and_duplicate_name_overrides_earlier_section(degenerate):
    def get_max_key(df, key):
        return df.selectExpr(f"'{key}' AS column_name", f"max({key}) AS n")

    sections = [(name, STANDARD_SECTIONS[name]) for name in ("duplicates", "total")] + [
        ("duplicates", get_max_key)
    ]
    findings = QualityReport(degenerate).findings(sections).collect()
    assert findings == [("duplicates", "row_id", 7, None), ("total", "*", 8, None)]


def test_report_previews_first_rows_and_duplicates(degenerate):
    report = QualityReport(degenerate)
    assert [row.row_id for row in report.first_rows().collect()] == [0, 1, 2, 3, 4]
    assert [row.row_id for row in report.first_duplicates(3).collect()] == [1, 2, 3]
    assert QualityReport(degenerate.where("row_id < 2")).first_duplicates().isEmpty()


def test_write_profile_writes_all_tables(spark, tmp_path):
    columns = [
        "id",
        "least(id, 6) AS capped",
        "exp(-least(id, 6)) AS falling",
        "1 AS same",
        "'k' AS kind",
    ]
    df = spark.range(10).selectExpr(*columns)
    profile_tables = write_profile(
        df, "id", ["capped", "falling", "same"], "kind", str(tmp_path)
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(profile_tables)
    expected_overview = (10, 4, 0, 3, "bigint(1), double(1), int(1), string(1)")
    assert rows_of(read_snapshot(spark, str(tmp_path / "overview"))) == [
        expected_overview
    ]
    assert rows_of(profile_tables["alerts"]) == [
        ("high_correlation", "capped", "falling", pytest.approx(-1)),
        ("spike_at_max", "capped", "", 0.4),
    ]
    assert (
        profile_tables["summary"].where("column_name = 'same'").first().other_column
        is None
    )
