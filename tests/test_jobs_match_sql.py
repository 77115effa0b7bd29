"""Jobs with a SQL equivalent match its result on tables with edge-case rows and skewed keys."""

from __future__ import annotations

import pytest

from tabloom.cli import discover_jobs
from tabloom.operators import encoding
from tabloom.plans.sql import load_equivalent_statements
from tabloom.runtime.session import BROADCAST_BYTES_SETTING, overridden
from tests.support import assert_same_table, run_sql

JOBS = discover_jobs()
STATEMENTS = load_equivalent_statements()
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize(
    "name", ["ordinal_encode", "numeric_correlations", "param_importance", "pr_curve"]
)
def test_job_matches_sql_with_dictionary_broadcast_disabled(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(encoding, "MAX_INLINE_BYTES", 0)
    with overridden(spark, {BROADCAST_BYTES_SETTING: 0}):
        assert_same_table(
            JOBS[name](spark, odd_dir).toArrow(), run_sql(odd_dir, STATEMENTS[name])
        )
