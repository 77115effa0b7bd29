"""Helpers for comparing results with SQL and with plain Python values."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabloom.functions.columns import column


def data_dir(scale: str = "sf0.001") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(directory: str, query: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in the directory."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def read_pandas(directory: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, sorted by its first column."""
    pdf = pd.read_parquet(f"{directory}/{table_name}.parquet")
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def close(actual: object, expected: object) -> bool:
    if isinstance(expected, list | tuple):
        return (
            actual is not None
            and len(actual) == len(expected)
            and all(map(close, actual, expected))
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order. Rows are aligned on non-double columns first."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_cols = sorted(
        actual.column_names, key=lambda name: "double" in str(actual[name].type)
    )

    def sort_rows(table: pa.Table) -> list[tuple]:
        return sorted(zip(*(table[name].to_pylist() for name in sort_cols)), key=repr)

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert close(
            actual_row, expected_row
        ), f"{dict(zip(sort_cols, actual_row))} != {expected_row}"


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by all columns."""
    return [tuple(row) for row in frame.orderBy(*map(column, frame.columns)).collect()]


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def evict_cached_blocks(spark: SparkSession) -> None:
    """Unpersist all cached RDDs to simulate executor loss."""
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)

    def get_job_count() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(group_id))

    try:
        yield get_job_count
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def get_shuffle_ids_on_disk(spark: SparkSession) -> set[str]:
    """Return the IDs of shuffles that have files in a local session's block manager directories."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file.name.split("_")[1]
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.index")
    }
