"""Helpers for creating, collecting, caching and repartitioning DataFrames, and for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.runtime.session import DEFAULT_TASK_BYTES, get_core_count
from tabloom.runtime.storage import SharedPath

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


class TooManyRowsError(ValueError):
    """Raised when a result collected to the driver exceeds its row limit."""


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so the optimizer knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooManyRowsError`` instead of truncating if there are more than ``limit``."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"More than {limit} {description}")
    return rows


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context. Lost blocks are recomputed from lineage.

    A DataFrame that is already cached is reused and not unpersisted on exit.
    """
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def spread(frame: DataFrame, partition_key: str) -> DataFrame:
    """Repartition an input read from a few small files across all cores, ahead of expensive per-row work.

    Larger inputs have enough splits already and are not shuffled.
    """
    spark = frame.sparkSession
    files = frame.inputFiles()
    n_cores = get_core_count(spark)
    if not 0 < len(files) < n_cores:
        return frame
    total_bytes = sum(SharedPath(spark, unquote(file)).size() for file in files)
    return (
        frame.repartition(n_cores, partition_key)
        if total_bytes <= n_cores * DEFAULT_TASK_BYTES
        else frame
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that its Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping once per item gives each thread its own copy of the job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
