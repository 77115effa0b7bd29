"""Intermediate tables in shared storage. They survive executor loss and let upstream shuffle files be cleaned up."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tabloom.runtime.session import overridden
from tabloom.runtime.storage import SharedPath, make_unique_path

# Without shuffle cleanup, Spark keeps a finished query's shuffle files until they are garbage-collected.
# Small Arrow batches keep Python worker memory low and overlap processing with reading the next batch.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
}

_settings_lock = threading.Lock()
# Per session: the number of active writes, and the ExitStack that restores its settings after the last one.
_active_writes: dict[SparkSession, tuple[int, ExitStack]] = {}


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a compressed Parquet table that persists in shared storage."""
    return _written(df, make_unique_path(df.sparkSession, purpose))


class Workspace:
    """A temporary directory for one computation's intermediate tables. Create one with :func:`workspace`."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = make_unique_path(spark, purpose)
        self._numbers = count()

    def fresh_path(self) -> str:
        """Return an unused path that is deleted when the workspace is closed."""
        return f"{self._folder}/{next(self._numbers)}"

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as a table that is readable until the workspace is closed."""
        return _written(df, self.fresh_path(), partition_by)

    def close(self) -> None:
        """Delete the temporary directory, which this workspace owns exclusively."""
        SharedPath(self._spark, self._folder).remove()


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Results used after the block must be materialized first."""
    scratch = Workspace(spark, purpose)
    try:
        yield scratch
    finally:
        scratch.close()


def _written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    spark = df.sparkSession
    with _apply_write_settings(spark):
        df.write.parquet(
            path, partitionBy=list(partition_by) or None, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _apply_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``WRITE_SETTINGS`` until the last of the session's concurrent writes finishes."""
    with _settings_lock:
        active_count, exit_stack = _active_writes.get(spark, (0, ExitStack()))
        if not active_count:
            exit_stack.enter_context(overridden(spark, WRITE_SETTINGS))
        _active_writes[spark] = active_count + 1, exit_stack
    try:
        yield
    finally:
        with _settings_lock:
            active_count, exit_stack = _active_writes.pop(spark)
            if active_count > 1:
                _active_writes[spark] = active_count - 1, exit_stack
            else:
                exit_stack.close()
