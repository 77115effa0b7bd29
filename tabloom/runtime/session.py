"""SparkSession creation and configuration for task and broadcast sizing."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_BYTES_SETTING = "spark.tabloom.taskBytes"
BROADCAST_BYTES_SETTING = "spark.tabloom.broadcastBytes"
DEFAULT_TASK_BYTES = 64 << 20
DEFAULT_BROADCAST_BYTES = 64 << 20
TASKS_PER_CORE = 8
CONCURRENT_JOBS_PROPERTY = "spark.tabloom.coreSharers"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative fits run many short jobs, which need no full plan description and return a few megabytes per task.
    "spark.sql.ui.explainMode": "simple",
    "spark.task.maxDirectResultSize": "16m",
    # Recording a Python call site for every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. All jobs also support externally created sessions."""
    builder = SparkSession.builder.appName("tabloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of row data that one Python task may hold in memory."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a dictionary or model is broadcast instead of shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def cores_shared_by(spark: SparkSession, n_fits: int) -> Iterator[None]:
    """Set the concurrent fit count seen by fits started in this context, including those in child threads."""
    sc = spark.sparkContext
    previous_value = sc.getLocalProperty(CONCURRENT_JOBS_PROPERTY)
    sc.setLocalProperty(CONCURRENT_JOBS_PROPERTY, str(max(n_fits, 1)))
    try:
        yield
    finally:
        sc.setLocalProperty(CONCURRENT_JOBS_PROPERTY, previous_value)


def get_cores_per_fit(spark: SparkSession) -> int:
    """Return the core budget per fit, oversubscribed 2x because other fits idle between passes or finish early."""
    n_cores = get_core_count(spark)
    return min(
        n_cores,
        math.ceil(
            2
            * n_cores
            / int(spark.sparkContext.getLocalProperty(CONCURRENT_JOBS_PROPERTY) or 1)
        ),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster even if tasks are skewed or more executors are added."""
    return max(TASKS_PER_CORE * get_core_count(spark), get_shuffle_partitions(spark))
