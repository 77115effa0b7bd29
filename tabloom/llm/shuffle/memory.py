"""Limit the memory footprint of long-lived Python workers."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it has been set explicitly.

    Text batches reach Spark's default limit, and the JVM and the worker each hold several copies of them.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def with_memory_release(results: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Release memory freed by earlier stages to the OS, then yield the task's results.

    The Arrow and libc allocators both retain freed memory. Tasks in the same stage reuse it, but a worker that
    runs several operators in sequence would otherwise grow to the sum of their peak usage.
    """
    _release_memory_once(TaskContext.get().stageId())
    yield from results


@lru_cache(maxsize=1)
def _release_memory_once(stage: int) -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
