"""Arrays cached on the executors for iterative fits that make thousands of passes over them.

These are the library's only RDDs, and each holds one value per partition. A pass needs a partition's data co-located
with its iteration state without a join, and planning a DataFrame job takes longer than most passes do.

Spark allocates a buffer the size of the largest record for every task, so large arrays are cached in small chunks.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from tabloom.runtime.storage import SharedPath, get_shared_root
from tabloom.runtime.tasks import prepare_worker

CHUNK_BYTES = 1 << 17
LARGE_ARRAY_BYTES = 1 << 15


class _PickleHeader(NamedTuple):
    """A pickled value and the byte ``sizes`` of its out-of-band buffers, which follow it in chunks."""

    content: bytes
    sizes: list[int]


def dealt(pair_rdd: RDD, n_partitions: int) -> RDD:
    """Partition (partition ID, value) pairs by their partition ID."""
    # Clear any inherited partitioner; otherwise Spark skips the shuffle when it matches the requested one.
    return pair_rdd.mapPartitions(iter).partitionBy(n_partitions, int)


def zip_partitions(compute: Callable[..., Iterable], *rdds: RDD) -> RDD:
    """Apply ``compute`` to the values of corresponding partitions of ``rdds`` and flatten the results.

    The RDDs must be co-partitioned by :func:`dealt` with the same partition count. Spark then performs a
    partitioner-aware union, without a shuffle.
    """

    def process_partition(records: Iterator) -> Iterable:
        prepare_worker()
        return compute(*assembled(records))

    return reduce(RDD.union, rdds).mapPartitions(
        process_partition, preservesPartitioning=True
    )


def derive_cached_rdd(compute: Callable[..., Any], *rdds: RDD) -> RDD:
    """Lazily compute and cache one new value per partition. Lost partitions are recomputed from lineage."""
    return kept(
        zip_partitions(lambda *values: _serialize_in_chunks(compute(*values)), *rdds)
    )


def kept(rdd: RDD) -> RDD:
    return rdd.persist(StorageLevel.MEMORY_AND_DISK)


def _serialize_in_chunks(value: Any) -> Iterator[_PickleHeader | bytes]:
    def collect_large_buffer(buffer: pickle.PickleBuffer) -> bool:
        if is_large := len(buffer.raw()) > LARGE_ARRAY_BYTES:
            large_buffers.append(buffer.raw())
        return not is_large

    large_buffers: list[memoryview] = []
    content = pickle.dumps(
        value, pickle.HIGHEST_PROTOCOL, buffer_callback=collect_large_buffer
    )
    yield _PickleHeader(content, list(map(len, large_buffers)))
    for view in large_buffers:
        yield from (
            view[start : start + CHUNK_BYTES].tobytes()
            for start in range(0, len(view), CHUNK_BYTES)
        )


def assembled(records: Iterable) -> Iterator:
    """Reassemble and deserialize chunked values, yielding all other records unchanged."""

    def read_buffer(size: int) -> memoryview:
        buffer = np.empty(size, np.uint8).data
        for start in range(0, size, CHUNK_BYTES):
            buffer[start : start + CHUNK_BYTES] = next(records)
        return buffer

    records = iter(records)
    for record in records:
        yield (
            pickle.loads(record.content, buffers=map(read_buffer, record.sizes))
            if isinstance(record, _PickleHeader)
            else record
        )


class CheckpointManager:
    """Manage reliable RDD checkpoints in the shared directory, retaining them until explicitly discarded."""

    def __init__(self, spark: SparkSession):
        get_shared_root(spark)
        self._spark, self._made = spark, []

    def save(self, rdd: RDD) -> RDD:
        """Eagerly checkpoint a cached RDD and truncate its lineage. Call this before any job has used the RDD."""
        rdd.checkpoint()
        rdd.count()
        self._made.append(rdd)
        return rdd

    def discard(self, but: Iterable[RDD] = ()) -> None:
        """Unpersist and delete the checkpoints written by this manager, except those in ``but``."""
        retained_ids = {rdd.id() for rdd in but}
        for rdd in self._made:
            if rdd.id() not in retained_ids:
                rdd.unpersist()
                SharedPath(self._spark, rdd.getCheckpointFile()).remove()
        self._made = [rdd for rdd in self._made if rdd.id() in retained_ids]
