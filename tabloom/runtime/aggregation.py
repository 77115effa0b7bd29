"""Element-wise sum, min and max of fixed-size arrays, such as histograms and Gram matrices, over a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from tabloom.runtime.session import get_target_task_count
from tabloom.runtime.tasks import prepare_worker, ship_package

# Split partial aggregates into chunks of this many elements to distribute large arrays across reducers.
CHUNK_LENGTH = 1 << 17
CHUNKS_PER_BATCH = 16
CHUNK_SCHEMA = (
    StructType()
    .add("array_no", LongType())
    .add("start", LongType())
    .add("merge", StringType())
    .add("type", StringType())
    .add("numbers", BinaryType())
)
# A shuffle is not worth its overhead when at most this many tasks contribute to an array.
MAX_UNSHUFFLED_TASKS = 4


class Partial(NamedTuple):
    """A partial aggregate of array ``array_no`` over a subset of rows, with its merge function."""

    array_no: int
    values: np.ndarray
    merge: np.ufunc = np.add


# ((array number, start offset), values, merge function)
Chunk = tuple[tuple[int, int], np.ndarray, np.ufunc]


def aggregate_arrays(
    df: DataFrame,
    aggregate_fn: Callable[[pa.RecordBatch, Any], Iterable[np.ndarray]],
    parameters: Any = None,
    merge_fn: np.ufunc = np.add,
    max_tasks: int | None = None,
) -> list[np.ndarray]:
    """Merge the fixed-size arrays returned by ``aggregate_fn(batch, parameters)`` across all batches.

    Returns one flat float64 vector per array, or an empty list if the DataFrame is empty.
    """

    def compute_partials(batch: pa.RecordBatch) -> Iterator[Partial]:
        for array_no, array in enumerate(aggregate_fn(batch, parameters)):
            yield Partial(array_no, np.asarray(array, dtype=np.float64), merge_fn)

    target_tasks = get_target_task_count(df.sparkSession)
    n_tasks = min(max_tasks or target_tasks, target_tasks)
    return list(
        merge_partials(df.coalesce(n_tasks), compute_partials, n_tasks).values()
    )


def merge_partials(
    df: DataFrame,
    aggregate_fn: Callable[[pa.RecordBatch], Iterable[Partial]],
    fan_in: int,
) -> dict[int, np.ndarray]:
    """Merge per-batch partial aggregates into flat vectors, keyed and sorted by array number. Integers stay exact.

    Each task reduces its batches to one partial per array. ``fan_in`` is the number of tasks contributing to an
    array; above ``MAX_UNSHUFFLED_TASKS``, partials are shuffled by chunk and merged on the executors. This bounds
    the data collected to the driver regardless of the number of rows or partitions.
    """
    ship_package(df.sparkSession)

    def compute_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
        prepare_worker()
        for batch in filter(len, batches):
            for array_no, values, merge_fn in aggregate_fn(batch):
                flat = values.ravel()
                for start in range(0, max(len(flat), 1), CHUNK_LENGTH):
                    yield (array_no, start), flat[
                        start : start + CHUNK_LENGTH
                    ], merge_fn

    partials_df = df.mapInArrow(
        lambda batches: _encode_chunks(compute_chunks(batches)), CHUNK_SCHEMA
    )
    if fan_in > MAX_UNSHUFFLED_TASKS:
        shuffled_df = partials_df.repartition("array_no", "start")
        partials_df = shuffled_df.mapInArrow(
            lambda batches: _encode_chunks(_decode_chunks(batches)), CHUNK_SCHEMA
        )
    aggregates = _merge_chunks(_decode_chunks(partials_df.toArrow().to_batches()))
    keys_by_array = groupby(sorted(aggregates), key=lambda key: key[0])
    return {
        array_no: _concat_chunks([aggregates[key][0] for key in keys])
        for array_no, keys in keys_by_array
    }


def _merge_chunks(
    chunks: Iterable[Chunk],
) -> dict[tuple[int, int], tuple[np.ndarray, np.ufunc]]:
    """Merge chunks that share an (array number, start offset) key."""
    aggregates = {}
    for key, values, merge_fn in chunks:
        merged = (
            merge_fn(aggregates[key][0], values, dtype=_get_wide_dtype(values))
            if key in aggregates
            else values
        )
        aggregates[key] = merged, merge_fn
    return aggregates


def _encode_chunks(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
    """Merge chunks by key and serialize them as Arrow batches matching ``CHUNK_SCHEMA``."""
    downcast = (
        (key, merge_fn, _downcast_integers(values))
        for key, (values, merge_fn) in _merge_chunks(chunks).items()
    )
    rows = (
        (*key, merge_fn.__name__, values.dtype.str, values.tobytes())
        for key, merge_fn, values in downcast
    )
    while batch := list(islice(rows, CHUNKS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch))), names=CHUNK_SCHEMA.names)


def _decode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        rows = zip(
            *(batch[name].to_pylist() for name in CHUNK_SCHEMA.names[:-1]),
            batch["numbers"],
        )
        for array_no, start, merge_name, dtype, payload in rows:
            yield (array_no, start), np.frombuffer(payload.as_buffer(), dtype), getattr(
                np, merge_name
            )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast signed integers to the smallest dtype that fits; return other arrays unchanged."""
    if values.dtype.kind != "i" or not len(values):
        return values
    return values.astype(
        np.min_scalar_type(min(int(values.min()), -int(values.max()) - 1)), copy=False
    )


def _get_wide_dtype(values: np.ndarray) -> type:
    return np.float64 if values.dtype.kind == "f" else np.int64


def _concat_chunks(chunks: list[np.ndarray]) -> np.ndarray:
    concatenated = chunks[0] if len(chunks) == 1 else np.concatenate(chunks)
    return concatenated.astype(_get_wide_dtype(concatenated), copy=False)
