"""Helpers for vectorised Spark tasks: shipping the package to workers and converting Arrow batches."""

from __future__ import annotations

import ctypes
import gc
import io
import math
import pickle
import socket
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import cache
from ipaddress import ip_address
from pathlib import Path
from typing import Any, NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabloom.runtime.storage import SharedPath, make_unique_path

PACKAGE_ROOT = Path(__file__).resolve().parents[1]
# mallopt parameters: how much freed memory malloc retains, and the size at which blocks use mmap and are not retained.
M_TRIM_THRESHOLD, M_MMAP_THRESHOLD = -1, -3
SPARE_BYTES = 128 << 20
LARGE_BLOCK_BYTES = 32 << 20

_shipping_lock = threading.Lock()
_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_to or not PACKAGE_ROOT.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(PACKAGE_ROOT.rglob("*.py")):
                archive.writestr(
                    source.relative_to(PACKAGE_ROOT.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = SharedPath(
            spark, f"{make_unique_path(spark, PACKAGE_ROOT.name)}.zip"
        )
        sc.addPyFile(zip_path.create(zip_buffer.getvalue()))
        _shipped_to.add(sc.applicationId)


def prepare_worker() -> None:
    """Tune this Python worker for short tasks. Call this in each task before reading its input.

    Unless the session uses Unix sockets, the end of the input is not sent until the worker ACKs its start, which
    Linux delays by 40 ms. ``TCP_QUICKACK`` avoids the delayed ACK, but only until the worker's next response.
    """
    for connection in _settled_connections():
        with suppress(OSError):
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, True)


@cache
def _settled_connections() -> WeakSet[socket.socket]:
    """Run one-time worker setup and return the worker's loopback connections.

    Spark runs garbage collection after every task, and scanning loaded modules takes longer than a short task, so
    existing objects are frozen. Allocating memory costs more than filling it, so malloc retains some for reuse.
    """
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        mallopt(M_TRIM_THRESHOLD, SPARE_BYTES)
        mallopt(M_MMAP_THRESHOLD, LARGE_BLOCK_BYTES)
    gc.collect()
    connections = WeakSet(
        filter(
            _is_local_connection, gc.get_objects() if sys.platform == "linux" else ()
        )
    )
    gc.freeze()
    return connections


def _is_local_connection(thing: object) -> bool:
    if type(thing) is socket.socket and thing.family in (
        socket.AF_INET,
        socket.AF_INET6,
    ):
        with suppress(OSError):
            return ip_address(thing.getpeername()[0]).is_loopback
    return False


def to_vector(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of scalars to a NumPy vector."""
    return values.to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return to_vector(list_array.flatten()).reshape(len(list_array), -1)


def to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert a vector to an Arrow column of scalars, or a matrix to a column of lists."""
    if isinstance(values, pa.Array):
        return values
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def with_batch_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[np.ndarray | pa.Array]],
    columns: str,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Append the ``columns`` (a DDL schema string) that ``compute`` derives from each Arrow batch."""
    ship_package(df.sparkSession)
    retained_fields = [field for field in df.schema if field.name not in drop_columns]
    schema = StructType(retained_fields + StructType.fromDDL(columns).fields)

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            new_columns = [to_arrow(values) for values in compute(batch)]
            yield pa.record_batch(
                [batch[field.name] for field in retained_fields] + new_columns,
                names=schema.names,
            )

    return df.mapInArrow(append_columns, schema)


def pack(model: Any) -> bytes:
    """Serialize a model component as a binary column value, for transfer between stages of one job."""
    return pickle.dumps(model, protocol=pickle.HIGHEST_PROTOCOL)


def unpack(payload: bytes) -> Any:
    """Deserialize a model component serialized by :func:`pack`."""
    return pickle.loads(payload)


class PackedArray(NamedTuple):
    """A zstd-compressed array, for counts, bitmaps and other data consisting mostly of zeros and small values."""

    content: bytes
    dtype: np.dtype
    shape: tuple[int, ...]

    @classmethod
    def of(cls, values: np.ndarray) -> PackedArray:
        """Compress an array, first downcasting signed integers to the smallest dtype that fits."""
        if values.dtype.kind == "i":
            values = values.astype(
                np.min_scalar_type(min(int(values.min()), -int(values.max()) - 1))
            )
        return cls(
            pa.compress(values.tobytes(), "zstd", asbytes=True),
            values.dtype,
            values.shape,
        )

    def values(self) -> np.ndarray:
        buffer = pa.decompress(
            self.content, math.prod(self.shape) * self.dtype.itemsize, "zstd"
        )
        return np.frombuffer(buffer, self.dtype).reshape(self.shape)
