"""Shuffle large numbers of small records by packing them into one compressed block per map task and bucket.

Shuffling a Spark row costs about twenty bytes and a microsecond, which is too much overhead for a per-word record.
Instead, Spark partitions, sorts and spills whole blocks, and tasks only pack and unpack them. A record's bucket must
depend only on the record, so that a retried task produces the same partitioning as the failed attempt.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.shuffle.documents import map_texts
from tabloom.llm.shuffle.memory import with_memory_release
from tabloom.llm.text.arrays import run_offsets
from tabloom.runtime.session import get_shuffle_partitions
from tabloom.runtime.tasks import ship_package

BLOCK_SCHEMA = "bucket int, kind string, block binary"
# A task flushes its buffered records to blocks once they reach this many bytes.
BUFFER_BYTES = 16 << 20
# Above this many buckets, a map task's blocks would be too small to be worth packing.
MAX_FAN_OUT = 1024
# Block header: record count, record width, and width of the bucket id prefixed to each record.
HEADER = struct.Struct("<IHB")


@dataclass(frozen=True)
class RecordLayout:
    """A named layout of fixed-width records."""

    name: str
    fields: Sequence[tuple[str, str]]

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(list(self.fields))

    @property
    def schema(self) -> str:
        """The DDL schema of the batches that :func:`to_record_batch` returns for these records."""
        return ", ".join(f"{name} bigint" for name, _ in self.fields)

    def records(self, **columns: np.ndarray | int) -> np.ndarray:
        """Build a structured array from columns keyed by field name. Omitted fields default to 0."""
        records = np.zeros(np.broadcast(*columns.values()).shape, self.dtype)
        for name, values in columns.items():
            records[name] = values
        return records


@dataclass(frozen=True)
class BucketedRecords:
    """Records and their bucket ids. Each record may have a payload in ``lines``, which must not contain newlines."""

    kind: str
    buckets: np.ndarray
    records: np.ndarray
    lines: Sequence[bytes] = ()


class Bucket:
    """The blocks shuffled to one bucket."""

    def __init__(self, blocks: Iterable[tuple[str, bytes]]):
        self._blocks = defaultdict(list)
        for kind, block in blocks:
            self._blocks[kind].append(block)

    def records(self, kind: RecordLayout) -> np.ndarray:
        """Remove and return all records of the given kind, in no particular order."""
        return self.records_and_lines(kind)[0]

    def records_and_lines(self, kind: RecordLayout) -> tuple[np.ndarray, list[bytes]]:
        """Remove and return all records of the given kind, with their payload lines in matching order."""
        _, record_bytes, lines = _decode_blocks(self._blocks.pop(kind.name, []))
        return record_bytes.reshape(-1).view(kind.dtype), lines


Reducer = Callable[[Iterator[Bucket]], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class Exchange:
    """A packed shuffle with ``n_buckets`` buckets distributed evenly over ``n_partitions`` partitions.

    When the bucket count is very high, map tasks pack one block per partition instead, and each reduce task repacks
    its input by bucket. This keeps blocks at least as large as Spark's own shuffle blocks without a second shuffle.
    """

    n_buckets: int
    n_partitions: int

    @classmethod
    def sized(
        cls, spark: SparkSession, total_load: float, load_per_bucket: int
    ) -> Exchange:
        """Create an exchange with enough buckets to keep their average load within ``load_per_bucket``."""
        n_partitions = get_shuffle_partitions(spark)
        return cls(
            n_partitions
            * max(1, math.ceil(total_load / load_per_bucket / n_partitions)),
            n_partitions,
        )

    @property
    def _repacks(self) -> bool:
        return self.n_buckets > max(MAX_FAN_OUT, 2 * self.n_partitions)

    def parcel(
        self,
        kind: RecordLayout,
        hashes: np.ndarray,
        records: np.ndarray,
        lines: Sequence[bytes] = (),
    ) -> BucketedRecords:
        """Assign records to buckets using the upper bits of uniformly distributed 64-bit hashes."""
        buckets = (hashes >> np.uint64(32)) * np.uint64(self.n_buckets) >> np.uint64(32)
        return BucketedRecords(kind.name, buckets.astype(np.int32), records, lines)

    def scatter(self, batches: Iterable[BucketedRecords]) -> Iterator[pa.RecordBatch]:
        """Pack bucketed records into ``BLOCK_SCHEMA`` rows, preserving record order within each block."""
        return _buffer_and_pack(batches, self.n_partitions if self._repacks else None)

    def gather(self, blocks: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
        """Shuffle blocks and apply ``reducer`` to each task's buckets, loading one bucket at a time."""

        def repack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _buffer_and_pack(
                (
                    BucketedRecords(kind, *_decode_blocks([block]))
                    for _, kind, block in _iter_block_rows(batches)
                ),
                None,
            )

        def reduce_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            by_bucket = groupby(_iter_block_rows(batches), itemgetter(0))
            return with_memory_release(
                reducer(Bucket(row[1:] for row in rows) for _, rows in by_bucket)
            )

        ship_package(blocks.sparkSession)
        shuffled_df = blocks.repartitionById(self.n_partitions, "bucket")
        if self._repacks:
            shuffled_df = shuffled_df.mapInArrow(repack, BLOCK_SCHEMA)
        return shuffled_df.sortWithinPartitions("bucket").mapInArrow(
            reduce_partition, schema
        )

    def relay(
        self,
        blocks: DataFrame,
        reducer: Callable[[Iterator[Bucket]], Iterable[BucketedRecords]],
    ) -> DataFrame:
        """Shuffle blocks, apply ``reducer``, and pack its output into blocks for the next shuffle."""
        return self.gather(
            blocks, lambda buckets: self.scatter(reducer(buckets)), BLOCK_SCHEMA
        )

    def send(
        self,
        texts: DataFrame,
        mapper: Callable[[Iterator[pa.RecordBatch]], Iterable[BucketedRecords]],
    ) -> DataFrame:
        """Apply ``mapper`` to batches of a DataFrame with a ``text`` column and pack its output into blocks."""
        return map_texts(
            texts, lambda batches: self.scatter(mapper(batches)), BLOCK_SCHEMA
        )


def sum_by_key(records: np.ndarray, key_fields: Sequence[str]) -> np.ndarray:
    """Aggregate consecutive records with the same key, summing all non-key fields."""
    run_starts = run_offsets(*(records[name] for name in key_fields))[:-1]
    sums = records.take(run_starts)
    for name in set(records.dtype.names) - set(key_fields):
        sums[name] = np.add.reduceat(records[name], run_starts)
    return sums


def to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    """Convert a structured array to an Arrow batch with one bigint column per field."""
    return pa.record_batch(
        {name: records[name].astype(np.int64) for name in records.dtype.names}
    )


def unpack_blocks(blocks: DataFrame, kind: RecordLayout) -> DataFrame:
    """Decode the records of the given kind into rows without a shuffle."""

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch["block"] for batch in batches):
            yield to_record_batch(Bucket([(kind.name, block.as_py())]).records(kind))

    ship_package(blocks.sparkSession)
    return (
        blocks.where(F.col("kind") == kind.name)
        .select("block")
        .mapInArrow(decode_batches, kind.schema)
    )


def _iter_block_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, str, bytes]]:
    for batch in batches:
        yield from zip(
            batch["bucket"].tolist(),
            batch["kind"].tolist(),
            (block.as_py() for block in batch["block"]),
        )


def _buffer_and_pack(
    batches: Iterable[BucketedRecords], n_partitions: int | None
) -> Iterator[pa.RecordBatch]:
    buffers, buffered_bytes = defaultdict(list), 0
    for batch in batches:
        if len(batch.records):
            buffers[batch.kind].append(batch)
            buffered_bytes += batch.records.nbytes + sum(map(len, batch.lines))
        if buffered_bytes >= BUFFER_BYTES:
            yield from (
                _pack_blocks(buffers.pop(kind), n_partitions) for kind in list(buffers)
            )
            buffered_bytes = 0
    yield from (_pack_blocks(buffer, n_partitions) for buffer in buffers.values())


def _pack_blocks(
    batches: list[BucketedRecords], n_partitions: int | None
) -> pa.RecordBatch:
    """Pack records into one block per bucket, or one per partition if ``n_partitions`` is set.

    Records are transposed into byte planes so that constant bytes compress to almost nothing.
    """
    buckets = np.concatenate([batch.buckets for batch in batches], dtype="<i4")
    record_bytes = np.concatenate(
        [batch.records.view(np.uint8) for batch in batches]
    ).reshape(len(buckets), -1)
    lines = np.fromiter(chain.from_iterable(batch.lines for batch in batches), object)
    kind = batches[0].kind
    record_width = record_bytes.shape[1]
    batches.clear()
    if n_partitions:
        record_bytes = np.hstack([buckets[:, None].view(np.uint8), record_bytes])
        buckets = buckets % n_partitions

    sorted_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets)))
    order = sorted_keys & 0xFFFFFFFF
    offsets = run_offsets(sorted_keys >> 32)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = []
    for indices in np.split(order, offsets[1:-1]):
        header = HEADER.pack(
            len(indices), record_width, record_bytes.shape[1] - record_width
        )
        payload = b"\n".join([*lines[indices], b""]) if len(lines) else b""
        blocks.append(
            compress(header + record_bytes.take(indices, axis=0).T.tobytes() + payload)
        )
    bucket_ids = (sorted_keys[offsets[:-1]] >> 32).astype(np.int32)
    return pa.record_batch(
        {"bucket": bucket_ids, "kind": [kind] * len(blocks), "block": blocks}
    )


def _decode_blocks(
    blocks: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Decode blocks of the same layout into bucket ids (if stored), a byte matrix of records, and payload lines."""
    parts, lines, prefix_width = [], [], 0
    for block in map(zstandard.ZstdDecompressor().decompress, blocks):
        n_records, record_width, prefix_width = HEADER.unpack_from(block)
        records_end = HEADER.size + n_records * (prefix_width + record_width)
        parts.append(
            np.frombuffer(block[HEADER.size : records_end], np.uint8)
            .reshape(-1, n_records)
            .T
        )
        lines += block[records_end:].split(b"\n")[:-1]
    parts = parts or [np.empty((0, 0), np.uint8)]
    record_bytes = np.concatenate(
        parts, out=np.empty((sum(map(len, parts)), parts[0].shape[1]), np.uint8)
    )
    return (
        record_bytes[:, :prefix_width].ravel().view("<i4"),
        np.ascontiguousarray(record_bytes[:, prefix_width:]),
        lines,
    )
