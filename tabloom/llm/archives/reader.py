"""Read WARC records from ZIP archives without extracting them.

The first step parses each archive's central directory and streams its indexes. The entries are then repartitioned by
byte range, and each task fetches only the ranges its entries reference. This lets many tasks read one large archive in
parallel, and filtering the index limits I/O to the bytes around the selected records.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.llm.archives.files import open_for_range_reads
from tabloom.llm.archives.records import parse_index_line, parse_record, payload_digest
from tabloom.llm.archives.writer import MANIFEST, MANIFEST_SCHEMA
from tabloom.llm.archives.zip_directory import (
    DEFLATED,
    STORED,
    CorruptArchiveError,
    ZipMember,
    list_members,
    read_range,
)
from tabloom.runtime.session import get_core_count, get_shuffle_partitions
from tabloom.runtime.storage import SharedPath
from tabloom.runtime.tasks import ship_package

RANGE_BYTES = 1 << 20
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# zlib wbits values that select the raw deflate and gzip formats.
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = zlib.MAX_WBITS | 16
ENTRY_SCHEMA = "archive string, url string, offset bigint, length bigint"
RECORD_SCHEMA = """page_id bigint, url string, record_type string, record_id string, refers_to string,
    payload_digest string, payload binary"""


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest of a ``write_archives`` output directory and return the URIs in an ``archive`` column."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
        f"{archive_dir}/{MANIFEST}"
    )
    return manifest_df.select(
        F.concat(F.lit(f"{SharedPath(spark, archive_dir).uri()}/"), "name").alias(
            "archive"
        )
    )


def read_index(archives_df: DataFrame) -> DataFrame:
    """Return ``archive``, ``url``, ``offset`` (within the archive) and ``length`` for every indexed record.

    URIs are read from the ``archive`` column of ``archives_df``; nulls are skipped. Indexes must be CDXJ and may be
    uncompressed, deflated or gzipped. WARC members must use the ZIP ``STORED`` method. Corrupt input raises
    :class:`CorruptArchiveError` in the task.
    """

    def read_entries(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with open_for_range_reads(row["archive"]) as file:
                yield from (row | entry for entry in _read_index_entries(file))

    uris_df = archives_df.select("archive").dropna()
    return _map_rows(
        uris_df.repartition(_task_count(archives_df), "archive"),
        read_entries,
        ENTRY_SCHEMA,
        8192,
    )


def read_records(entries_df: DataFrame) -> DataFrame:
    """Read the records referenced by :func:`read_index` entries into a DataFrame with ``RECORD_SCHEMA``.

    A revisit record has an empty ``payload``, the original's ``payload_digest``, and the original response's
    ``record_id`` in ``refers_to``. For other records, the digest is computed and validated against any declared one.
    """

    def fetch_records(rows: Iterator[dict]) -> Iterator[dict]:
        for archive, archive_rows in groupby(rows, itemgetter("archive")):
            with open_for_range_reads(archive) as file:
                for _, range_rows in groupby(
                    archive_rows, lambda row: row["offset"] // RANGE_BYTES
                ):
                    spans = [
                        (row["offset"], row["offset"] + row["length"])
                        for row in range_rows
                    ]
                    low, high = spans[0][0], max(stop for _, stop in spans)
                    data = read_range(file, low, high - low)
                    yield from (
                        _parse_record_row(data[start - low : stop - low])
                        for start, stop in spans
                    )

    partitioned_df = entries_df.select("archive", "offset", "length").repartition(
        _task_count(entries_df), "archive", F.floor(F.col("offset") / RANGE_BYTES)
    )
    return _map_rows(
        partitioned_df.sortWithinPartitions("archive", "offset"),
        fetch_records,
        RECORD_SCHEMA,
        256,
    )


def _read_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = list(list_members(file))
    warc_ranges = {
        member.name.removeprefix("archive/"): (member.data_offset(file), member.size)
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    indexes = [member for member in members if member.name.endswith(INDEX_SUFFIXES)]
    if not indexes:
        raise CorruptArchiveError("The package has no index")
    for line in chain.from_iterable(
        _iter_lines(_read_member(file, index)) for index in indexes
    ):
        if line.strip() and not line.startswith(b"!"):
            url, filename, offset, length = parse_index_line(line)
            if (
                filename not in warc_ranges
                or not 0 <= offset <= offset + length <= warc_ranges[filename][1]
            ):
                raise CorruptArchiveError(
                    f"The index points outside the stored WARC members, at {filename}"
                )
            yield {
                "url": url,
                "offset": warc_ranges[filename][0] + offset,
                "length": length,
            }


def _read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream a ZIP member's decompressed bytes in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    start = member.data_offset(file)
    stop = start + member.size
    chunks = (
        read_range(file, offset, min(RANGE_BYTES, stop - offset))
        for offset in range(start, stop, RANGE_BYTES)
    )
    chunks = (
        _decompress_chunks(chunks, RAW_DEFLATE) if member.method == DEFLATED else chunks
    )
    return _decompress_chunks(chunks, GZIP) if member.name.endswith(".gz") else chunks


def _decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits)
                if decompressor is None or decompressor.eof
                else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor is not None and not decompressor.eof:
        raise CorruptArchiveError("An index is cut short")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _parse_record_row(data: bytes) -> dict:
    record = parse_record(data)
    get_header = record.headers.get
    algorithm, _, declared_digest = get_header("warc-payload-digest", "").partition(":")
    digest = (
        declared_digest
        if get_header("warc-type") == "revisit"
        else payload_digest(record.payload)
    )
    if (
        algorithm == "sha1"
        and len(declared_digest) == len(digest)
        and declared_digest != digest
    ):
        raise CorruptArchiveError(
            f"The payload of {get_header('warc-record-id')} does not match its digest"
        )
    return {
        "page_id": (
            int(get_header("warc-page-id")) if get_header("warc-page-id") else None
        ),
        "url": get_header("warc-target-uri"),
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to": get_header("warc-refers-to"),
        "payload_digest": digest,
        "payload": record.payload,
    }


def _task_count(df: DataFrame) -> int:
    """Return an explicit partition count, since AQE would otherwise coalesce these small rows into one task."""
    return max(get_core_count(df.sparkSession), get_shuffle_partitions(df.sparkSession))


def _map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
    batch_size: int,
) -> DataFrame:
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(chain.from_iterable(batch.to_pylist() for batch in batches))
        while rows := list(islice(results, batch_size)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)
