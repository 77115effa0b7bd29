"""Write pages to WACZ archives: ZIP files containing WARC records and their index."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import require_columns
from tabloom.llm.archives.files import open_for_writing
from tabloom.llm.archives.records import (
    REVISIT_PROFILE,
    format_index_line,
    format_record,
    target_uri,
)
from tabloom.llm.shuffle.documents import (
    NULL_ID_SENTINEL,
    map_texts,
    restore_doc_id,
    text_bytes,
)
from tabloom.operators.joins import broadcast_if_small
from tabloom.runtime.frames import spread
from tabloom.runtime.storage import SharedPath
from tabloom.runtime.workspace import Workspace, workspace

MANIFEST = "manifest"
WARC_NAME = "data.warc.gz"
ARCHIVE_BYTES = 1 << 30
# Limit the records per archive because its index is sorted in memory.
ARCHIVE_RECORDS = 200_000
MANIFEST_SCHEMA = "name string, n_records bigint, n_bytes bigint"


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    target_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to a new directory and return the manifest.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` (nulls last, ties broken by URL)
    becomes a response record and the others become revisit records that reference it. Rows that match on all three
    columns each get a record of the same type. Other columns are ignored.

    Each task attempt writes uniquely named files, and only those listed in the manifest, which Spark commits, belong
    to the collection. Task retries therefore cannot corrupt or duplicate data.
    """
    require_columns(pages_df, ["page_id", "url", "html"])
    spark = pages_df.sparkSession
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    output_uri = SharedPath(spark, output_dir).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_row in rows:
            filename = f"{uuid.uuid4().hex}.wacz"
            with open_for_writing(f"{output_uri}/{filename}") as stream:
                n_records = _write_package(
                    stream, chain([first_row], rows), capture_time, target_bytes
                )
                n_bytes = stream.tell()
            yield pa.record_batch(
                {"name": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    with workspace(spark, "archive-digests") as staging:
        manifest_df = map_texts(
            _mark_revisits(pages_df, min_revisit_bytes, staging),
            write_partition,
            MANIFEST_SCHEMA,
        )
        manifest_df.write.parquet(f"{output_dir}/{MANIFEST}")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{output_dir}/{MANIFEST}")


def _mark_revisits(
    pages_df: DataFrame, min_revisit_bytes: int, staging: Workspace
) -> DataFrame:
    """Return ``capture``, ``digest`` and ``text`` for each page, plus the ``original`` capture for revisits."""
    capture = F.struct(
        F.coalesce(F.col("page_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(
            "id"
        ),
        "url",
    ).alias("capture")
    captures_df = spread(
        pages_df.select(capture, text_bytes("html").alias("text")), "capture"
    )
    captures_df = captures_df.withColumn("digest", F.unhex(F.sha1("text")))
    by_digest = captures_df.where(F.octet_length("text") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals_df = (
        by_digest.agg(F.min("capture").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined_df = captures_df.join(
        broadcast_if_small(staging.save(originals_df)), "digest", "left"
    )

    def build_metadata(column_name: str) -> Column:
        # Record ids are derived from content, so a revisit can reference its original without a lookup.
        record_hash = F.md5(
            F.concat(F.to_json(column_name).cast("binary"), "digest")
        ).alias("identity")
        return F.struct(
            restore_doc_id(f"{column_name}.id").alias("id"),
            f"{column_name}.url",
            record_hash,
        )

    original = F.when(F.col("original") != F.col("capture"), build_metadata("original"))
    return joined_df.select(
        build_metadata("capture").alias("capture"),
        original.alias("original"),
        "digest",
        "text",
    )


def _write_package(
    stream: pa.NativeFile,
    rows: Iterable[dict],
    capture_time: datetime,
    target_bytes: int,
) -> int:
    """Write rows until the archive reaches its size or record limit and return the record count.

    Members are stored without ZIP compression to support range reads.
    """
    index_lines = []
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"

    def serialize_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            headers = _build_warc_headers(row, date)
            is_revisit = row["original"] is not None
            record = format_record(
                headers, len(row["text"]), b"" if is_revisit else row["text"]
            )
            entry = {
                "mime": "warc/revisit" if is_revisit else "text/html",
                "digest": headers["WARC-Payload-Digest"],
            }
            entry |= {
                "status": 200,
                "length": len(record),
                "offset": offset,
                "filename": WARC_NAME,
            }
            index_lines.append(
                format_index_line(headers["WARC-Target-URI"], timestamp, entry)
            )
            yield record
            offset += len(record)
            if offset >= target_bytes or len(index_lines) >= ARCHIVE_RECORDS:
                return

    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as zip_file:
        resources = [
            _write_member(zip_file, f"archive/{WARC_NAME}", serialize_records())
        ]
        resources.append(
            _write_member(zip_file, "indexes/index.cdxj", sorted(index_lines))
        )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        _write_member(zip_file, "datapackage.json", [json.dumps(descriptor).encode()])
    return len(index_lines)


def _write_member(
    zip_file: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    """Stream a member into the ZIP file and return its resource entry for ``datapackage.json``."""
    digest, size = hashlib.sha256(), 0
    with zip_file.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_warc_headers(row: dict, date: str) -> dict[str, object]:
    capture = row["capture"]
    original = row["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['digest']).decode()}",
        "WARC-Page-ID": capture["id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return headers


def _record_id(capture: dict) -> str:
    return f"<{uuid.UUID(capture['identity'], version=3).urn}>"
