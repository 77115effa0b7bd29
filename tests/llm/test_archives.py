"""Test web archive round trips, and the ZIP reader against archives written by the standard library."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from tabloom.llm import jobs
from tabloom.llm.archives.reader import list_archives, read_index, read_records
from tabloom.llm.archives.records import format_index_line, format_record, parse_record
from tabloom.llm.archives.writer import write_archives
from tabloom.llm.archives.zip_directory import (
    CorruptArchiveError,
    list_members,
    read_range,
)
from tabloom.runtime.frames import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_multiset, write_table

# Synthetic pages, including a URL that attempts header injection and a payload that looks like a WARC record.
PAGES = [
    (9, "http://example.org/a", "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (None, "http://example.org/no-id", "<p>same</p>"),
    (
        5,
        "http://example.org/ é\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (6, "!no scheme", "long " * 400_000),
    *((20 + i, "", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
]


def test_round_trip_returns_every_page_as_response_or_revisit(spark, tmp_path):
    folder = write_table(tmp_path, "pages", PAGES, ["page_id", "url", "html"])
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            key
            for key, _, body in PAGES
            if key is not None and (body or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    assert collect_multiset(jobs.warc_round_trip(spark, folder)) == expected


def test_archives_roll_over_and_are_readable_by_standard_tools(spark, tmp_path):
    pages = [
        (page_id, f"http://example.org/{page_id}", f"page {page_id} ü")
        for page_id in range(40)
    ]
    folder = tmp_path / "with space"
    manifest_df = write_archives(
        create_local_dataframe(spark, pages, "page_id int, url string, html string"),
        str(folder),
        0,
        1000,
    )
    assert manifest_df.count() > 8
    for name, n_records, n_bytes in manifest_df.collect():
        with zipfile.ZipFile(folder / name) as archive:
            assert (
                archive.testzip() is None and n_bytes == (folder / name).stat().st_size
            )
            assert (
                gzip.decompress(archive.read("archive/data.warc.gz")).count(
                    b"WARC/1.1\r\n"
                )
                == n_records
            )
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
                )

    # Partial output from a failed task is not listed in any manifest, so it must be ignored.
    (folder / "abandoned.wacz").write_bytes(b"PK half written")
    index_df = read_index(list_archives(spark, str(folder)))
    assert (
        sorted(
            read_records(index_df)
            .selectExpr("page_id", "url", "string(payload)")
            .collect()
        )
        == pages
    )
    assert [
        row.page_id for row in read_records(index_df.where("url LIKE '%/17'")).collect()
    ] == [17]


def test_reads_compressed_indexes_and_uncompressed_warc_members(spark, tmp_path):
    record = gzip.decompress(format_record({"WARC-Type": "response"}, 2, b"hi"))
    entries = [
        {"filename": "plain.warc", "offset": offset, "length": len(record)}
        for offset in (0, len(record))
    ]
    lines = [
        format_index_line("http://example.org/", "20240101000000", entry)
        for entry in entries
    ]
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as archive:
        archive.writestr("indexes/a.cdx.gz", b"".join(map(gzip.compress, lines)))
        archive.writestr(
            "indexes/b.cdxj", b"!meta 0 {}\n" + lines[0].rstrip(), zipfile.ZIP_DEFLATED
        )
        archive.writestr("archive/plain.warc", record * 2)
    archives_df = create_local_dataframe(
        spark, [((tmp_path / "foreign.wacz").as_uri(),), (None,)], "archive string"
    )
    assert [row.payload for row in read_records(read_index(archives_df)).collect()] == [
        b"hi"
    ] * 3


@pytest.mark.parametrize("wide", [False, True], ids=["zip", "zip64"])
def test_locates_members_from_central_directory(tmp_path, monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    contents = {
        "first": b"1" * 50,
        "ä/empty": b"",
        "small": b"abc",
        "last": b"PK\x05\x06" * 9,
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.comment = b"PK\x05\x06 looks like the end record, but is only a comment"
        for name, content in contents.items():
            archive.writestr(name, content)
    data = (tmp_path / "a.zip").read_bytes()
    file = pa.BufferReader(data)
    assert (b"PK\x06\x06" in data) == wide
    assert {
        m.name: read_range(file, m.data_offset(file), m.size)
        for m in list_members(file)
    } == contents
    # Deliberately corrupted archives.
    for corrupted in (
        b"",
        data[:-70],
        data[40:],
        data.replace(b"PK\x01\x02", b"PK\x01\x03"),
    ):
        with pytest.raises(CorruptArchiveError):
            list(list_members(pa.BufferReader(corrupted)))


def test_corrupt_record_raises_error():
    record = format_record({"WARC-Type": "response"}, 5, b"hello")
    assert parse_record(record).payload == b"hello"
    # Deliberately corrupted records.
    for corrupted in (
        record[:-9],
        record[:-6] + b"\0" * 6,
        gzip.decompress(record)[:-8],
        b"hello",
    ):
        with pytest.raises(CorruptArchiveError):
            parse_record(corrupted)
