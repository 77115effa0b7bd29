"""Serialize and parse individually compressed WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

from tabloom.llm.archives.zip_directory import CorruptArchiveError

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE_END, BLANK_LINE = "\r\n", b"\r\n\r\n"
GZIP_MAGIC, GZIP_LEVEL = b"\x1f\x8b", 1
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record with lowercase header names. The payload is the HTTP body, or the whole block if not HTTP."""

    headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, following the web archive convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL for use in a header. Null becomes ``about:blank``."""
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or "about:blank"
    )


def format_record(
    headers: Mapping[str, object], payload_length: int, payload: bytes
) -> bytes:
    """Serialize an HTTP response as a gzipped WARC record.

    Headers set to None are omitted. Pass an empty payload for a revisit record.
    """
    block = HTTP_HEAD.format(payload_length).encode() + payload
    fields = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = LINE_END.join(
        [
            VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, GZIP_LEVEL, mtime=0
    )


def parse_record(data: bytes) -> Record:
    """Parse a single WARC record, validating its length and, if it is gzipped, its checksum."""
    try:
        header, _, body = (
            gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data
        ).partition(BLANK_LINE)
    except (OSError, EOFError, zlib.error) as error:
        raise CorruptArchiveError(
            f"A record cannot be decompressed: {error}"
        ) from error
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        LINE_END
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError(
            "The index points at something that is not a whole WARC record"
        )
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(headers, block.partition(BLANK_LINE)[2] if is_http else block)


def format_index_line(uri: str, timestamp: str, entry: Mapping[str, object]) -> bytes:
    """Format a CDXJ line keyed by the URI in SURT form, which reverses the host labels for sorting."""
    host, path_query = re.fullmatch(
        r"(?:[^:/?#]*://)?(?:www\.)?([^/?#]*)([^#]*).*", uri.lower(), re.DOTALL
    ).groups()
    surt_key = f"{','.join(reversed(host.split('.')))}){path_query or '/'}".replace(
        "!", "%21"
    )
    return f"{surt_key} {timestamp} {json.dumps({'url': uri, **entry})}\n".encode()


def parse_index_line(line: bytes) -> tuple[str | None, str, int, int]:
    """Parse a CDXJ line into the record's URL, filename, offset and length."""
    try:
        entry = json.loads(line.split(b" ", 2)[2])
        return (
            entry.get("url"),
            entry["filename"],
            int(entry["offset"]),
            int(entry["length"]),
        )
    except (ValueError, LookupError, TypeError) as error:
        raise CorruptArchiveError(f"Not a CDXJ line: {line[:200]!r}") from error
