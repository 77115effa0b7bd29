"""Locate the members of a ZIP or ZIP64 file from its central directory using only range reads."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

# ZIP record layouts (PKWARE APPNOTE 4.3). Unused fields are skipped as padding.
END_SIGNATURE = b"PK\x05\x06"
END = struct.Struct("<4sH4xHIIH")
LOCATOR_SIGNATURE = b"PK\x06\x07"
LOCATOR = struct.Struct("<4s4xQ4x")
END64_SIGNATURE = b"PK\x06\x06"
END64 = struct.Struct("<4s12xI12xQQQ")
ENTRY_SIGNATURE = b"PK\x01\x02"
ENTRY = struct.Struct("<4s4xHH8xIIHHH8xI")
LOCAL_SIGNATURE = b"PK\x03\x04"
LOCAL = struct.Struct("<4s22xHH")
EXTRA_HEADER = struct.Struct("<HH")
ZIP64_EXTRA = 1
OVERFLOWED, MAX_COMMENT = 0xFFFFFFFF, 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 1, 1 << 11
STORED, DEFLATED = 0, 8


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records does not match the expected format."""


@dataclass(frozen=True)
class ZipMember:
    """A file in a ZIP archive. ``size`` is its compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. Its local header may differ in length from its directory entry."""
        name_length, extra_length = _fields(
            LOCAL, LOCAL_SIGNATURE, read_range(file, self.header_offset, LOCAL.size)
        )
        return self.header_offset + LOCAL.size + name_length + extra_length


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if not 0 <= offset <= offset + length <= file.size():
        raise CorruptArchiveError(
            f"Bytes {offset} to {offset + length} lie outside the archive"
        )
    return file.read_at(length, offset)


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield a :class:`ZipMember` for each central directory entry."""
    count, size, offset = _locate_directory(file)
    directory, pos = read_range(file, offset, size), 0
    for _ in range(count):
        flags, method, compressed_size, raw_size, *lengths, header_pos = _fields(
            ENTRY, ENTRY_SIGNATURE, directory, pos
        )
        name_end = pos + ENTRY.size + lengths[0]
        name = directory[pos + ENTRY.size : name_end].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, compressed_size, header_pos = _resolve_zip64_values(
            [raw_size, compressed_size, header_pos],
            directory[name_end : name_end + lengths[1]],
        )
        yield ZipMember(name, method, compressed_size, header_pos)
        pos += ENTRY.size + sum(lengths)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(file.size(), LOCATOR.size + END.size + MAX_COMMENT)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The signature can also appear in the archive comment, so find the record whose comment ends exactly at EOF.
    pos = tail.rfind(
        END_SIGNATURE, 0, max(len(tail) - END.size + len(END_SIGNATURE), 0)
    )
    while pos >= 0 and pos + END.size + END.unpack_from(tail, pos)[-1] != len(tail):
        pos = tail.rfind(END_SIGNATURE, 0, pos)
    if pos < 0:
        raise CorruptArchiveError("There is no end of a central directory")
    disk_number, *directory_info, _ = _fields(END, END_SIGNATURE, tail, pos)
    if pos >= LOCATOR.size and tail.startswith(LOCATOR_SIGNATURE, pos - LOCATOR.size):
        (offset,) = _fields(LOCATOR, LOCATOR_SIGNATURE, tail, pos - LOCATOR.size)
        disk_number, *directory_info = _fields(
            END64, END64_SIGNATURE, read_range(file, offset, END64.size)
        )
    if disk_number:
        raise CorruptArchiveError("The archive spans several files")
    return tuple(directory_info)


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values, read in order from the ZIP64 extra field."""
    pos, n_overflowed = 0, values.count(OVERFLOWED)
    while n_overflowed and pos + EXTRA_HEADER.size + 8 * n_overflowed <= len(extra):
        tag, length = EXTRA_HEADER.unpack_from(extra, pos)
        if tag == ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{n_overflowed}Q", extra, pos + EXTRA_HEADER.size)
            )
            return [
                next(zip64_values) if value == OVERFLOWED else value for value in values
            ]
        pos += EXTRA_HEADER.size + length
    if n_overflowed:
        raise CorruptArchiveError("A ZIP64 entry lacks its extra field")
    return values


def _fields(
    layout: struct.Struct, signature: bytes, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise CorruptArchiveError(
            f"Expected a ZIP record that starts with {signature!r}"
        )
    return layout.unpack_from(data, offset)[1:]
