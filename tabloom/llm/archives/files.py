"""Opening files from inside a task, on any file system that Arrow supports: mounted, HDFS, S3, GCS or Azure."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow.fs import FileSystem

WRITE_BUFFER_BYTES = 1 << 20


def open_for_range_reads(uri: str) -> pa.NativeFile:
    """The file, for reads at any offset."""
    system, path = _resolve_filesystem(uri)
    return system.open_input_file(path)


def open_for_writing(uri: str) -> pa.NativeFile:
    """A new file, and its folder if that is missing, to be written from start to end."""
    system, path = _resolve_filesystem(uri)
    system.create_dir(path.rpartition("/")[0])
    return system.open_output_stream(
        path, compression=None, buffer_size=WRITE_BUFFER_BYTES
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop calls S3 by the name of its connector.
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
