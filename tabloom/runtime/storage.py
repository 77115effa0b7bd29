"""Shared storage accessible to all executors, and reliable checkpointing."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
COPY_BUFFER_BYTES = 1 << 20

_setup_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tabloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory, for output with no caller-specified location."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that executor loss cannot change its contents."""
    get_shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


class SharedPath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths this run created and named, never on caller-supplied ones."""
        self._files.delete(self._path, True)

    def move_to(self, target: SharedPath) -> None:
        """Move the file to ``target``, which must not exist, creating parent directories as needed."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri()} to {target.uri()}")

    def create(self, content: bytes, files_to_append: Iterable[SharedPath] = ()) -> str:
        """Write ``content``, then ``files_to_append``, to a new file and return its full URI. Fail if it exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
            for file in files_to_append:
                with closing(file._files.open(file._path)) as source:
                    self._spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        source, stream, COPY_BUFFER_BYTES
                    )
        finally:
            stream.close()
        return self._files.makeQualified(self._path).toString()

    def publish(
        self, content: bytes, files_to_append: Iterable[SharedPath] = ()
    ) -> None:
        """Atomically :meth:`create` a file, so readers never see partial output even if the writer is interrupted."""
        if self.exists():
            raise FileExistsError(self.uri())
        parent_dir = self._files.makeQualified(self._path).getParent().toString()
        staging_path = SharedPath(
            self._spark, f"{parent_dir}/_staging-{uuid.uuid4().hex}"
        )
        staging_path.create(content, files_to_append)
        staging_path.move_to(self)
