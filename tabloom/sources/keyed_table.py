"""A Parquet table with upsert semantics: writes append, and reads return the latest row per key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import data_columns
from tabloom.runtime.storage import SharedPath
from tabloom.sources.snapshots import find_latest_snapshot, get_next_snapshot_path

COMPACTED = "_compacted"
WRITES_PER_COMPACTION = 32
# All part files from one Spark write have the same UUID in their names.
WRITE_ID_PATTERN = re.compile(r"part-[0-9]+-([0-9a-f-]{36}).*\.parquet")


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Upserts are idempotent and never rewrite other keys.

    The current rows are periodically compacted into a new subdirectory that receives subsequent writes, so reads
    do not slow down as history grows. The table supports one writer at a time.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self._write_count(self.folder) > 0

    def upsert(
        self, rows: DataFrame, revision: int | None = None, order_by: str | None = None
    ) -> None:
        """Insert ``rows``, replacing existing rows with the same key.

        ``revision`` defaults to the highest stored revision plus one; streams pass their batch ID. If ``rows``
        contains duplicate keys, the row with the highest ``order_by`` value takes precedence.
        """
        active_dir = self._live_folder()
        if revision is None:
            revision = self._last_revision(active_dir) + 1
        sequence_col = F.col(order_by) if order_by else F.lit(0)
        version_cols = {
            "_revision": F.lit(revision).cast("bigint"),
            "_turn": sequence_col.cast("bigint"),
        }
        rows.withColumns(version_cols).write.mode("append").parquet(active_dir)
        if self._write_count(active_dir) >= WRITES_PER_COMPACTION:
            self._latest(active_dir).write.parquet(
                get_next_snapshot_path(self.spark, f"{self.folder}/{COMPACTED}")
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the scan."""
        return self._latest(self._live_folder()).drop("_revision", "_turn")

    def _live_folder(self) -> str:
        return (
            find_latest_snapshot(self.spark, f"{self.folder}/{COMPACTED}")
            or self.folder
        )

    def _write_count(self, path: str) -> int:
        file_names = SharedPath(self.spark, path).child_names()
        return len(
            {match[1] for match in map(WRITE_ID_PATTERN.fullmatch, file_names) if match}
        )

    def _latest(self, path: str) -> DataFrame:
        history_df = self.spark.read.parquet(path)
        latest_row = F.max_by(
            F.struct(*data_columns(history_df, *self.key)),
            F.struct("_revision", "_turn"),
        )
        return (
            history_df.groupBy(*self.key)
            .agg(latest_row.alias("latest"))
            .select(*self.key, "latest.*")
        )

    def _last_revision(self, path: str) -> int:
        if not self.exists():
            return 0
        revisions_df = self.spark.read.schema("_revision bigint").parquet(path)
        return revisions_df.agg(F.max("_revision")).first()[0] or 0
