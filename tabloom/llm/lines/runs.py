"""An append-only set of 128-bit hashes, stored as LSM-style levels of sorted runs.

Each run is a Parquet table bucketed and sorted by hash, and runs are disjoint. A sort-merge join against them
therefore shuffles and sorts only the incoming batch. When a level fills up, its runs are compacted into one run on
the next level, which keeps the run count logarithmic in the number of batches.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabloom.runtime.session import overridden, get_shuffle_partitions
from tabloom.runtime.storage import SharedPath

HASH_COLUMNS = ["high", "low"]
RUN_SCHEMA = "high bigint, low bigint, doc bigint"
RUN_NAME = re.compile(r"run-([0-9]+)-([0-9]+)-in-([0-9]+)-[0-9a-f]{32}")
RUNS_PER_LEVEL = 4
# Without this setting, Spark re-sorts each bucket even though it is a single sorted file.
SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class Run(NamedTuple):
    """The hashes added by batches in ``[first, stop)``. Runs on the same level cover the same number of batches."""

    first: int
    stop: int
    name: str


class SortedRuns:
    """A directory-backed index that maps each hash to the ``doc`` that first added it.

    Reopening the directory resumes from the last committed batch, regardless of where a writer was interrupted.
    Concurrent writers are not supported. ``n_buckets`` defaults to the session's shuffle partition count and is fixed
    by the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        n_buckets: int | None = None,
        runs_per_level: int = RUNS_PER_LEVEL,
    ):
        if runs_per_level < 2:
            raise ValueError("It takes at least two runs to merge")
        self._spark = spark
        self._folder = index_dir
        self._runs_per_level = runs_per_level
        self._n_buckets = n_buckets or get_shuffle_partitions(spark)
        self._tables: dict[Run, str] = {}
        self._written: set[Run] = set()
        #: Active runs, oldest first.
        self.runs: list[Run] = []
        matches = filter(
            None, map(RUN_NAME.fullmatch, SharedPath(spark, index_dir).child_names())
        )
        for match in sorted(matches, key=lambda match: (int(match[1]), -int(match[2]))):
            if (
                int(match[1]) == self.n_batches
                and SharedPath(spark, f"{index_dir}/{match[0]}/_SUCCESS").exists()
            ):
                self.runs.append(Run(int(match[1]), int(match[2]), match[0]))
                self._n_buckets = int(match[3])

    @property
    def n_batches(self) -> int:
        return self.runs[-1].stop if self.runs else 0

    def entries(self) -> DataFrame:
        """Return every indexed hash with its ``doc``."""
        return self._files(self.runs)

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose hash is not yet in the index."""
        new_rows = batch.repartition(self._n_buckets, *HASH_COLUMNS)
        for run in self.runs:
            new_rows = new_rows.join(
                self._read(run).hint("merge"), HASH_COLUMNS, "left_anti"
            )
        return new_rows

    def add(self, batch: DataFrame) -> DataFrame:
        """Write the batch's new hashes and their ``doc`` as a run, and return its rows.

        Hashes in ``batch`` must be distinct. The result remains readable until the next run is added.
        """
        with overridden(self._spark, SORTED_BUCKET_SCAN_CONF):
            self._compact()
            self.runs.append(
                self._write(self.unseen(batch), self.n_batches, self.n_batches + 1)
            )
        return self._read(self.runs[-1])

    def close(self) -> None:
        """Drop the run tables from the catalog without deleting their files."""
        for run in list(self._tables):
            self._forget(run)

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs[-self._runs_per_level :])
            == self._runs_per_level
        ):
            if len({run.stop - run.first for run in latest_runs}) > 1:
                return
            merged = self._files(latest_runs).repartition(
                self._n_buckets, *HASH_COLUMNS
            )
            self.runs[-len(latest_runs) :] = [
                self._write(merged, latest_runs[0].first, latest_runs[-1].stop)
            ]
            for run in latest_runs:
                self._forget(run)
                # Compacted runs from earlier sessions are no longer read; cleanup is left to the directory's owner.
                if run in self._written:
                    SharedPath(self._spark, f"{self._folder}/{run.name}").remove()

    def _write(self, df: DataFrame, first_batch: int, stop_batch: int) -> Run:
        run = Run(
            first_batch,
            stop_batch,
            f"run-{first_batch}-{stop_batch}-in-{self._n_buckets}-{uuid.uuid4().hex}",
        )
        df.select(*HASH_COLUMNS, "doc").write.insertInto(self._table(run))
        self._written.add(run)
        return run

    def _files(self, runs: list[Run]) -> DataFrame:
        """Read runs as plain Parquet files.

        Spark treats a union of bucketed tables as partitioned, but does not merge their buckets.
        """
        return self._spark.read.schema(RUN_SCHEMA).parquet(
            *[f"{self._folder}/{run.name}" for run in runs]
        )

    def _read(self, run: Run) -> DataFrame:
        return self._spark.table(self._table(run))

    def _table(self, run: Run) -> str:
        """Return the name of the run's external table, registering it if needed.

        Spark can only get bucketing and sort order metadata from the catalog.
        """
        if run not in self._tables:
            table_name = f"tabloom_run_{uuid.uuid4().hex}"
            location = f"{self._folder}/{run.name}".replace("\\", "\\\\").replace(
                "'", "\\'"
            )
            bucket_spec = f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._n_buckets} BUCKETS"
            self._spark.sql(
                f"CREATE TABLE {table_name} ({RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            self._tables[run] = table_name
        return self._tables[run]

    def _forget(self, run: Run) -> None:
        self._spark.sql(f"DROP TABLE {self._tables.pop(run)}")
