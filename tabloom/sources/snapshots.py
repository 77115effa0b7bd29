"""Versioned snapshots that replace a directory's output without deleting anything.

Each write goes to the next numbered subdirectory and readers use the latest complete one, so a failed write
leaves the previous snapshot readable. Cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tabloom.runtime.frames import run_concurrently
from tabloom.runtime.storage import SharedPath

logger = logging.getLogger(__name__)

VERSION_NAME_PATTERN = re.compile(r"v[0-9]{6}")


def _list_versions(spark: SparkSession, base_dir: str) -> list[str]:
    return [
        name
        for name in SharedPath(spark, base_dir).child_names()
        if VERSION_NAME_PATTERN.fullmatch(name)
    ]


def get_next_snapshot_path(spark: SparkSession, base_dir: str) -> str:
    """Return the path for the next snapshot version."""
    latest_version = max(
        (int(name[1:]) for name in _list_versions(spark, base_dir)), default=0
    )
    return f"{base_dir}/v{latest_version + 1:06d}"


def iter_complete_snapshots(spark: SparkSession, base_dir: str) -> Iterator[str]:
    """Iterate over the paths of all complete snapshots, newest first."""
    paths = (f"{base_dir}/{name}" for name in reversed(_list_versions(spark, base_dir)))
    return (path for path in paths if SharedPath(spark, f"{path}/_SUCCESS").exists())


def find_latest_snapshot(spark: SparkSession, base_dir: str) -> str | None:
    """Return the path of the latest complete snapshot, or None if there is none."""
    return next(iter_complete_snapshots(spark, base_dir), None)


def get_latest_snapshot(spark: SparkSession, base_dir: str) -> str:
    """Return the path of the latest complete snapshot, or raise ``FileNotFoundError``."""
    path = find_latest_snapshot(spark, base_dir)
    if path is None:
        raise FileNotFoundError(f"Nothing complete has been written to {base_dir}")
    return path


def write_snapshot(df: DataFrame, base_dir: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot and return the written table."""
    spark = df.sparkSession
    path = get_next_snapshot_path(spark, base_dir)
    # Local relations are small summaries; write them to a single file to preserve row order.
    (df.coalesce(1) if df.isLocal() else df).write.parquet(path)
    logger.info("Wrote %s", path)
    return spark.read.schema(df.schema).parquet(path)


def read_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the latest complete snapshot."""
    return spark.read.parquet(get_latest_snapshot(spark, base_dir))


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], base_dir: str
) -> dict[str, DataFrame]:
    """Concurrently snapshot each table to ``<base_dir>/<name>`` and return the written tables."""
    written_dfs = run_concurrently(
        spark, lambda name: write_snapshot(tables[name], f"{base_dir}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))
