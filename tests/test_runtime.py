"""Tests for task size limits, fault tolerance and the command line."""

from __future__ import annotations

import socket
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import StorageLevel, TaskContext
from pyspark.sql import functions as F
from tabloom.operators.ordering import add_row_number
from tabloom.runtime import aggregation, tasks
from tabloom.runtime.frames import cached, collect_at_most
from tabloom.runtime.storage import (
    CHECKPOINT_SETTING,
    make_unique_path,
    get_shared_root,
)
from tabloom.runtime.tasks import to_vector
from tabloom.runtime.tiling import apply_to_pairings
from tests.support import data_dir, evict_cached_blocks, rows_of


def inject_first_attempt_failure(df):
    """Return the same rows from tasks that fail after one batch on their first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up loss of the executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize("max_tasks", [2, None])
def test_arrays_are_summed_exactly_once_despite_task_retries(spark, max_tasks):
    length = 2 * aggregation.CHUNK_LENGTH + 5

    def compute_partial_counts(batch, size):
        return [
            np.bincount(to_vector(batch["id"]) % size, minlength=size),
            np.zeros(0),
            [len(batch)],
        ]

    df = inject_first_attempt_failure(spark.range(3 * length, numPartitions=5))
    counts, empty, total = aggregation.aggregate_arrays(
        df, compute_partial_counts, length, max_tasks=max_tasks
    )
    assert (counts.tolist(), empty.tolist(), total.tolist()) == (
        [3] * length,
        [],
        [3 * length],
    )


@pytest.mark.skipif(
    not hasattr(socket, "TCP_QUICKACK"), reason="Only Linux has this option"
)
def test_prepare_worker_sets_tcp_quickack_on_every_call_and_ignores_closed_sockets(
    monkeypatch,
):
    with socket.socket() as closed_socket, socket.socket() as open_socket:
        closed_socket.close()
        monkeypatch.setattr(
            tasks, "_settled_connections", lambda: [closed_socket, open_socket]
        )
        for _ in range(2):
            open_socket.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, False)
            tasks.prepare_worker()
            assert open_socket.getsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK)


def test_row_numbers_are_stable_after_task_retries_and_cache_eviction(
    spark, many_partitions
):
    numbered_df = add_row_number(
        inject_first_attempt_failure(spark.range(500)), [F.desc("id")], "number"
    )
    evict_cached_blocks(spark)
    assert rows_of(numbered_df) == [(key, 500 - key) for key in range(500)]


def test_skewed_cell_is_processed_in_bounded_tiles(spark):
    def get_tile_sizes(queries, candidates):
        return pa.table(
            {
                "cell": queries["cell"][:1],
                "visitors": [len(queries)],
                "residents": [len(candidates)],
            }
        )

    df = spark.range(900).selectExpr("id AS key", "int(id % 3 = 0) AS cell")
    schema = "cell int, visitors bigint, residents bigint"
    tiles_pdf = apply_to_pairings(
        df, df, [600, 300, 0], 100, get_tile_sizes, schema
    ).toPandas()
    assert (tiles_pdf.visitors * tiles_pdf.residents).groupby(
        tiles_pdf.cell
    ).sum().tolist() == [600**2, 300**2]
    assert tiles_pdf[["visitors", "residents"]].max(axis=None) < 130


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="More than 2 numbers"):
        collect_at_most(spark.range(3), 2, "numbers")


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE


def test_temp_paths_use_configured_checkpoint_directory(spark):
    assert make_unique_path(spark, "work").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(sparkContext=cluster_context, conf={}))
