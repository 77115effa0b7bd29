"""Tests for packed shuffles, hot key detection and connected components."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tabloom.llm.shuffle import blocks
from tabloom.llm.shuffle.components import connected_components
from tabloom.llm.shuffle.heavy_keys import find_hot_keys
from tabloom.llm.text.words import Words
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.workspace import workspace


@pytest.mark.parametrize("n_buckets", [20, 2000], ids=["direct", "repacked"])
def test_exchange_delivers_records_exactly_once_despite_task_retries(spark, n_buckets):
    exchange = blocks.Exchange(n_buckets, 4)
    layout = blocks.RecordLayout("numbers", [("value", "<i8"), ("small", "u1")])

    def scatter_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            records = layout.records(value=values, small=values % 7)
            lines = [b"%d" % value for value in values]
            yield from exchange.scatter(
                [
                    blocks.BucketedRecords(
                        layout.name, values % n_buckets, records, lines
                    )
                ]
            )
        assert TaskContext.get().attemptNumber() > 0

    def reduce_buckets(buckets):
        for bucket in buckets:
            records, lines = bucket.records_and_lines(layout)
            assert list(map(int, lines)) == records["value"].tolist()
            assert (records["value"] % 7 == records["small"]).all()
            yield pa.record_batch(
                {"bucket": np.unique(records["value"] % n_buckets), "n": [len(records)]}
            )
        assert TaskContext.get().attemptNumber() > 0

    blocks_df = spark.range(0, 10 * n_buckets, 1, 3).mapInArrow(
        scatter_batches, blocks.BLOCK_SCHEMA
    )
    bucket_sizes = exchange.gather(
        blocks_df, reduce_buckets, "bucket bigint, n bigint"
    ).collect()
    assert sorted(bucket_sizes) == [(bucket, 10) for bucket in range(n_buckets)]


def test_detects_hot_keys_and_reports_exact_total(spark):
    texts_df = spark.range(5000).selectExpr("binary(concat('hot rare', id)) AS text")
    hot_keys = find_hot_keys(texts_df, lambda batch: Words(batch).hashes, 500)
    hot_count, rare_count = hot_keys.counts_of(Words([b"hot rare7"]).hashes)
    assert (hot_keys.total, len(hot_keys.counts), rare_count) == (10_000, 1, 0)
    assert 3000 < hot_count < 7000


def test_connected_components_of_long_permuted_path_and_star_graph(spark):
    path_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (7, 7),
    ]
    with workspace(spark, "test") as tables:
        roots = connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint"), tables
        ).collect()
    assert sorted(map(tuple, roots)) == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 400), 999)
    ]
