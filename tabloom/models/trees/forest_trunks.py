"""Map-side aggregation of statistics for a forest's large nodes, with split selection in the reducers.

Each task routes its own rows through the trees and counts them by (tree, node). Only those counts are shuffled.
A reducer merges the counts of a few nodes and returns one small row per node: its candidate features or its split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.models.trees.binning import BinnedBlock, BinMapper
from tabloom.models.trees.forest_growth import BlockStatistics, NodeRequest, batch_trees
from tabloom.runtime.session import task_bytes
from tabloom.runtime.tasks import (
    PackedArray,
    pack,
    prepare_worker,
    ship_package,
    unpack,
)

# Node statistics are shuffled and evaluated in batches of about this many cells, keyed by the ``lot`` column.
CELLS_PER_BATCH = 1 << 18
# Every tree rescans the block, so cap the row count to keep blocks of narrow rows in the CPU cache.
MAX_BLOCK_ROWS = 1 << 16
# Sampling this many rows of a block is usually enough to show that dense features vary in all large nodes.
PREVIEW_ROWS = 4096
BATCH_SCHEMA = "lot int, content binary"


def decide_on_cluster(
    coded: DataFrame, n_tasks: int, coding: BinMapper, requests: Sequence[NodeRequest]
) -> list[tuple]:
    """Evaluate :meth:`NodeRequest.decide` for each request in a single pass over all rows."""
    spark = coded.sparkSession
    max_bytes = task_bytes(spark)
    node_batches = [
        (i, batch)
        for i, request in enumerate(requests)
        for batch in request.divided(CELLS_PER_BATCH)
    ]

    def compute_block_stats(
        block: BinnedBlock,
    ) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        for request_id, batch_ids in groupby(
            range(len(node_batches)), lambda batch_id: node_batches[batch_id][0]
        ):
            stats = _get_block_statistics(requests[request_id], block)
            yield from (
                (batch_id, stats.measure(node_batches[batch_id][1]))
                for batch_id in batch_ids
            )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prepare_worker()
        buffer: dict[int, bytes] = {}
        buffer_bytes = 0
        for table in _coalesce_batches(batches, max_bytes):
            for batch_id, stats in compute_block_stats(coding.read_block(table)):
                if previous := buffer.get(batch_id, b""):
                    stats = node_batches[batch_id][1].merged(
                        _unpack_arrays(previous), stats
                    )
                buffer[batch_id] = pack(list(map(PackedArray.of, stats)))
                buffer_bytes += len(buffer[batch_id]) - len(previous)
                if buffer_bytes > max_bytes:
                    yield _to_record_batch(buffer)
                    buffer, buffer_bytes = {}, 0
        yield _to_record_batch(buffer)

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = {}
        for batch_id, parts in groupby(rows, itemgetter(0)):
            _, request = node_batches[batch_id]
            results[batch_id] = pack(
                request.decide(
                    reduce(request.merged, (_unpack_arrays(part) for _, part in parts))
                )
            )
        yield _to_record_batch(results)

    ship_package(spark)
    stats_df = coded.mapInArrow(aggregate_partition, BATCH_SCHEMA).repartitionById(
        min(n_tasks, len(node_batches)), "lot"
    )
    decisions_rdd = (
        stats_df.sortWithinPartitions("lot")
        .mapInArrow(reduce_partition, BATCH_SCHEMA)
        .rdd
    )
    decisions = sorted(decisions_rdd.collect())
    # Otherwise Spark keeps the shuffle files of every pass on disk until they are garbage-collected.
    decisions_rdd.cleanShuffleDependencies()
    by_request = groupby(decisions, lambda row: node_batches[row.lot][0])
    return [
        requests[request_id].assembled([unpack(row.content) for row in rows])
        for request_id, rows in by_request
    ]


def _get_block_statistics(request: NodeRequest, block: BinnedBlock) -> BlockStatistics:
    """Build statistics for the request, using a sample of the block when that is sufficient.

    Unless split thresholds are random, min/max values are only needed to identify non-constant features.
    """
    if (
        request.features is None
        and not request.rule.random_cuts
        and len(block.keys) > 2 * PREVIEW_ROWS
    ):
        sample = _route_block(
            request,
            BinnedBlock(
                *(values[:: len(values) // PREVIEW_ROWS].copy() for values in block)
            ),
        )
        if np.less(*sample.extremes(request.leaves.nodes)).all():
            return sample
    return _route_block(request, block)


def _route_block(request: NodeRequest, block: BinnedBlock) -> BlockStatistics:
    tree_batches = batch_trees(np.unique(request.leaves.trees), len(block.keys))
    requested_nodes = np.full(len(request.routes), -1)
    requested_nodes[request.leaves.nodes] = request.leaves.nodes
    assignments = (
        (trees, requested_nodes.take(request.routes.leaves(block.codes, trees)))
        for trees in tree_batches
    )
    return BlockStatistics(block, request.rule, assignments)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of about ``max_bytes`` or ``MAX_BLOCK_ROWS``, whichever comes first."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            sum(buffered.nbytes for buffered in buffer) >= max_bytes
            or sum(map(len, buffer)) >= MAX_BLOCK_ROWS
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _unpack_arrays(content: bytes) -> tuple[np.ndarray, ...]:
    return tuple(packed.values() for packed in unpack(content))


def _to_record_batch(contents: dict[int, bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lot": pa.array(contents, pa.int32()),
            "content": pa.array(contents.values(), pa.binary()),
        }
    )
