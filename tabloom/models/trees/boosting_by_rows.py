"""Row-partitioned (data-parallel) boosting for tables with any number of rows.

Each shard tracks the current node of every row in every tree and advances it by one level per pass. It builds a
histogram only for the smaller child of each split node and sends the non-empty cells to the reducer for that tree
and feature range. The reducers merge the partial histograms, subtract the result from the cached parent histogram
to get the larger child's, and report one best split per node.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tabloom.models.trees.binning import BinnedBlock
from tabloom.models.trees.boosting_growth import Level
from tabloom.models.trees.boosting_histograms import (
    CellLayout,
    Histogram,
    HistogramAccumulator,
    RowCells,
    build_histograms,
    batch_rows,
)
from tabloom.models.trees.boosting_splits import (
    SPLIT,
    find_best_split,
    best_split_indices,
)
from tabloom.models.trees.boosting_tiles import Gradients, Tiles, TileState, Workload
from tabloom.models.trees.nodes import splitmix64_hash
from tabloom.runtime.resident import dealt, derive_cached_rdd, kept, zip_partitions
from tabloom.runtime.session import get_core_count, task_bytes

# Number of values an extra shard needs to justify its histogram overhead.
VALUES_PER_SHARD = 4_000_000
# Three sums per histogram cell for a node, plus three for its parent.
CELL_BYTES = 48
# At or above this fraction of non-zero bin codes, a dense scan is faster than listing each row's cells.
MIN_DENSITY = 0.5


class SparseShard(NamedTuple):
    """A shard stored in two layouts: ``columns`` for routing rows and per-row cells for building histograms."""

    features: np.ndarray
    columns: np.ndarray
    by_row: RowCells

    @classmethod
    def of(cls, codes: np.ndarray, layout: CellLayout) -> SparseShard:
        codes = codes.reshape(len(codes), len(layout.features))
        batches = batch_rows(codes)
        by_row = RowCells.joined(
            [
                RowCells.of(len(batch), layout.size, *layout.occupied(batch))
                for batch in batches
            ]
        )
        return cls(layout.features, np.ascontiguousarray(codes.T), by_row)

    def sums(self, rows: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
        """Sum gradients, Hessians and row counts, indexed by (statistic, cell). The last cell holds the totals."""
        return self.by_row.sums(rows, derivatives, np.zeros_like(rows), 1)[:, 0]


class DenseShard(NamedTuple):
    """A shard with few zeros. Routing and histograms both use ``columns``, so a pass reads one byte per bin code."""

    features: np.ndarray
    columns: np.ndarray
    top_codes: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, layout: CellLayout) -> DenseShard:
        top_codes = np.diff(layout.starts).astype(np.uint8)
        codes = np.minimum(codes.reshape(len(codes), len(top_codes)), top_codes)
        return cls(layout.features, np.ascontiguousarray(codes.T), top_codes)

    def sums(self, rows: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
        """Compute the same result as :meth:`SparseShard.sums` from the dense columns."""
        by_code = build_histograms(
            self.columns, rows, derivatives, int(self.top_codes.max()) + 1
        )
        by_cell = [
            by_code[:, feature, top_code:0:-1]
            for feature, top_code in enumerate(self.top_codes.tolist())
        ]
        return np.hstack([*by_cell, by_code[:, 0].sum(axis=1, keepdims=True)])


class NodeFeatureRange(NamedTuple):
    """Histogram key identifying one feature range of a tree node."""

    tree: int
    node: int
    range_no: int


Shard = SparseShard | DenseShard
OpenNodes = dict[NodeFeatureRange, Histogram]


class RowShards(Tiles):
    """Runs one two-stage job per level. A task holds one shard, or the open nodes of a few (tree, range) pairs."""

    def __init__(self, workload: Workload):
        super().__init__(workload)
        train = workload.train
        features = workload.features
        cores = get_core_count(self._spark)
        task_budget = task_bytes(self._spark)
        min_shards = math.ceil(
            train.n_rows * workload.row_bytes(len(features)) / task_budget
        )
        n_shards = max(
            2, min_shards, min(cores, train.partitions_for(VALUES_PER_SHARD))
        )
        # Round up to full task waves: slightly more shards than cores would double the time of a pass.
        n_shards += -n_shards % min(cores, n_shards)
        layout = workload.layout(features)

        tasks_per_tree = workload.most_leaves * layout.size * CELL_BYTES / task_budget
        n_ranges = max(
            1,
            min(
                len(features), math.ceil(max(cores / workload.n_trees, tasks_per_tree))
            ),
        )
        self._n_reducers = min(
            workload.n_trees * n_ranges,
            max(cores, math.ceil(workload.n_trees * tasks_per_tree)),
        )
        range_bounds = layout.starts.searchsorted(
            np.linspace(0, layout.size, n_ranges + 1)[1:-1]
        )
        self._ranges = list(map(workload.layout, np.split(features, range_bounds)))
        self._reached: RDD | None = None
        self._open_nodes: RDD | None = None

        def hash_partition_block(
            block: BinnedBlock,
        ) -> Iterator[tuple[int, BinnedBlock]]:
            block = block._replace(codes=block.codes[:, features])
            for shard_id, rows in _group_indices(
                splitmix64_hash(block.keys, 0) % n_shards
            ):
                yield shard_id, BinnedBlock(*(values[rows] for values in block))

        build_shard = (
            DenseShard.of if workload.density >= MIN_DENSITY else SparseShard.of
        )
        self._load(
            n_shards,
            hash_partition_block,
            lambda _, codes: (build_shard(codes, layout), np.ones(len(codes), bool)),
        )

    def divide(self, level: Level) -> None:
        if len(level.parents):
            level_broadcast = self._send(level)
            self._stale.append(self._reached)
            self._reached = derive_cached_rdd(
                lambda *args: _route_to_children(*args, level_broadcast.value),
                self._codes,
                self._reached,
            )

    def close(self) -> None:
        self._stale += filter(None, [self._reached, self._open_nodes])
        super().close()

    def _search_roots(self) -> np.ndarray:
        n_trees = len(self._stages) * len(self._work.train.classes)
        roots = np.arange(n_trees, dtype=np.min_scalar_type(n_trees))
        self._reached = derive_cached_rdd(
            lambda codes: roots[:, None].repeat(codes.columns.shape[1], axis=1),
            self._codes,
        )
        return self._search(roots, roots, roots, {})

    def _search_children(self, level: Level) -> np.ndarray:
        needs_search = level.may_split.any(axis=1)
        smaller, larger = np.take_along_axis(
            level.children, level.sizes.argsort(axis=1), axis=1
        )[needs_search].T
        parent_and_sibling = dict(
            zip(
                smaller.tolist(),
                zip(level.parents[needs_search].tolist(), larger.tolist()),
            )
        )
        return self._search(
            level.trees[needs_search],
            smaller,
            level.children[level.may_split],
            parent_and_sibling,
        )

    def _search(
        self,
        trees: np.ndarray,
        scan_nodes: np.ndarray,
        target_nodes: np.ndarray,
        parent_and_sibling: dict[int, tuple[int, int]],
    ) -> np.ndarray:
        """Return the ``SPLIT`` rows of ``target_nodes``, given each scanned node's tree, parent and sibling."""
        ranges = self._ranges
        n_reducers = self._n_reducers
        stages = self._stages
        n_classes = len(self._work.train.classes)
        width = self._work.train.width
        cell_bounds = list(
            pairwise(np.cumsum([0, *(layout.size for layout in ranges)]).tolist())
        )
        max_cells, target_nodes = max(layout.size for layout in ranges), set(
            target_nodes.tolist()
        )

        def build_partial_histograms(
            codes: Shard, state: TileState, row_nodes: np.ndarray
        ) -> Iterator[tuple[int, tuple]]:
            for tree, node, sums in _build_node_histograms(
                codes, state.gradients, row_nodes, trees, scan_nodes
            ):
                for range_no, (start, stop) in enumerate(cell_bounds):
                    reducer = (tree * len(ranges) + range_no) % n_reducers
                    yield reducer, (
                        NodeFeatureRange(tree, node, range_no),
                        Histogram.of(sums[:, -1], sums[:, start:stop]),
                    )

        def merge_histograms(
            partition: Iterable[tuple[int, tuple]],
        ) -> Iterator[OpenNodes]:
            accumulators = defaultdict(lambda: HistogramAccumulator(max_cells))
            for _, (key, histogram) in partition:
                accumulators[key].add(histogram)
            yield {key: accumulators.pop(key).result() for key in list(accumulators)}

        def add_sibling_histograms(
            smaller_children: OpenNodes, parents: OpenNodes
        ) -> OpenNodes:
            children = dict(smaller_children)
            for key, histogram in smaller_children.items():
                parent, sibling = (
                    key._replace(node=node) for node in parent_and_sibling[key.node]
                )
                children[sibling] = (
                    HistogramAccumulator(max_cells)
                    .add(parents.pop(parent))
                    .add(histogram, -1)
                    .result()
                )
            return {
                key: histogram
                for key, histogram in children.items()
                if key.node in target_nodes
            }

        def find_splits(open_nodes: OpenNodes) -> Iterator[np.ndarray]:
            candidates = np.zeros(len(open_nodes), SPLIT)
            for i, ((tree, node, range_no), histogram) in enumerate(open_nodes.items()):
                stage = stages[tree // n_classes]
                layout = ranges[range_no]
                feature_mask = stage.drawn_features(n_classes, width)[
                    tree % n_classes, layout.features
                ]
                (candidates[i],) = find_best_split(
                    histogram, layout, feature_mask, stage.rule.limits
                )
                candidates["node"][i] = node
            yield candidates

        shuffled_rdd = dealt(
            zip_partitions(
                build_partial_histograms, self._codes, self._state, self._reached
            ),
            n_reducers,
        )
        merged_rdd = shuffled_rdd.mapPartitions(
            merge_histograms, preservesPartitioning=True
        )
        self._stale += filter(None, [self._open_nodes])
        self._open_nodes = (
            derive_cached_rdd(add_sibling_histograms, merged_rdd, self._open_nodes)
            if parent_and_sibling
            else kept(merged_rdd)
        )
        splits = np.concatenate(zip_partitions(find_splits, self._open_nodes).collect())
        # Otherwise Spark keeps every level's shuffle files on disk until the RDD is garbage-collected.
        shuffled_rdd.cleanShuffleDependencies()
        return splits[best_split_indices(splits)]

    def _steps(
        self, node_values: np.ndarray
    ) -> tuple[Callable[..., np.ndarray], list[RDD]]:
        values_broadcast = self._send(node_values)
        self._stale.append(self._reached)
        return lambda row_nodes: values_broadcast.value.take(row_nodes), [self._reached]


def _route_to_children(codes: Shard, row_nodes: np.ndarray, level: Level) -> np.ndarray:
    """Route rows from the level's parents to their children and return the node IDs, indexed by (tree, row)."""
    columns = codes.features.searchsorted(level.features)
    row_nodes = row_nodes.astype(_node_dtype(level))
    offsets = (level.children[:, 0] - level.parents).astype(row_nodes.dtype)
    for parent, tree, column, code, offset in zip(
        level.parents.tolist(), level.trees, columns, level.codes, offsets
    ):
        row_nodes[tree] += (row_nodes[tree] == parent) * (
            (codes.columns[column] > code) + offset
        )
    return row_nodes


def _node_dtype(level: Level) -> np.dtype:
    return np.min_scalar_type(level.children.max())


def _build_node_histograms(
    codes: Shard,
    gradients: Gradients,
    row_nodes: np.ndarray,
    trees: np.ndarray,
    nodes: np.ndarray,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (tree, node, sums by statistic and cell) for each of ``nodes`` that has sampled rows in this shard."""
    is_sampled = np.unpackbits(gradients.rows, axis=1, count=row_nodes.shape[1]).view(
        bool
    )
    for tree, node in zip(trees.tolist(), nodes.tolist()):
        rows = np.flatnonzero((row_nodes[tree] == node) & is_sampled[tree])
        if len(rows):
            yield tree, node, codes.sums(
                rows, gradients.derivatives[tree].take(rows, axis=0)
            )


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct key with the indices where it occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    distinct_keys, group_starts = np.unique(keys[order], return_index=True)
    return zip(distinct_keys.tolist(), np.split(order, group_starts[1:]))
