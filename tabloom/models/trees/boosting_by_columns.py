"""Feature-parallel boosting on a vertically partitioned table (Abuzaid et al., 2016).

A tile holds all rows of its features, so its histograms are complete and stay local to the task, which reports one
best split per node. Only the tile that owns a feature knows which rows go to the right child, so the report includes
a bitmap of those rows for each tree, and active nodes are sent to the next pass as bitmaps. This suits tables with few
rows relative to their number of bins, whose histograms would be many times larger than the table itself.
:func:`column_grid` checks the size limits.

Tiles with many rows cache the histograms of large nodes for one pass to allow histogram subtraction: the larger
child's histogram is its parent's minus its sibling's.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast

from tabloom.models.flags import set_places
from tabloom.models.trees.binning import BinnedBlock
from tabloom.models.trees.boosting_bands import BandedColumns
from tabloom.models.trees.boosting_growth import Level
from tabloom.models.trees.boosting_splits import (
    SPLIT,
    SplitConstraints,
    best_split_indices,
)
from tabloom.models.trees.boosting_tiles import Gradients, Tiles, TileState, Workload
from tabloom.runtime.frames import MAX_CONCURRENT_JOBS
from tabloom.runtime.resident import derive_cached_rdd, zip_partitions
from tabloom.runtime.session import broadcast_bytes, get_cores_per_fit, task_bytes
from tabloom.runtime.tasks import PackedArray

# Number of values an extra tile must aggregate per stage to justify its task overhead.
VALUES_PER_TILE = 16_000_000
# Every tile stores all margins of its fits and reports on every node, so more tiles than this give no speedup.
MAX_TILES = 16
# Nodes are searched in batches of this many bands and rows, small enough to fit in the CPU cache.
BANDS_PER_BATCH = 1 << 15
ROWS_PER_BATCH = 1 << 16
# Spark implicitly broadcasts task closures over 1 MB, and the file stays until the broadcast is garbage-collected.
MAX_INLINE_BYTES = 1 << 19
# Below this row count, caching histograms between passes costs more than recomputing them.
MIN_LONG_ROWS = 1 << 14
# A tile caches histograms for nodes with at least this fraction of its rows, largest first, up to MAX_CACHED_BANDS.
LARGE_FRACTION = 1 / 64
MAX_CACHED_BANDS = 1 << 18


def column_grid(work: Workload) -> tuple[int, int] | None:
    """Choose the number of fit groups and the number of feature tiles per group (at least two tiles).

    Groups run concurrently so that cores do not idle between short passes. A tile must fit in a task's memory budget,
    and the bitmaps of one pass within the broadcast limit. Every tile repeats some per-node work, so this returns the
    feasible grid with the fewest total tiles, or None if there is none.
    """
    spark = work.train.rows.sparkSession
    n_rows = work.train.n_rows
    n_features = len(work.features)
    values_per_level = work.n_trees * sum(
        work.coding.rows_beyond[feature][0] for feature in work.features
    )
    n_tasks = min(
        get_cores_per_fit(spark),
        math.ceil(values_per_level * math.log2(work.most_leaves) / VALUES_PER_TILE),
    )
    n_fits = len(work.initial_margins)
    max_tiles = min(n_features, MAX_TILES)
    max_tile_bytes = task_bytes(spark)
    max_bitmap_bytes = broadcast_bytes(spark)
    grids = []
    for n_groups in range(
        min(n_fits, n_tasks // 2 + 1, MAX_CONCURRENT_JOBS), n_fits + 1
    ):
        group = work.group(0, n_groups)
        for n_tiles in range(
            max(2, min(n_tasks // n_groups, max_tiles)), max_tiles + 1
        ):
            tile_bytes = n_rows * group.row_bytes(n_features / n_tiles)
            bitmap_bytes = n_rows / 8 * group.n_trees * (work.most_leaves + n_tiles)
            if tile_bytes <= max_tile_bytes and bitmap_bytes <= max_bitmap_bytes:
                grids.append((n_groups, n_tiles))
                break
    return min(grids, key=math.prod, default=None)


class TileSplits(NamedTuple):
    """Each node's best ``SPLIT`` among a tile's features, with a per-tree bitmap of the rows that go right.

    Nodes in one level have disjoint rows, so they can share a bitmap. The histograms of large nodes are cached in
    ``sums`` and are not sent to the driver.
    """

    report: tuple[np.ndarray, np.ndarray]
    sums: dict[int, np.ndarray]


class NodeSearch(NamedTuple):
    """The nodes to search in one pass, with their trees and row bitmaps.

    ``families`` maps a larger child to its parent and sibling for histogram subtraction. ``floors`` holds the minimum
    gain a split needs to be useful at each node.
    """

    nodes: np.ndarray
    trees: np.ndarray
    members: PackedArray
    families: dict[int, tuple[int, int]]
    min_kept_rows: float
    floors: np.ndarray | float = 0.0

    def run(
        self,
        codes: BandedColumns,
        gradients: Gradients,
        previous: TileSplits | None = None,
    ) -> TileSplits:
        """Find the best splits in one tile, reusing its cached histograms from the ``previous`` level."""
        nodes = self.nodes
        trees = self.trees
        bitmaps = self.members.values()
        usable = (
            np.unpackbits(gradients.features, axis=1)
            .view(bool)
            .take(codes.layout.features, axis=1)[trees]
        )
        sampled = bitmaps & gradients.rows[trees]
        limits = [gradients.limits[tree] for tree in trees.tolist()]
        sizes = np.bitwise_count(sampled).sum(axis=1, dtype=np.int32)
        largest = np.argsort(-sizes, kind="stable")[
            : MAX_CACHED_BANDS // codes.by_row.size
        ]
        nodes_to_cache = nodes[largest[sizes[largest] >= self.min_kept_rows]].tolist()
        subtractions = {
            node: pair
            for node, pair in self.families.items()
            if pair[0] in previous.sums
        }
        retained = {*nodes_to_cache, *(sibling for _, sibling in subtractions.values())}
        sums = {}
        splits = np.zeros(len(nodes), SPLIT)
        right_bitmaps = np.zeros_like(gradients.rows)
        is_derived = np.array([node in subtractions for node in nodes.tolist()])
        floors = np.broadcast_to(self.floors, len(nodes))
        derivatives = gradients.derivatives
        for indices in np.flatnonzero(~is_derived), np.flatnonzero(is_derived):
            for batch in _batch_nodes(
                indices, limits, sizes, max(1, BANDS_PER_BATCH // codes.by_row.size)
            ):
                batch_nodes, derived = nodes[batch].tolist(), None
                if is_derived[batch[0]]:
                    diffs = [
                        previous.sums[parent] - sums[sibling]
                        for parent, sibling in map(subtractions.get, batch_nodes)
                    ]
                    derived = np.stack(diffs, axis=1)
                row_masks = np.unpackbits(sampled[batch], axis=1).view(bool)
                hists = np.empty((3, len(batch), codes.by_row.size + 1), np.int64)
                splits[batch] = codes.best_cuts(
                    row_masks,
                    trees[batch],
                    derivatives,
                    usable[batch],
                    limits[batch[0]],
                    derived,
                    hists,
                    floors[batch],
                )
                sums.update(
                    (node, hists[:, i].copy())
                    for i, node in enumerate(batch_nodes)
                    if node in retained
                )
        (valid_indices,) = ((splits["gain"] > 0) & (splits["gain"] >= floors)).nonzero()
        for idx, rows in zip(
            valid_indices.tolist(), codes.rows_beyond(splits[valid_indices])
        ):
            right_bitmaps[trees[idx]] |= (
                _indices_to_bitmap(rows, 8 * bitmaps.shape[1]) & bitmaps[idx]
            )
        splits["node"] = nodes
        return TileSplits(
            (splits, right_bitmaps), {node: sums[node] for node in nodes_to_cache}
        )

    def reports(
        self, codes: BandedColumns, state: TileState
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the splits and bitmaps for a tile that does not cache histograms."""
        yield self.run(codes, state.gradients).report


class ColumnTiles(Tiles):
    """Feature-partitioned tiles that run one single-stage Spark job per level, with no shuffle after the first.

    During a boosting stage, this tracks each node's tree, each leaf's row bitmap, and the right-child bitmaps of the
    latest splits.
    """

    _inputs: RDD
    _trees: np.ndarray
    _members: dict[int, np.ndarray]
    _searched: np.ndarray
    _beyond: np.ndarray

    def __init__(self, work: Workload, n_tiles: int):
        super().__init__(work)
        self._is_long = work.train.n_rows >= MIN_LONG_ROWS
        self._min_kept_rows = (
            LARGE_FRACTION * work.train.n_rows if self._is_long else math.inf
        )
        # RDDs cached during a stage for tiles with many rows, and the broadcasts needed to recompute them.
        self._findings: RDD | None = None
        self._gradients: RDD | None = None
        self._searches: list[Broadcast] = []
        # Assign features in snake order, densest first, to balance the load across tiles.
        densest_first = sorted(
            work.features, key=lambda feature: -work.coding.rows_beyond[feature][0]
        )
        cycle_positions = np.arange(len(densest_first)) % (2 * n_tiles)
        tile_ids = np.minimum(cycle_positions, 2 * n_tiles - 1 - cycle_positions)
        tile_features = [
            np.sort(np.compress(tile_ids == tile, densest_first))
            for tile in range(n_tiles)
        ]
        layouts = list(map(work.layout, tile_features))
        max_leaves = work.most_leaves

        def partition_block(block: BinnedBlock) -> list[tuple[int, BinnedBlock]]:
            return [
                (tile, block._replace(codes=block.codes[:, cols]))
                for tile, cols in enumerate(tile_features)
            ]

        def build_tile(
            tile: int, codes: np.ndarray
        ) -> tuple[BandedColumns, np.ndarray]:
            return (
                BandedColumns.of(codes, layouts[tile], max_leaves),
                np.arange(len(codes)) % n_tiles == tile,
            )

        self._load(n_tiles, partition_block, build_tile)

    def divide(self, level: Level) -> None:
        right_bitmaps = self._beyond[self._searched.searchsorted(level.parents)]
        for parent, (left, right), right_bitmap in zip(
            level.parents.tolist(), level.children.tolist(), right_bitmaps
        ):
            parent_bitmap = self._members.pop(parent)
            self._members[left], self._members[right] = (
                parent_bitmap & ~right_bitmap,
                parent_bitmap & right_bitmap,
            )
        self._trees = np.concatenate([self._trees, level.trees.repeat(2)])

    def close(self) -> None:
        self._forget_stage()
        super().close()

    def _search_roots(self) -> np.ndarray:
        train = self._work.train
        self._trees = np.arange(len(self._stages) * len(train.classes))
        self._members = dict.fromkeys(
            self._trees.tolist(), np.packbits(np.ones(train.n_rows, bool))
        )
        self._inputs = self._codes.union(self._state)
        return self._search(self._trees, {})

    def _search_children(self, level: Level) -> np.ndarray:
        splittable = level.children[level.may_split]
        smaller, larger = np.take_along_axis(
            level.children, level.sizes.argsort(axis=1), axis=1
        ).T
        is_derived = np.isin(larger, splittable) & (
            level.sizes.sum(axis=1) >= self._min_kept_rows
        )
        subtractions = dict(
            zip(
                larger[is_derived].tolist(),
                zip(level.parents[is_derived].tolist(), smaller[is_derived].tolist()),
            )
        )
        nodes = np.union1d(splittable, smaller[is_derived])
        return self._search(nodes, subtractions, level.floors[self._trees[nodes]])[
            nodes.searchsorted(splittable)
        ]

    def _search(
        self,
        nodes: np.ndarray,
        subtractions: dict[int, tuple[int, int]],
        floors: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        node_bitmaps = self._packed_members(nodes)
        search = NodeSearch(
            nodes,
            self._trees[nodes],
            node_bitmaps,
            subtractions,
            self._min_kept_rows,
            floors,
        )
        if self._is_long:
            reports = self._search_and_keep(search)
        elif len(search.members.content) <= MAX_INLINE_BYTES:
            reports = zip_partitions(search.reports, self._inputs).collect()
        else:
            search_bc = self._spark.sparkContext.broadcast(search)
            reports = zip_partitions(
                lambda *tile: search_bc.value.reports(*tile), self._inputs
            ).collect()
            search_bc.destroy()
        tile_splits, right_bitmaps = zip(*reports)
        splits = np.concatenate(tile_splits)
        best = best_split_indices(splits)
        self._searched, self._beyond = (
            nodes,
            np.stack(right_bitmaps)[best // len(nodes), search.trees],
        )
        return splits[best]

    def _search_and_keep(
        self, search: NodeSearch
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run the search, cache its results and collect the tile reports.

        Below the root level, tiles read only the gradients rather than their full state.
        """
        search_bc = self._spark.sparkContext.broadcast(search)
        self._searches.append(search_bc)
        if self._findings is None:
            self._findings = derive_cached_rdd(
                lambda codes, state: search_bc.value.run(codes, state.gradients),
                self._inputs,
            )
        else:
            if self._gradients is None:
                self._gradients = derive_cached_rdd(
                    attrgetter("gradients"), self._state
                )
                self._inputs = self._codes.union(self._gradients)
            self._stale.append(self._findings)
            self._findings = derive_cached_rdd(
                lambda *tile: search_bc.value.run(*tile), self._inputs, self._findings
            )
        return zip_partitions(lambda result: [result.report], self._findings).collect()

    def _steps(self, values: np.ndarray) -> tuple[Callable[..., np.ndarray], list[RDD]]:
        self._forget_stage()
        leaves = np.array(list(self._members))
        n_rows = self._work.train.n_rows
        leaves_bc = self._send(
            (self._trees[leaves], self._packed_members(leaves), values[leaves])
        )
        return lambda: _scatter_leaf_values(*leaves_bc.value, n_rows), []

    def _packed_members(self, nodes: np.ndarray) -> PackedArray:
        return PackedArray.of(
            np.array([self._members[node] for node in nodes.tolist()])
        )

    def _forget_stage(self) -> None:
        for rdd in filter(None, [self._findings, self._gradients]):
            rdd.unpersist()
        self._findings = self._gradients = None
        while self._searches:
            self._searches.pop().destroy()


def _batch_nodes(
    indices: np.ndarray,
    limits: Sequence[SplitConstraints],
    sizes: np.ndarray,
    max_nodes: int,
) -> Iterator[np.ndarray]:
    """Yield batches of node indices with the same constraints and up to ``ROWS_PER_BATCH`` rows.

    A node that exceeds the row limit gets its own batch.
    """
    for _, group in groupby(indices.tolist(), limits.__getitem__):
        pending = np.array(list(group))
        while len(pending):
            batch_size = max(
                1, sizes[pending[:max_nodes]].cumsum().searchsorted(ROWS_PER_BATCH)
            )
            yield pending[:batch_size]
            pending = pending[batch_size:]


def _scatter_leaf_values(
    trees: np.ndarray, bitmaps: PackedArray, values: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the value of the leaf that each row falls in, indexed by tree and row."""
    margin_updates = np.zeros((trees.max() + 1, n_rows))
    for tree, rows, value in zip(
        trees.tolist(), map(_bitmap_to_indices, bitmaps.values()), values.tolist()
    ):
        margin_updates[tree][rows] = value
    return margin_updates


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return set_places(np.unpackbits(bitmap).view(bool))


def _indices_to_bitmap(rows: np.ndarray, n_bits: int) -> np.ndarray:
    mask = np.zeros(n_bits, bool)
    mask[rows.astype(np.intp)] = True
    return np.packbits(mask)
