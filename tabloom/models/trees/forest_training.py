"""Spark jobs for training classification forests.

The top of each tree (the trunk, made up of its large nodes) is grown in passes over all partitions. These passes
are shared by all trees and shuffle no rows. The trunk leaves are then packed into tiles of at most half the table.
Rows are shuffled to the tiles they reach, and each tile's task grows the subtrees (branches) below its leaves.

A row is sent to a tile only once, however many of the tile's trees need it, and leaves are packed by row overlap.
The savings depend on the data and diminish on tables with very many tiles. Branches are therefore grown one group
at a time, so only one group's shuffle data exists at once. Groups get smaller as the row count increases, so the
trunks of many groups are grown in shared passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.models.examples import Examples
from tabloom.models.trees.binning import BinnedBlock, BinMapper
from tabloom.models.trees.forest_growth import (
    POISSON_CDF,
    BlockStatistics,
    Frontier,
    ForestBuilder,
    TreeParams,
    NodeRequest,
    batch_trees,
)
from tabloom.models.trees.forest_tiles import group_leaves_into_tiles
from tabloom.models.trees.forest_trunks import decide_on_cluster
from tabloom.models.trees.nodes import Trees
from tabloom.runtime.passes import run_in_shared_passes
from tabloom.runtime.session import (
    DEFAULT_BROADCAST_BYTES,
    get_target_task_count,
    get_core_count,
)
from tabloom.runtime.tasks import prepare_worker, to_vector, with_batch_columns
from tabloom.runtime.tiling import apply_to_tiles

# Histogram cells per batch within a task, sized to stay in the CPU cache.
CELLS_PER_BATCH = 1 << 19
CELLS_PER_TASK = 8_000_000
MIN_TASKS = 4
KEY_AND_LABEL_BYTES = 12
# Maximum number of (row, tree) pairs tracked by a tile's task.
MAX_TILE_ENTRIES = 1 << 21
# Sizing leaves at a quarter of a tile allows packing by row overlap, provided each gets enough sampled rows.
LEAVES_PER_TILE = 4
SAMPLED_ROWS = 2048
SAMPLED_ROWS_PER_LEAF = 8
# A group's shuffle holds this many copies of the table, or enough copies to fill this many tasks per core.
MIN_GROUP_TREES = 4
GROUP_TASKS_PER_CORE = 2
# Approximate number of trunk nodes per leaf-sized set of rows.
NODES_PER_LEAF = 4


def leaf_votes(
    params: TreeParams,
    trees: Trees,
    leaves: np.ndarray,
    tree_ids: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    """Return each row's summed class probabilities, the same sum over out-of-bag trees, and the out-of-bag count.

    ``leaves`` is indexed by (position in ``tree_ids``, row) and is negative where a row has no leaf.
    """
    n_classes = trees.value.shape[1]
    votes = np.zeros((len(keys), 2 * n_classes + 1))
    for leaf_ids, counts in zip(leaves, params.sample_counts(keys, tree_ids)):
        probabilities = trees.value.take(leaf_ids, axis=0) * (leaf_ids >= 0)[:, None]
        votes[:, :n_classes] += probabilities
        oob_rows = np.flatnonzero((counts == 0) & probabilities.any(axis=1))
        votes[oob_rows, n_classes:-1] += probabilities[oob_rows]
        votes[oob_rows, -1] += 1
    return votes


class Tile(NamedTuple):
    """Frontier leaves of one fit's trunk whose combined rows fit in a single task."""

    fit: int
    leaves: Frontier


@dataclass(frozen=True)
class Trunks:
    """The trunks of several fits on the same rows, and the tiles containing their frontier leaves.

    A frontier leaf has no class probabilities of its own; its votes come from the branch below it.
    """

    coding: BinMapper
    rules: Sequence[TreeParams]
    groves: Sequence[ForestBuilder]
    tiles: Sequence[Tile]

    def route(self, binned_df: DataFrame, to_train: bool = False) -> DataFrame:
        """Explode rows with ``codes`` into one row per ``tile`` they reach.

        With ``to_train``, a training row is routed only through the trees that sample it.
        """
        tile_lookups = [np.full(len(builder.trees), -1) for builder in self.groves]
        for tile_id, tile in enumerate(self.tiles):
            tile_lookups[tile.fit][tile.leaves.nodes] = tile_id

        def assign_tiles(batch: pa.RecordBatch) -> list[pa.Array]:
            codes = self.coding.read_codes(batch)
            pairs_by_fit = []
            for leaf_to_tile, builder, params in zip(
                tile_lookups, self.groves, self.rules
            ):
                tile_ids = leaf_to_tile[
                    builder.trees.leaves(codes, np.arange(params.n_trees))
                ]
                if to_train:
                    tile_ids[
                        _is_unused(
                            params, to_vector(batch["key"]), to_vector(batch["fold"])
                        )
                    ] = -1
                pairs_by_fit.append(_distinct_row_tile_pairs(tile_ids))
            pairs = np.sort(np.concatenate(pairs_by_fit))
            offsets = np.searchsorted(pairs >> 32, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            return [pa.ListArray.from_arrays(offsets, pairs.astype(np.int32))]

        return with_batch_columns(
            binned_df, assign_tiles, "tile array<int>"
        ).withColumn("tile", F.explode("tile"))

    def grow_branches(
        self,
        binned_df: DataFrame,
        emit: Callable[[int, ForestBuilder, BinnedBlock], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Grow each tile's branches and return the rows produced by ``emit(tile number, branches, block)``."""

        def grow_tile(number: int, table: pa.Table) -> pa.Table:
            prepare_worker()
            tile = self.tiles[number]
            block = self.coding.read_block(table)
            params = self.rules[tile.fit]
            stats = BlockStatistics(
                block, params, self._branch_roots(tile, block.codes)
            )
            frontier = tile.leaves._replace(nodes=np.arange(len(tile.leaves.nodes)))
            branches = ForestBuilder.of_roots(
                frontier, len(params.class_weights), block.codes.shape[1]
            )
            while len(frontier.nodes):
                level = branches.grow_level(params, frontier, CELLS_PER_BATCH)
                (frontier,) = run_in_shared_passes([level], partial(map, stats.answer))
                stats.follow(branches.trees, frontier.nodes)
            return emit(number, branches, block)

        return apply_to_tiles(
            self.route(binned_df, to_train=True), len(self.tiles), grow_tile, schema
        )

    def branch_votes(
        self, number: int, branches: Trees, keys: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Compute :func:`leaf_votes` over one tile's branches for the rows routed to that tile."""
        tile, votes = self.tiles[number], 0
        for tree_ids, leaves in self._branch_roots(tile, codes):
            in_tile = leaves >= 0
            leaves[in_tile] = branches.descend(
                codes, np.nonzero(in_tile)[1], leaves[in_tile]
            )
            votes += leaf_votes(self.rules[tile.fit], branches, leaves, tree_ids, keys)
        return votes

    def _branch_roots(
        self, tile: Tile, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the tile's tree IDs, with the tile-local leaf index for each (tree, row), or -1."""
        trunk = self.groves[tile.fit].trees
        leaf_index = np.full(len(trunk), -1)
        leaf_index[tile.leaves.nodes] = np.arange(len(tile.leaves.nodes))
        for tree_ids in batch_trees(np.unique(tile.leaves.trees), len(codes)):
            yield tree_ids, leaf_index[trunk.leaves(codes, tree_ids)]


def grow_trunk_groups(
    train: Examples,
    binned_df: DataFrame,
    bin_mapper: BinMapper,
    fit_params: Sequence[TreeParams],
) -> Iterator[tuple[list[int], Trunks]]:
    """Grow the trunks of all fits in groups, yielding each group's indices into ``fit_params`` and its trunks.

    Trunks are serialized with the tasks, so those grown together must stay within the broadcast size limit. This is
    done by growing fewer trees at once and, if even one tree would be too large, by using larger tiles.
    """
    spark = binned_df.sparkSession
    task_rows = train.rows_per_task(bin_mapper.dtype.itemsize)
    n_tasks = min(
        max(MIN_TASKS, train.partitions_for(CELLS_PER_TASK)),
        get_target_task_count(spark),
    )
    max_leaves = DEFAULT_BROADCAST_BYTES // (
        NODES_PER_LEAF * (32 + 12 * len(train.classes))
    )
    tile_rows = max(
        min(task_rows, MAX_TILE_ENTRIES, train.n_rows / 2), train.n_rows / max_leaves
    )
    # If a node's histograms from all tasks would be larger than its rows, it is cheaper to shuffle the rows.
    break_even_rows = (
        n_tasks
        * max(params.cells_per_node for params in fit_params)
        / (train.width + KEY_AND_LABEL_BYTES)
    )
    min_rows_for_sampling = train.n_rows * SAMPLED_ROWS_PER_LEAF / SAMPLED_ROWS
    leaf_rows = min(
        tile_rows,
        max(tile_rows / LEAVES_PER_TILE, break_even_rows, min_rows_for_sampling),
    )
    max_copies = max(
        MIN_GROUP_TREES,
        GROUP_TASKS_PER_CORE * get_core_count(spark) * task_rows // train.n_rows,
    )
    max_trunks = max(1, math.floor(max_leaves * leaf_rows / train.n_rows))
    group_size = min(max_copies, max_trunks)

    n_sampled = min(SAMPLED_ROWS, math.ceil(train.n_rows / 2))
    sample = bin_mapper.read_block(
        binned_df.orderBy(F.hash("key"), "key").limit(n_sampled).toArrow()
    )
    evaluate_requests = partial(
        decide_on_cluster, binned_df.coalesce(n_tasks), n_tasks, bin_mapper
    )

    groups = list(_group_trees(fit_params, group_size))
    groups_per_batch = max_trunks // group_size
    for start in range(0, len(groups), groups_per_batch):
        batch = groups[start : start + groups_per_batch]
        trunk_jobs = (
            _grow_trunk(train, params, leaf_rows, tile_rows)
            for group in batch
            for params in group.values()
        )
        results = iter(run_in_shared_passes(trunk_jobs, evaluate_requests))
        for group in batch:
            group_params, trunk_results = list(group.values()), list(
                islice(results, len(group))
            )
            tiles = _pack_tiles(train, group_params, trunk_results, sample, tile_rows)
            for trunk, leaves in trunk_results:
                trunk.trees.value[leaves.nodes] = 0
            yield list(group), Trunks(
                bin_mapper, group_params, [trunk for trunk, _ in trunk_results], tiles
            )


def _group_trees(
    fit_params: Sequence[TreeParams], size: int
) -> Iterator[dict[int, TreeParams]]:
    """Yield groups of up to ``size`` trees, each mapping a fit index to the parameters for its trees in the group."""
    trees = [
        (fit_id, tree_id)
        for fit_id, params in enumerate(fit_params)
        for tree_id in range(params.n_trees)
    ]
    for start in range(0, len(trees), size):
        by_fit = {
            fit_id: list(pairs)
            for fit_id, pairs in groupby(trees[start : start + size], itemgetter(0))
        }
        yield {
            i: replace(fit_params[i], n_trees=len(pairs), first_tree=pairs[0][1])
            for i, pairs in by_fit.items()
        }


def _training_fraction(train: Examples, params: TreeParams) -> float:
    """Return the fraction of a tree's shuffled rows used for training. Node sizes count only those rows."""
    n_train = train.class_sizes(params.held_out).sum()
    n_sampled = n_train * (1 - POISSON_CDF[0] if params.bootstrap else 1)
    return n_sampled / (n_sampled + train.n_rows - n_train)


def _is_unused(params: TreeParams, keys: np.ndarray, folds: np.ndarray) -> np.ndarray:
    """Return a (tree, row) mask of the rows that a tree needs for neither training nor held-out scoring."""
    return (params.sample_counts(keys, np.arange(params.n_trees)) == 0) & (
        folds != params.held_out
    )


def _grow_trunk(
    train: Examples, params: TreeParams, leaf_rows: float, tile_rows: float
) -> Generator[NodeRequest, Any, tuple[ForestBuilder, Frontier]]:
    """Split nodes with more than ``leaf_rows`` rows and return the trunk and its frontier leaves.

    Skewed splits leave a few large nodes deep in the tree. Once those fit in a tile, they are not worth extra passes.
    """
    frontier = Frontier.of_roots(params, train.n_rows)
    leaves = []
    train_fraction = _training_fraction(train, params)
    trunk = ForestBuilder.of_roots(frontier, len(train.classes), train.width)
    depth_threshold = 2 * math.log2(train.n_rows / leaf_rows)
    while len(frontier.nodes):
        children = yield from trunk.grow_level(params, frontier)
        is_small = children.sizes <= train_fraction * np.where(
            children.depths < depth_threshold, leaf_rows, tile_rows
        )
        leaves.append(children.subset(is_small))
        frontier = children.subset(~is_small)
    return trunk, Frontier.joined(leaves)


def _pack_tiles(
    train: Examples,
    fit_params: Sequence[TreeParams],
    trunk_results: Sequence[tuple[ForestBuilder, Frontier]],
    sample: BinnedBlock,
    tile_rows: float,
) -> list[Tile]:
    """Pack the frontier leaves of a group's trunks into enough tiles to keep all cores busy."""
    entries_per_core = sum(
        leaves.sizes.sum() for _, leaves in trunk_results
    ) / get_core_count(train.rows.sparkSession)
    max_entries = min(MAX_TILE_ENTRIES, entries_per_core / GROUP_TASKS_PER_CORE)
    tiles = []
    for fit_id, (params, (trunk, leaves)) in enumerate(zip(fit_params, trunk_results)):
        leaf_ids = trunk.trees.leaves(
            sample.codes, np.arange(params.n_trees, dtype=np.int32)
        )
        leaf_ids[_is_unused(params, sample.keys, sample.folds)] = -1
        classes, max_rows = trunk.counts[leaves.nodes].argmax(
            axis=1
        ), tile_rows * _training_fraction(train, params)
        tiles += [
            Tile(fit_id, group)
            for group in group_leaves_into_tiles(
                leaves, classes, leaf_ids, max_rows, max_entries
            )
        ]
    return tiles


def _distinct_row_tile_pairs(tile_ids: np.ndarray) -> np.ndarray:
    """Encode distinct (row, tile) pairs as ``row << 32 | tile``, given tile IDs by tree and row (-1 for none)."""
    by_row = np.sort(tile_ids.T, axis=1)
    rows, cols = np.nonzero(np.diff(by_row, axis=1, prepend=-1))
    return rows << 32 | by_row[rows, cols]
