"""Level-wise training of classification trees from two statistics per node.

The statistics are the min/max of every feature and the class histograms of the candidate features. Both
merge exactly across partitions, so the resulting trees do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np

from tabloom.models.trees.binning import BinnedBlock
from tabloom.models.trees.nodes import LEAF, Trees, splitmix64_hash, uniform

POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
USUAL_SAMPLES = 4
VALUES_PER_STEP = 1 << 16
# Number of entries, i.e. (row, tree) pairs, routed through the trees per batch.
ENTRIES_PER_BATCH = 1 << 18
# With up to this many rows per bin, a node's histogram is mostly empty, so only non-empty cells are counted.
SPARSE_ROWS_PER_BIN = 1
FEATURE_MASK = (1 << 24) - 1
CACHE_LINE_BYTES = 64
# Packed counts hold the sample count in this many low bits and the row count above, so one addition updates both.
SAMPLE_BITS = 32
# Approximate batch size for moving entries down a level, chosen so that a batch's child indices fit in two bytes.
ENTRIES_PER_MOVE = 1 << 15


@dataclass(frozen=True)
class TreeParams:
    """Parameters that, with the data, fully determine ``n_trees`` trees of one fit, starting at ``first_tree``."""

    n_trees: int
    criterion: str
    max_depth: float
    min_leaf: int
    n_candidates: int
    n_bins: int
    random_cuts: bool
    bootstrap: bool
    class_weights: np.ndarray
    held_out: int
    seed: int
    first_tree: int = 0

    def sample_counts(self, keys: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Return how many times each tree samples each row, with shape (trees, rows)."""
        return self.times_sampled(keys, tree_ids[:, None])

    def times_sampled(self, keys: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Return the Poisson bootstrap count of each (row, tree) pair, or 1 if bootstrapping is disabled."""
        if not self.bootstrap:
            return np.ones(np.broadcast_shapes(keys.shape, tree_ids.shape), np.int64)
        draws = uniform(
            splitmix64_hash(
                splitmix64_hash(keys, self.seed), self.first_tree + tree_ids
            )
        )
        # A few comparisons resolve nearly all draws and are much faster than a binary search.
        counts = sum(
            (draws > cdf).view(np.uint8) for cdf in POISSON_CDF[:USUAL_SAMPLES]
        ).astype(np.int64)
        tail_idx = np.flatnonzero(counts == USUAL_SAMPLES)
        counts.put(tail_idx, POISSON_CDF.searchsorted(draws.take(tail_idx)))
        return counts

    @property
    def cells_per_node(self) -> int:
        """The number of values in one node's class histogram."""
        return self.n_candidates * self.n_bins * (len(self.class_weights) + 1)


class Frontier(NamedTuple):
    """Leaves that may still split, with their tree, depth, random seed and row count."""

    nodes: np.ndarray
    trees: np.ndarray
    depths: np.ndarray
    seeds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_roots(cls, params: TreeParams, n_rows: int) -> Frontier:
        """Create a frontier of all tree roots, with ``n_rows`` as an upper bound on each root's row count."""
        roots = np.arange(params.n_trees)
        seeds = splitmix64_hash(~(params.first_tree + roots), params.seed)
        return cls(
            roots, roots, np.zeros_like(roots), seeds, np.full(params.n_trees, n_rows)
        )

    @classmethod
    def joined(cls, frontiers: list[Frontier]) -> Frontier:
        return cls(*map(np.concatenate, zip(*frontiers)))

    def subset(self, selection: np.ndarray | slice) -> Frontier:
        return Frontier(*(values[selection] for values in self))


class OccupiedCells(NamedTuple):
    """A sparse histogram: sorted non-empty ``cells`` (node, candidate, bin), their class ``counts`` and node totals."""

    totals: np.ndarray
    cells: np.ndarray
    counts: np.ndarray


class NodeRequest(NamedTuple):
    """A request for the candidate features and thresholds of some leaves or, once sampled, for their best splits.

    Sampling candidates requires the leaves' feature min/max; finding splits requires their class counts.
    """

    rule: TreeParams
    routes: Trees
    leaves: Frontier
    cells_per_node: int
    features: np.ndarray | None = None
    cuts: np.ndarray | None = None

    @property
    def cells(self) -> int:
        """An upper bound on the number of values in the result."""
        return len(self.leaves.nodes) * (
            2 * self.rule.n_candidates + 3 * len(self.rule.class_weights)
        )

    def divided(self, max_cells: int) -> list[NodeRequest]:
        """Split into requests for consecutive leaves (at least one each) whose statistics fit in ``max_cells``."""
        step = max(1, max_cells // self.cells_per_node)
        return [
            self._subset(slice(start, start + step))
            for start in range(0, len(self.leaves.nodes), step)
        ]

    def merged(
        self, first: tuple[np.ndarray, ...], second: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, ...]:
        """Merge the partial statistics of two sets of rows."""
        if self.features is None:
            return np.minimum(first[0], second[0]), np.maximum(first[1], second[1])
        return (np.add(first[0], second[0], dtype=np.int64),)

    def decide(self, stats: tuple[np.ndarray, ...]) -> tuple:
        """Given fully merged statistics, return features and thresholds, or per-leaf counts and :class:`Splits`."""
        if self.features is None:
            return _sample_candidates(self.rule, self.leaves.seeds, *stats)
        by_class = np.moveaxis(stats[0], -1, 0).astype(np.int64, order="C")
        totals = by_class[:, :, 0].sum(axis=2).T.astype(np.float64, order="C")
        cells = np.flatnonzero(by_class[-1] > 0)
        return self.choose(
            OccupiedCells(
                totals, cells, by_class.reshape(len(by_class), -1).take(cells, axis=1).T
            )
        )

    def choose(self, histogram: OccupiedCells) -> tuple[np.ndarray, Splits]:
        """Return the per-leaf counts and the best :class:`Splits`."""
        return histogram.totals, _find_best_splits(
            self.rule, histogram, self.features, self.cuts
        )

    def assembled(self, results: Sequence[tuple]) -> tuple:
        """Combine the results of the sub-requests returned by :meth:`divided`."""
        first, second = zip(*results)
        if self.features is None:
            return _stack_candidates(first), (
                _stack_candidates(second) if self.rule.random_cuts else None
            )
        offsets = np.cumsum([0, *map(len, first)])
        reindexed = [
            splits._replace(lines=splits.lines + offset)
            for splits, offset in zip(second, offsets)
        ]
        return np.concatenate(first), Splits(*map(np.concatenate, zip(*reindexed)))

    def _subset(self, lines: slice) -> NodeRequest:
        features, cuts = (
            None if values is None else values[lines]
            for values in (self.features, self.cuts)
        )
        return self._replace(
            leaves=self.leaves.subset(lines), features=features, cuts=cuts
        )


def _stack_candidates(candidates: Sequence[np.ndarray]) -> np.ndarray:
    """Stack candidate matrices, padding narrower ones with their last candidate. Padding does not affect splits."""
    width = max(matrix.shape[1] for matrix in candidates)
    return np.concatenate(
        [matrix.take(np.arange(width), axis=1, mode="clip") for matrix in candidates]
    )


def batch_trees(tree_ids: np.ndarray, n_rows: int) -> list[np.ndarray]:
    """Split the trees into batches small enough to route ``n_rows`` rows through at once."""
    batch_size = max(1, ENTRIES_PER_BATCH // max(n_rows, 1))
    return np.split(tree_ids, range(batch_size, len(tree_ids), batch_size))


class NodeSamples(NamedTuple):
    """Sampled rows of a batch of nodes, with labels and sample counts, sorted by node index in the batch (``lines``)."""

    lines: np.ndarray
    rows: np.ndarray
    labels: np.ndarray
    samples: np.ndarray

    def subset(self, selection: np.ndarray | slice) -> NodeSamples:
        return NodeSamples(*(values[selection] for values in self))

    def steps(self, width: int) -> Iterator[slice]:
        """Yield slices of entries that fit in the CPU cache at ``width`` values per entry."""
        batch_size = max(1, VALUES_PER_STEP // width)
        return (
            slice(start, start + batch_size)
            for start in range(0, len(self.rows), batch_size)
        )

    def tally(self, counts: np.ndarray, cells: np.ndarray) -> None:
        """Add the entries to packed counts by class and cell. ``cells`` has one column per entry and is overwritten."""
        cells += np.multiply(self.labels, counts.shape[1], dtype=np.intp)
        packed = np.add(self.samples, 1 << SAMPLE_BITS, dtype=np.int64)
        np.add.at(counts.ravel(), cells.ravel(), np.tile(packed, len(cells)))


class BlockStatistics:
    """Node statistics over one block's training rows. Stores one entry per sampled (row, tree) pair, sorted by node.

    With random thresholds, each node's entries are also sorted by label.
    """

    def __init__(
        self,
        block: BinnedBlock,
        params: TreeParams,
        assignments: Iterable[tuple[np.ndarray, np.ndarray]],
    ):
        """``assignments`` yields batches of trees with the node of every row in each tree, or -1 if unassigned."""
        entries = []
        is_train = block.folds != params.held_out
        for tree_ids, nodes_by_tree in assignments:
            for tree_id, nodes in zip(tree_ids, nodes_by_tree):
                rows = np.flatnonzero((nodes >= 0) & is_train)
                samples = params.times_sampled(block.keys.take(rows), tree_id).astype(
                    np.uint8
                )
                rows, samples = rows.compress(samples > 0), samples.compress(
                    samples > 0
                )
                entries.append((rows, nodes.take(rows), samples))
        self._block, self._rule = block, params
        rows, nodes, samples = map(np.concatenate, zip(*entries))
        labels = block.labels.astype(
            np.min_scalar_type(len(params.class_weights))
        ).take(rows)
        # NumPy sorts integers of up to two bytes in linear time.
        shifted = nodes - nodes.min(initial=np.iinfo(nodes.dtype).max)
        shifted = shifted.astype(np.min_scalar_type(shifted.max(initial=0)))
        order = np.lexsort([labels, shifted] if params.random_cuts else [shifted])
        sizes = np.bincount(shifted)
        self._entry_columns = [values.take(order) for values in (rows, labels, samples)]
        # Track the non-empty nodes and the offsets of their entries.
        self._edges = np.append(0, sizes[sizes > 0].cumsum())
        self._nodes = nodes[order[self._edges[:-1]]]
        self._drawn: tuple[np.ndarray, np.ndarray] | None = None

    def follow(self, trees: Trees, frontier: np.ndarray) -> None:
        """Move the entries down one level and drop those that fall outside the frontier."""
        codes = self._block.codes
        offsets = self._edges
        n_kept = 0
        features = trees.feature[self._nodes]
        thresholds = trees.threshold[self._nodes]
        children = (trees.left[self._nodes, None] + np.arange(2)).ravel()
        is_active = np.isin(children, frontier) & (features != LEAF).repeat(2)
        sizes = np.zeros_like(children)
        for start, stop in pairwise(
            [*_run_starts(offsets[:-1] // ENTRIES_PER_MOVE), len(features)]
        ):
            columns = [
                values[offsets[start] : offsets[stop]] for values in self._entry_columns
            ]
            lengths = np.diff(offsets[start : stop + 1])
            child_slice = slice(2 * start, 2 * stop)
            split_codes = codes.ravel().take(
                columns[0] * codes.shape[1] + features[start:stop].repeat(lengths)
            )
            child_idx = np.arange(
                0, 2 * len(lengths), 2, np.min_scalar_type(2 * len(lengths) - 1)
            ).repeat(lengths)
            child_idx += split_codes > thresholds[start:stop].repeat(lengths)
            n_right = np.add.reduceat(
                child_idx & 1, offsets[start:stop] - offsets[start], dtype=np.intp
            )
            sizes[child_slice] = np.column_stack([lengths - n_right, n_right]).ravel()
            order = np.argsort(child_idx, kind="stable")[
                is_active[child_slice].repeat(sizes[child_slice])
            ]
            for target, values in zip(self._entry_columns, columns):
                target[n_kept : n_kept + len(order)] = values.take(order)
            n_kept += len(order)
        is_active &= sizes > 0
        self._nodes, self._edges, self._drawn = (
            children[is_active],
            np.append(0, sizes[is_active].cumsum()),
            None,
        )

    def answer(self, request: NodeRequest) -> tuple:
        """Evaluate a request locally. All rows of the requested leaves must be in this block."""
        nodes = request.leaves.nodes
        features = request.features
        if features is None and self._rule.n_candidates < self._block.codes.shape[1]:
            return self._candidates(request.leaves)
        if features is not None and request.cuts is None:
            return request.choose(self.occupied_cells(nodes, features))
        return request.decide(self.measure(request))

    def measure(self, request: NodeRequest) -> tuple[np.ndarray, ...]:
        """Compute this block's partial statistics: either feature min/max or class counts."""
        if request.features is None:
            return self.extremes(request.leaves.nodes)
        counts = self.class_counts(request.leaves.nodes, request.features, request.cuts)
        return (counts.astype(np.int32, copy=False),)

    def extremes(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum codes, each with shape (nodes, features). ``nodes`` must be sorted."""
        codes = self._block.codes
        limits = (
            np.iinfo(codes.dtype) if codes.dtype.kind in "iu" else np.finfo(codes.dtype)
        )
        low = np.full((len(nodes), codes.shape[1]), limits.max, codes.dtype)
        high = np.full_like(low, limits.min)
        for node_idx, (start, stop) in enumerate(zip(*self._ranges(nodes))):
            if start < stop:
                node_codes = codes.take(self._entry_columns[0][start:stop], axis=0)
                np.minimum.reduce(node_codes, out=low[node_idx])
                np.maximum.reduce(node_codes, out=high[node_idx])
        return low, high

    def class_counts(
        self, nodes: np.ndarray, features: np.ndarray, cuts: np.ndarray | None
    ) -> np.ndarray:
        """Count samples per class, then distinct rows, by node, candidate feature and bin (or threshold side)."""
        entries = self._entries(nodes)
        n_stats = len(self._rule.class_weights) + 1
        if cuts is None or self._rule.bootstrap:
            counts = _unpack_counts(self._packed_counts(entries, features, cuts))
            return counts.reshape(*features.shape, self._rule.n_bins, n_stats)
        counts = np.zeros((len(nodes), n_stats, 2, features.shape[1]), np.int32)
        for batch, goes_right in self._bins(entries, features, cuts):
            starts = _run_starts(batch.lines * n_stats + batch.labels)
            n_right = np.add.reduceat(goes_right, starts, axis=1, dtype=np.int32).T
            n_left = (
                np.diff(starts, append=len(batch.rows)).astype(np.int32)[:, None]
                - n_right
            )
            counts[batch.lines[starts], batch.labels[starts]] += np.stack(
                [n_left, n_right], axis=1
            )
        counts[:, -1] = counts.sum(axis=1, dtype=np.int32)
        return counts.transpose(0, 3, 2, 1)

    def occupied_cells(self, nodes: np.ndarray, features: np.ndarray) -> OccupiedCells:
        """Return the per-bin :meth:`class_counts` of non-empty nodes in sparse form. Cost scales with the row count."""
        entries = self._entries(nodes)
        n_bins = self._rule.n_bins
        if len(entries.rows) > SPARSE_ROWS_PER_BIN * n_bins * len(nodes):
            packed = self._packed_counts(entries, features, None)
            cells = np.flatnonzero(packed.sum(axis=0) > 0)
            packed = packed.take(cells, axis=1)
        else:
            entry_cells = self._cells(entries.lines, self._values(entries, features))
            is_occupied = np.zeros(features.size * n_bins, bool)
            positions = np.empty(features.size * n_bins, np.int32)
            is_occupied[entry_cells] = True
            cells = np.flatnonzero(is_occupied)
            positions[cells] = np.arange(len(cells), dtype=np.int32)
            packed = np.zeros((len(self._rule.class_weights), len(cells)), np.int64)
            entries.tally(packed, positions.take(entry_cells).astype(np.intp))
        # The cells of a node's first candidate cover all of its rows, so they sum to the node totals.
        node_offsets = np.arange(len(nodes)) * features.shape[1] * n_bins
        bounds = cells.searchsorted(
            np.column_stack([node_offsets, node_offsets + n_bins]).ravel()
        )
        totals = np.add.reduceat(packed, bounds[bounds < len(cells)], axis=1)[:, ::2]
        return OccupiedCells(
            _unpack_counts(totals).astype(np.float64, order="C"),
            cells,
            _unpack_counts(packed),
        )

    def _candidates(self, leaves: Frontier) -> tuple[np.ndarray, np.ndarray | None]:
        """Sample the same candidates as with :meth:`extremes`, while reading little more than the sampled features.

        A feature can vary in a leaf only if some row exceeds its minimum code in the block. A full scan is needed only
        for leaves where a sampled feature passes this check but turns out to be constant.
        """
        params = self._rule
        seeds = leaves.seeds
        entries = self._entries(leaves.nodes)
        node_idx = entries.lines
        bitmaps = np.zeros((len(seeds), self._raised.shape[1]), np.uint64)
        for batch in map(entries.subset, entries.steps(bitmaps.shape[1])):
            starts = _run_starts(batch.lines)
            bitmaps[batch.lines[starts]] |= np.bitwise_or.reduceat(
                self._raised.take(batch.rows, axis=0), starts
            )
        may_vary = np.unpackbits(
            bitmaps.view(np.uint8), axis=1, count=self._block.codes.shape[1]
        ).view(bool)
        features = _sample_features(params, seeds, may_vary)
        values = self._read(entries, features)
        low, high = _min_max_by_group(values, node_idx, len(seeds))
        is_invalid = (
            np.take_along_axis(may_vary, features, axis=1) & ~(low < high)
        ).any(axis=1)
        if is_invalid.any():
            bounds = self.extremes(leaves.nodes[is_invalid])
            reread_idx = np.flatnonzero(is_invalid[node_idx])
            features[is_invalid] = _sample_features(
                params, seeds[is_invalid], np.less(*bounds), features.shape[1]
            )
            low[is_invalid], high[is_invalid] = (
                np.take_along_axis(b, features[is_invalid], axis=1) for b in bounds
            )
            values[:, reread_idx] = self._read(entries.subset(reread_idx), features)
        self._drawn = features, values
        return features, _sample_thresholds(params, seeds, features, low, high)

    @cached_property
    def _raised(self) -> np.ndarray:
        """Per-row bitmaps, padded to 64-bit words, of the features whose code exceeds the block minimum."""
        codes = self._block.codes
        bitmaps = np.packbits(codes != codes.min(axis=0), axis=1)
        return np.ascontiguousarray(
            np.pad(bitmaps, [(0, 0), (0, -bitmaps.shape[1] % 8)])
        ).view(np.uint64)

    def _values(
        self, entries: NodeSamples, features: np.ndarray, part: slice = slice(None)
    ) -> np.ndarray:
        """Return the codes of a slice of entries by candidate, reusing any cached by :meth:`_candidates`."""
        if self._drawn and self._drawn[0] is features:
            return self._drawn[1][:, part]
        return self._read(entries.subset(part), features)

    def _read(self, entries: NodeSamples, features: np.ndarray) -> np.ndarray:
        """Read all entries' codes by candidate. Wide rows are read roughly in order, so each loads once for all trees."""
        codes, rows = self._block.codes, entries.rows
        values = np.empty((features.shape[1], len(rows)), codes.dtype)
        if codes[:1].nbytes <= CACHE_LINE_BYTES:
            for part in entries.steps(len(values)):
                node_idx = entries.lines[part]
                starts = _run_starts(node_idx)
                positions = features[node_idx[starts]].T.repeat(
                    np.diff(starts, append=len(node_idx)), axis=1
                )
                positions += rows[part] * codes.shape[1]
                values[:, part] = codes.ravel().take(positions)
            return values
        order = np.argsort(
            (rows >> max(len(codes).bit_length() - 16, 0)).astype(np.uint16),
            kind="stable",
        )
        positions = np.empty_like(order)
        by_row = _gather_codes(codes, rows[order], entries.lines[order], features)
        positions[order] = np.arange(len(order))
        for part in entries.steps(len(values)):
            values[:, part] = by_row.take(positions[part], axis=0).T
        return values

    def _bins(
        self, entries: NodeSamples, features: np.ndarray, cuts: np.ndarray | None
    ) -> Iterator[tuple[NodeSamples, np.ndarray]]:
        """Yield batches of entries with their bin, or threshold side, for each candidate."""
        if cuts is not None and self._block.codes.dtype == np.uint8:
            # Thresholds sampled across multiple blocks may fall outside the uint8 range.
            cuts = np.floor(cuts).clip(-1, 255).astype(np.int16)
        for part in entries.steps(features.shape[1]):
            batch = entries.subset(part)
            bins = self._values(entries, features, part)
            if cuts is not None:
                starts = _run_starts(batch.lines)
                bins = bins > cuts[batch.lines[starts]].T.repeat(
                    np.diff(starts, append=len(batch.rows)), axis=1
                )
            yield batch, bins

    def _cells(self, lines: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Convert node indices (``lines``) and bins to flat histogram cell indices for each candidate."""
        cells = bins.astype(np.intp)
        cells += lines * (len(bins) * self._rule.n_bins)
        cells += np.arange(len(bins))[:, None] * self._rule.n_bins
        return cells

    def _packed_counts(
        self, entries: NodeSamples, features: np.ndarray, cuts: np.ndarray | None
    ) -> np.ndarray:
        counts = np.zeros(
            (len(self._rule.class_weights), features.size * self._rule.n_bins), np.int64
        )
        for batch, bins in self._bins(entries, features, cuts):
            batch.tally(counts, self._cells(batch.lines, bins))
        return counts

    def _entries(self, nodes: np.ndarray) -> NodeSamples:
        """Return the entries of the sorted ``nodes``, without copying if they are contiguous."""
        starts, stops = self._ranges(nodes)
        node_idx, selection = np.repeat(np.arange(len(nodes)), stops - starts), slice(
            starts[0], stops[-1]
        )
        if len(node_idx) < selection.stop - selection.start:
            selection = (
                np.arange(len(node_idx)) + (stops - np.cumsum(stops - starts))[node_idx]
            )
        return NodeSamples(
            node_idx, *(values[selection] for values in self._entry_columns)
        )

    def _ranges(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of each node's entries."""
        return (
            self._edges[self._nodes.searchsorted(nodes)],
            self._edges[self._nodes.searchsorted(nodes, side="right")],
        )


def _unpack_counts(packed: np.ndarray) -> np.ndarray:
    """Unpack counts of shape (classes, cells) into one row per cell: samples per class, then distinct rows."""
    counts = np.empty((len(packed) + 1, packed.shape[1]), np.int64)
    np.bitwise_and(packed, (1 << SAMPLE_BITS) - 1, out=counts[:-1])
    np.right_shift(packed.sum(axis=0), SAMPLE_BITS, out=counts[-1])
    return counts.T


class Splits(NamedTuple):
    """The best split of each splittable node. ``lines`` holds its index and ``sides`` its two children's counts."""

    lines: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    sides: np.ndarray


@dataclass
class ForestBuilder:
    """Builder for trees whose nodes hold class probabilities.

    ``owners``, ``depths`` and ``counts`` give each node's tree, depth and samples per class. ``gains`` holds the
    total impurity decrease per feature.
    """

    trees: Trees
    owners: np.ndarray
    depths: np.ndarray
    counts: np.ndarray
    gains: np.ndarray

    @classmethod
    def of_roots(
        cls, roots: Frontier, n_classes: int, n_features: int
    ) -> ForestBuilder:
        """Create a single-leaf tree for each node of a frontier."""
        zeros = np.zeros((len(roots.nodes), n_classes), np.float32)
        return cls(
            Trees.of_leaves(zeros),
            roots.trees,
            roots.depths,
            zeros.astype(np.int64),
            np.zeros(n_features),
        )

    def cut_to(self, n_trees: int, max_depth: float) -> Trees:
        """Return the trees as if trained with a smaller ``n_trees`` and ``max_depth``. Pruned nodes do not vote."""
        is_pruned = (self.owners >= n_trees) | (self.depths > max_depth)
        feature = np.where(
            is_pruned | (self.depths == max_depth), LEAF, self.trees.feature
        )
        return Trees(
            feature,
            self.trees.threshold,
            self.trees.left,
            self.trees.value * ~is_pruned[:, None],
        )

    def grow_level(
        self, params: TreeParams, frontier: Frontier, max_cells: int | None = None
    ) -> Generator[NodeRequest, Any, Frontier]:
        """Split the frontier where possible, in batches of up to ``max_cells`` statistics, and return the next one."""
        batch_splits, n_features = [], len(self.gains)
        routes = Trees(
            self.trees.feature, self.trees.threshold, self.trees.left, value=np.zeros(0)
        )
        for node_slice in _batch_nodes(
            params, frontier.sizes, n_features, max_cells or math.inf
        ):
            batch = frontier.subset(node_slice)
            candidates = yield NodeRequest(params, routes, batch, 2 * n_features)
            totals, splits = yield NodeRequest(
                params, routes, batch, params.cells_per_node, *candidates
            )
            self.trees.value[batch.nodes], self.counts[batch.nodes] = (
                _class_probabilities(params, totals),
                totals[:, :-1],
            )
            batch_splits.append(splits._replace(lines=splits.lines + node_slice.start))
        splits = Splits(*map(np.concatenate, zip(*batch_splits)))
        np.add.at(self.gains, splits.features, splits.gains)

        parents = frontier.subset(splits.lines)
        counts = splits.sides.reshape(-1, splits.sides.shape[2])
        children = Frontier(
            self.trees.split(
                parents.nodes,
                splits.features,
                splits.thresholds,
                _class_probabilities(params, counts),
            ),
            np.repeat(parents.trees, 2),
            np.repeat(parents.depths + 1, 2),
            splitmix64_hash(parents.seeds[:, None], np.arange(2)).ravel(),
            counts[:, -1].astype(np.int64),
        )
        self.owners = np.concatenate([self.owners, children.trees])
        self.depths = np.concatenate([self.depths, children.depths])
        self.counts = np.concatenate([self.counts, counts[:, :-1].astype(np.int64)])
        is_impure = np.count_nonzero(counts[:, :-1], axis=1) > 1
        can_split = (children.depths < params.max_depth) & (
            children.sizes >= 2 * params.min_leaf
        )
        return children.subset(is_impure & can_split)


def _batch_nodes(
    params: TreeParams, sizes: np.ndarray, n_features: int, max_cells: float
) -> Iterator[slice]:
    """Yield slices of nodes (at least one each) whose statistics fit in ``max_cells``, given their row counts."""
    occupied = np.full(len(sizes), params.n_bins) if params.random_cuts else sizes
    min_cells = max(params.n_candidates * params.n_bins, 2 * n_features)
    offsets = np.append(
        0,
        np.maximum(
            occupied * (params.cells_per_node // params.n_bins), min_cells
        ).cumsum(),
    )
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_cells, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _class_probabilities(params: TreeParams, counts: np.ndarray) -> np.ndarray:
    weighted = counts[:, :-1] * params.class_weights
    return weighted / np.maximum(
        weighted.sum(axis=1, keepdims=True), np.finfo(float).tiny
    )


def _sample_candidates(
    params: TreeParams, seeds: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray | None]:
    """Sample non-constant features for each node, plus a uniform threshold for each if ``random_cuts`` is set."""
    features = _sample_features(params, seeds, low < high)
    bounds = (np.take_along_axis(bound, features, axis=1) for bound in (low, high))
    return features, _sample_thresholds(params, seeds, features, *bounds)


def _sample_features(
    params: TreeParams, seeds: np.ndarray, varies: np.ndarray, count: int | None = None
) -> np.ndarray:
    indices = np.arange(varies.shape[1], dtype=np.uint64)
    count = count or int(np.clip(varies.sum(axis=1).max(), 1, params.n_candidates))
    # Select the largest keys. The high bits are random (0 for a constant feature); the low bits are the feature index.
    keys = (
        (seeds[:, None] | 1) * splitmix64_hash(indices, params.seed)
        & ~np.uint64(FEATURE_MASK)
    ) * varies | indices
    top_keys = np.sort(np.partition(keys, -count, axis=1)[:, -count:], axis=1)
    return (top_keys & FEATURE_MASK).astype(np.intp)


def _sample_thresholds(
    params: TreeParams,
    seeds: np.ndarray,
    features: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray | None:
    if not params.random_cuts:
        return None
    fraction = uniform(splitmix64_hash(seeds[:, None], features + 2))
    return low * (1 - fraction) + high * fraction


def _gather_codes(
    codes: np.ndarray, rows: np.ndarray, lines: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Gather each row's codes for its node's candidate features. ``lines`` holds each row's node index."""
    values = np.empty((len(rows), features.shape[1]), codes.dtype)
    step = max(1, VALUES_PER_STEP // features.shape[1])
    for part in (slice(start, start + step) for start in range(0, len(rows), step)):
        if (lines[part] == lines[part.start]).all():
            values[part] = codes.take(rows[part], axis=0).take(
                features[lines[part.start]], axis=1
            )
        else:
            positions = features.take(lines[part], axis=0)
            positions += rows[part, None] * codes.shape[1]
            values[part] = codes.ravel().take(positions)
    return values


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first.nonzero()[0]


def _min_max_by_group(
    values: np.ndarray, lines: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the min and max by group and candidate, or 0 for empty groups. ``lines`` holds sorted group indices."""
    starts = _run_starts(lines)
    bounds = np.zeros((2, n_groups, len(values)), values.dtype)
    bounds[:, lines[starts]] = [
        ufunc.reduceat(values, starts, axis=1).T for ufunc in (np.minimum, np.maximum)
    ]
    return bounds


def _purity(params: TreeParams, counts: np.ndarray) -> np.ndarray:
    """Return each node's weight times its negated impurity, up to a term that splitting leaves unchanged."""
    weights = np.append(params.class_weights, 0.0)
    total = counts @ weights
    if params.criterion == "gini":
        return np.square(counts) @ np.square(weights) / total
    weighted = counts * weights
    logs = np.log(np.where(weighted > 0, weighted, 1))
    return np.einsum("nc,nc->n", weighted, logs) - total * np.log(total)


def _candidate_split_points(counts: np.ndarray, is_allowed: np.ndarray) -> np.ndarray:
    """Return the indices of the cells after which a split is allowed and may be optimal.

    Purity is convex along a run of single-class cells, so only the run's outermost allowed splits can be optimal
    (Fayyad and Irani, 1992). Two adjacent cells are in the same run if all their samples belong to one class.
    """
    samples = counts.T[:-1]
    is_pure = samples == samples.sum(axis=0)
    is_interior = np.zeros(len(counts), bool)
    is_interior[1:-1] = (
        (is_pure[:, 1:-1] & is_pure[:, 2:]).any(axis=0)
        & is_allowed[:-2]
        & is_allowed[2:]
    )
    return np.flatnonzero(is_allowed & ~is_interior)


def _find_best_splits(
    params: TreeParams,
    histogram: OccupiedCells,
    features: np.ndarray,
    cuts: np.ndarray | None,
) -> Splits:
    """Find each node's lowest-impurity split in the sparse histogram. Ties go to the first candidate."""
    (totals, cells, counts), (n_nodes, n_candidates), n_bins = (
        histogram,
        features.shape,
        params.n_bins,
    )
    slots = cells // n_bins
    cum_counts = np.zeros((counts.shape[1], len(cells) + 1), np.int64)
    np.cumsum(counts.T, axis=1, out=cum_counts[:, 1:])
    # Each (node, candidate) slot covers all of the node's rows.
    sizes = totals.T.astype(np.int64).repeat(n_candidates, axis=1)
    stops = sizes.cumsum(axis=1)
    starts = stops - sizes
    cum_rows = cum_counts[-1, 1:]

    points = _candidate_split_points(
        counts,
        np.minimum(cum_rows - starts[-1][slots], stops[-1][slots] - cum_rows)
        >= params.min_leaf,
    )
    node_idx = slots[points] // n_candidates
    left = (
        cum_counts.take(points + 1, axis=1) - starts.take(slots[points], axis=1)
    ).T.astype(np.float64, order="C")
    right = totals.take(node_idx, axis=0) - left
    purity = _purity(params, left) + _purity(params, right)
    max_purity = np.full(n_nodes, -np.inf)
    np.maximum.at(max_purity, node_idx, purity)
    ties = np.flatnonzero(purity >= (max_purity - 1e-12 * totals[:, -1])[node_idx])
    node_idx, first = np.unique(node_idx[ties], return_index=True)
    best = ties[first]

    best_points = points[best]
    midpoints = (cells[best_points] + cells[best_points + 1] - 1) // 2 % n_bins
    return Splits(
        node_idx,
        features.ravel()[slots[best_points]],
        midpoints if cuts is None else cuts.ravel()[slots[best_points]],
        np.maximum(purity[best] - _purity(params, totals[node_idx]), 0),
        np.stack([left[best], right[best]], axis=1),
    )
