"""Exact split finding over full columns, using gain bounds to prune most histogram cells.

Adjacent codes of a feature are grouped into bands of roughly equal size. Each node is first aggregated by band. The
cumulative sums at a band's boundaries give an upper bound on the gain of any split inside it. Only the few bands whose
bound reaches the best gain at any band boundary are then scanned row by row.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tabloom.models.flags import set_places
from tabloom.models.trees.boosting_histograms import (
    GRADIENT,
    HESSIAN,
    ROWS,
    CellLayout,
    RowCells,
    concat_ranges,
    batch_rows,
    prefix_sums,
)
from tabloom.models.trees.boosting_splits import MIN_GAIN, SplitConstraints, best_cuts

# Target band size as a multiple of sqrt(n_rows), which balances the cost of band aggregation and row scanning.
BAND_FACTOR = 4
# Histograms with more cells than this exceed the CPU cache, so banding is faster regardless of cell occupancy.
MAX_UNBANDED_CELLS = 1 << 14
# Tolerance for rounding error when comparing bounds, relative to the scores.
ROUNDING_TOLERANCE = 1e-11
EPSILON = 1e-100


class BandedColumns(NamedTuple):
    """All rows of a feature subset, indexed two ways: rows sorted by cell, and the bands each row falls in.

    ``cell_starts`` and ``band_starts`` are offsets into the sorted ``rows``. ``first_bands`` holds the index of each
    feature's first band.
    """

    layout: CellLayout
    rows: np.ndarray
    cell_starts: np.ndarray
    band_starts: np.ndarray
    first_bands: np.ndarray
    by_row: RowCells

    @classmethod
    def of(
        cls, codes: np.ndarray, layout: CellLayout, most_leaves: float = math.inf
    ) -> BandedColumns:
        """Build the band index from a code matrix of the layout's features.

        Each cell gets its own band if there are few cells and they are expected to stay dense even in the leaves.
        """
        by_cell = [np.zeros(0, np.min_scalar_type(len(codes)))]
        counts = [np.zeros(0, np.intp)]
        for column, max_code in zip(
            map(np.ascontiguousarray, codes.T), np.diff(layout.starts).tolist()
        ):
            (rows,) = column.nonzero()
            cell_offsets = max_code - np.minimum(column[rows], max_code)
            by_cell.append(
                rows[np.argsort(cell_offsets, kind="stable")].astype(by_cell[0].dtype)
            )
            counts.append(np.bincount(cell_offsets, minlength=max_code))
        rows = np.concatenate(by_cell)
        cell_starts = prefix_sums(np.concatenate(counts))
        rows_above = cell_starts[:-1] - cell_starts[layout.starts[:-1]].repeat(
            np.diff(layout.starts)
        )
        is_boundary = (
            np.diff(
                rows_above // math.ceil(BAND_FACTOR * math.sqrt(len(codes))),
                prepend=0,
                append=0,
            )
            != 0
        )
        is_boundary[layout.starts] = True
        is_boundary |= (
            layout.size <= MAX_UNBANDED_CELLS
            and 2 * len(rows) >= most_leaves * layout.size
        )
        bands = is_boundary.cumsum() - 1
        occupied = (
            (len(batch), *layout.occupied(batch)) for batch in batch_rows(codes)
        )
        by_row = RowCells.joined(
            [
                RowCells.of(n, int(bands[-1]), idx, bands[cells])
                for n, idx, cells in occupied
            ]
        )
        return cls(
            layout,
            rows,
            cell_starts.astype(np.int32),
            cell_starts[is_boundary],
            bands[layout.starts],
            by_row,
        )

    def rows_beyond(self, splits: np.ndarray) -> list[np.ndarray]:
        """Return the indices of all rows above the threshold of each ``SPLIT`` record."""
        features = self.layout.features.searchsorted(splits["feature"])
        starts = self.cell_starts[self.layout.starts[features]]
        stops = self.cell_starts[self.layout.starts[features + 1] - splits["code"]]
        return [
            self.rows[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def best_cuts(
        self,
        row_masks: np.ndarray,
        trees: np.ndarray,
        derivatives: np.ndarray,
        usable: np.ndarray,
        limits: SplitConstraints,
        precomputed_sums: np.ndarray | None = None,
        out: np.ndarray | None = None,
        floors: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Return the best ``SPLIT`` record for each node, given its row mask, tree and mask of usable features.

        ``derivatives`` holds the gradient and Hessian by tree and row. Histograms are written to ``out``, indexed by
        statistic, node and band, with the totals last. Passing ``precomputed_sums`` skips aggregation for most rows.
        A node whose best gain is below its minimum in ``floors`` may get a suboptimal split, or none.
        """
        n_nodes = len(row_masks)
        by_node = [set_places(mask) for mask in row_masks]
        sizes = np.array([len(idx) for idx in by_node])
        rows = np.concatenate(by_node)
        values = np.concatenate(
            [
                derivatives[tree].take(idx, axis=0)
                for tree, idx in zip(trees.tolist(), by_node)
            ]
        )
        usable = usable.repeat(np.diff(self.first_bands), axis=1)
        if self.by_row.size == self.layout.size:
            sums = precomputed_sums
            if sums is None:
                sums = self.by_row.sums(
                    rows, values, np.arange(n_nodes).repeat(sizes), n_nodes
                )
            splits = self._best_cells(sums, usable, limits)
        else:
            sums, stats = self._measure(sizes, rows, values, limits, precomputed_sums)
            candidate_mask = stats.promising(usable, limits, floors)
            splits = self._best_in_bands(
                row_masks, trees, derivatives, stats, candidate_mask, limits
            )
        if out is not None:
            out[:] = sums
        return splits

    def _best_in_bands(
        self,
        row_masks: np.ndarray,
        trees: np.ndarray,
        derivatives: np.ndarray,
        stats: BandStatistics,
        candidate_mask: np.ndarray,
        limits: SplitConstraints,
    ) -> np.ndarray:
        """Scan the candidate bands row by row and return the best ``SPLIT`` record for each node."""
        nodes, bands = _nonzero_indices(candidate_mask)
        starts = self.band_starts[bands]
        stops = self.band_starts[bands + 1]
        rows = np.concatenate(
            [
                self.rows[:0],
                *(self.rows[a:b] for a, b in zip(starts.tolist(), stops.tolist())),
            ]
        )
        offsets = prefix_sums(stops - starts)
        in_node = np.empty(len(rows), bool)
        node_offsets = offsets[
            nodes.searchsorted(np.arange(len(row_masks) + 1))
        ].tolist()
        for mask, node_slice in zip(
            row_masks, map(slice, node_offsets, node_offsets[1:])
        ):
            mask.take(rows[node_slice], out=in_node[node_slice], mode="clip")
        selected = set_places(in_node)
        band_offsets = selected.searchsorted(offsets)
        flat_indices = (trees * derivatives.shape[1])[nodes].repeat(
            np.diff(band_offsets)
        ) + rows.take(selected)
        cumsums = prefix_sums(derivatives.reshape(-1, 2).take(flat_indices, axis=0).T)

        first_cells, stop_cells = self.cell_starts.searchsorted(
            np.array([starts, stops], np.int32)
        )
        n_cells = stop_cells - first_cells
        cells = concat_ranges(first_cells, n_cells)
        band_idx = np.arange(len(bands)).repeat(n_cells)
        ends = selected.searchsorted(
            self.cell_starts[1:].take(cells) + (offsets[:-1] - starts).take(band_idx)
        )
        (occupied,) = (np.diff(ends, prepend=0) > 0).nonzero()
        cells = cells[occupied]
        band_idx = band_idx[occupied]
        ends = ends[occupied]
        base = stats.starts[:, nodes, bands] - np.vstack(
            [cumsums.take(band_offsets[:-1], axis=1), band_offsets[:-1]]
        )
        right_sums = np.vstack([cumsums.take(ends, axis=1), ends]) + base.take(
            band_idx, axis=1
        )
        return best_cuts(
            stats.totals, nodes.take(band_idx), cells, right_sums, self.layout, limits
        )

    def _best_cells(
        self, sums: np.ndarray, usable: np.ndarray, limits: SplitConstraints
    ) -> np.ndarray:
        """Return the best ``SPLIT`` records from histograms indexed by statistic, node and cell.

        Ties are broken among the top-scoring features.
        """
        starts = self.layout.starts[:-1]
        widths = np.diff(self.layout.starts)
        totals = sums[..., -1:]
        cumsums = prefix_sums(sums[..., :-1])
        right = cumsums[..., 1:] - cumsums.take(starts, axis=2).repeat(widths, axis=2)
        occupied = usable & (sums[ROWS, :, :-1] > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = np.where(
                occupied & limits.allows(totals, right, right),
                limits.scores(totals, right),
                -1.0,
            )
        feature_scores = np.maximum.reduceat(scores, starts, axis=1)
        is_best = feature_scores == feature_scores.max(axis=1, keepdims=True, initial=0)
        nodes, cells = _nonzero_indices(occupied & is_best.repeat(widths, axis=1))
        return best_cuts(
            totals[..., 0], nodes, cells, right[:, nodes, cells], self.layout, limits
        )

    def _measure(
        self,
        sizes: np.ndarray,
        rows: np.ndarray,
        derivatives: np.ndarray,
        limits: SplitConstraints,
        sums: np.ndarray | None,
    ) -> tuple[np.ndarray, BandStatistics]:
        """Compute the band histograms and their statistics.

        If ``sums`` is given, only rows whose centered gradient has the minority sign in their node are aggregated.
        """
        n_nodes = len(sizes)
        gradients = derivatives[:, GRADIENT].astype(np.float64)
        weights = (
            derivatives[:, HESSIAN].astype(np.float64)
            if limits.curvature == HESSIAN
            else np.ones(len(rows))
        )
        # Clamp each node's weight to the minimum needed to split, to avoid division by zero in the bounds.
        min_weight = limits.least[limits.curvature]
        total_weights = (
            np.maximum(_reduce_by_node(np.add, weights, sizes), 2.0 * min_weight)
            + 2 * limits.penalty
        )
        slopes = _reduce_by_node(np.add, gradients, sizes) / total_weights
        centered = np.subtract(gradients, slopes.repeat(sizes) * weights, out=gradients)
        sign_mask = centered > 0
        ratios = np.divide(
            np.abs(centered, out=centered),
            np.add(weights, EPSILON, out=weights),
            out=weights,
        )
        max_ratios = np.maximum(
            _reduce_by_node(np.maximum, ratios, sizes),
            np.abs(slopes) * (limits.penalty > 0) + EPSILON,
        )

        if sums is None:
            by_sign = self.by_row.sums(
                rows,
                derivatives,
                2 * np.arange(n_nodes).repeat(sizes) + sign_mask,
                2 * n_nodes,
            )
            sums, sign_sums = by_sign[:, 0::2] + by_sign[:, 1::2], by_sign[:, 1::2]
        else:
            node_offsets = prefix_sums(sizes)
            for node_mask in np.split(sign_mask, node_offsets[1:-1]):
                if 2 * np.count_nonzero(node_mask) > len(node_mask):
                    np.logical_not(node_mask, out=node_mask)
            minority = set_places(sign_mask)
            nodes = np.arange(n_nodes).repeat(
                np.diff(minority.searchsorted(node_offsets))
            )
            sign_sums = self.by_row.sums(
                rows.take(minority), derivatives.take(minority, axis=0), nodes, n_nodes
            )
        gradient, weight = (
            2 * sign_sums[stat, :, :-1] - sums[stat, :, :-1]
            for stat in (GRADIENT, limits.curvature)
        )
        cumsums = prefix_sums(sums[..., :-1])
        base = cumsums.take(self.first_bands[:-1], axis=2).repeat(
            np.diff(self.first_bands), axis=2
        )
        return sums, BandStatistics(
            totals=sums[..., -1],
            both_sides=total_weights[:, None],
            slopes=slopes[:, None],
            steepest=max_ratios[:, None],
            starts=cumsums[..., :-1] - base,
            ends=cumsums[..., 1:] - base,
            swings=np.abs(gradient - slopes[:, None] * weight),
        )


class BandStatistics(NamedTuple):
    """Statistics from aggregating a batch of nodes by band, used to bound split gains.

    A row's centered gradient is ``gradient - weight * slope``, where the slope is the node's gradient sum divided by
    ``both_sides``, the regularized weight of both children. ``steepest`` is each node's maximum absolute centered
    gradient per unit weight. For each node and band, ``starts`` and ``ends`` hold the right-side sums excluding and
    including the band, and ``swings`` holds its total variation: the sum of its rows' absolute centered gradients.
    """

    totals: np.ndarray
    both_sides: np.ndarray
    slopes: np.ndarray
    steepest: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    swings: np.ndarray

    def promising(
        self, usable: np.ndarray, limits: SplitConstraints, floors: np.ndarray | float
    ) -> np.ndarray:
        """Return a mask of the usable bands that may contain, or directly follow, their node's best split.

        Bands that cannot reach the node's minimum gain in ``floors`` are pruned.

        A split's score increases with S^2 / AB, where S is the centered gradient sum above the threshold and A and B
        are the child weights. Within a band, S deviates from the mean of its boundary values by at most half the total
        variation, and its change per unit weight is bounded by ``steepest``.
        """
        totals = self.totals[..., None]
        min_weight = limits.least[limits.curvature] + limits.penalty

        def multiply_weights(weight: np.ndarray) -> np.ndarray:
            clipped = np.minimum(
                np.maximum(weight, min_weight), self.both_sides - min_weight
            )
            return clipped * (self.both_sides - clipped)

        start_weight = self.starts[limits.curvature] + float(limits.penalty)
        end_weight = self.ends[limits.curvature] + float(limits.penalty)
        start_sum = self.starts[GRADIENT] - self.slopes * start_weight
        end_sum = self.ends[GRADIENT] - self.slopes * end_weight
        end_scores = (
            end_sum**2
            / multiply_weights(end_weight)
            * (usable & limits.allows(totals, self.ends, self.ends))
        )
        min_gains = np.maximum(floors, MIN_GAIN).reshape(-1, 1)
        min_score = np.maximum(
            end_scores.max(axis=1, keepdims=True),
            min_gains / limits.score_unit / self.both_sides,
        )
        min_score -= ROUNDING_TOLERANCE * (min_score + self.slopes**2)

        peak = (np.abs(start_sum + end_sum) + self.swings) * 0.5
        weight_per_gradient = 1 / self.steepest
        lower_weight = start_weight + (peak - np.abs(start_sum)) * weight_per_gradient
        upper_weight = end_weight - (peak - np.abs(end_sum)) * weight_per_gradient
        is_candidate = peak**2 >= min_score * np.minimum(
            multiply_weights(lower_weight), multiply_weights(upper_weight)
        )
        has_rows = self.ends[ROWS] > self.starts[ROWS]
        return (
            is_candidate
            & usable
            & has_rows
            & limits.allows(totals, self.starts, self.ends)
        )


def _reduce_by_node(
    ufunc: np.ufunc, values: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Reduce consecutive segments of the given sizes with ``ufunc``, returning 0 for empty segments."""
    reduced = np.zeros(len(sizes))
    is_nonempty = sizes > 0
    reduced[is_nonempty] = ufunc.reduceat(values, (sizes.cumsum() - sizes)[is_nonempty])
    return reduced


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``nonzero`` for a 2-D mask, several times faster."""
    flat_indices = set_places(mask)
    row_indices = flat_indices // mask.shape[1]
    return row_indices, flat_indices - row_indices * mask.shape[1]
