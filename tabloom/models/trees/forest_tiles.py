"""Group overlapping leaves from different trees into one tile so that their shared rows are shuffled only once.

Trees that predict the same labels partition the feature space similarly. Leaf overlap is estimated from a bounded
row sample, which only affects where branches are grown and never changes the resulting trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tabloom.models.trees.forest_growth import Frontier

# Leaves are sorted by class and compared within windows of this size, keeping the cost linear in the leaf count.
LEAVES_PER_WINDOW = 2048
# Pseudocount added to each leaf's sampled rows outside the tile, so a few shared rows do not overstate the overlap.
DOUBT = 2
# Leave headroom in each tile: overlap is only estimated, and greedy selection favours optimistic estimates.
FILL_FACTOR = 0.9


def group_leaves_into_tiles(
    leaves: Frontier,
    classes: np.ndarray,
    sample_nodes: np.ndarray,
    max_rows: float,
    max_entries: float,
) -> Iterator[Frontier]:
    """Yield groups of leaves with about ``max_rows`` distinct rows and a total size of at most ``max_entries``.

    ``classes`` holds each leaf's majority class, and ``sample_nodes`` the node of each sampled row per tree, or -1.
    A leaf that exceeds either limit gets its own tile.
    """
    class_order = np.argsort(classes, kind="stable")
    for start in range(0, len(class_order), LEAVES_PER_WINDOW):
        window = leaves.subset(class_order[start : start + LEAVES_PER_WINDOW])
        membership = sample_nodes[window.trees] == window.nodes[:, None]
        yield from map(
            window.subset,
            _group_leaves_greedily(
                membership, window.sizes, FILL_FACTOR * max_rows, max_entries
            ),
        )


def _group_leaves_greedily(
    membership: np.ndarray, sizes: np.ndarray, max_rows: float, max_entries: float
) -> Iterator[np.ndarray]:
    """Seed each group with the largest unassigned leaf, then keep adding the one with the lowest new-row fraction."""
    leaves_by_row = np.ascontiguousarray(membership.T)
    n_sampled = membership.sum(axis=1) + DOUBT
    is_unassigned = np.ones(len(sizes), bool)
    while is_unassigned.any():
        is_uncovered = np.ones(membership.shape[1], bool)
        n_new = n_sampled.copy()
        group = []
        new_fraction = np.ones(len(sizes))
        n_rows = 0.0
        n_entries = 0
        fits = np.arange(len(sizes)) == np.argmax(sizes * is_unassigned)
        while fits.any():
            leaf = np.where(fits, new_fraction, np.inf).argmin()
            group.append(leaf)
            is_unassigned[leaf], n_rows, n_entries = (
                False,
                n_rows + new_fraction[leaf] * sizes[leaf],
                n_entries + sizes[leaf],
            )
            (new_rows,) = (membership[leaf] & is_uncovered).nonzero()
            is_uncovered[new_rows] = False
            n_new -= leaves_by_row[new_rows].sum(axis=0, dtype=np.int16)
            new_fraction = n_new / n_sampled
            fits = (
                is_unassigned
                & (new_fraction * sizes <= max_rows - n_rows)
                & (sizes <= max_entries - n_entries)
            )
        yield np.array(group)
