"""Binary trees stored as parallel arrays for vectorised traversal across many rows and trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

LEAF = -1
# With at least this many rows, partitioning a node's rows in bulk is faster than looking up its split for each row.
MIN_DIVIDED_ROWS = 1024


@dataclass
class Trees:
    """Nodes of several trees, stored with roots first and children after their parents.

    A row goes to node ``left`` if its ``feature`` is at most ``threshold``, and to node ``left + 1`` otherwise.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, value: np.ndarray) -> Trees:
        """Create one single-leaf tree for each value."""
        count = len(value)
        return cls(
            np.full(count, LEAF, np.int32),
            np.zeros(count),
            np.zeros(count, np.int32),
            value,
        )

    def __len__(self) -> int:
        return len(self.feature)

    @property
    def nbytes(self) -> int:
        """Total size of the node arrays in bytes."""
        return sum(column.nbytes for column in vars(self).values())

    def split(
        self,
        leaves: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """Split each leaf into two children, with ``values`` in left-right order, and return the child indices."""
        children = np.arange(len(self), len(self) + len(values))
        self.feature[leaves] = features
        self.threshold[leaves] = thresholds
        self.left[leaves] = children[::2]
        self._extend([Trees.of_leaves(values.astype(self.value.dtype))])
        return children

    def graft(self, branches: Sequence[tuple[np.ndarray, Trees]]) -> None:
        """For each (leaves, trees) pair, replace every leaf with the corresponding subtree."""
        offset, subtrees = len(self), []
        for leaves, trees in branches:
            reindexed = Trees(
                trees.feature, trees.threshold, trees.left + offset, trees.value
            )
            for name, values in vars(reindexed).items():
                getattr(self, name)[leaves] = values[: len(leaves)]
            subtrees.append(reindexed)
            offset += len(trees)
        self._extend(subtrees)

    def descend(
        self, features: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each of the ``rows`` of ``features`` reaches from its starting node."""
        nodes = nodes.copy()
        flat_features = features.ravel()
        active = np.flatnonzero(self.feature.take(nodes) != LEAF)
        current = nodes.take(active)
        row_starts = rows.take(active) * features.shape[1]
        while len(active):
            goes_right = flat_features.take(
                row_starts + self.feature.take(current)
            ) > self.threshold.take(current)
            current = np.add(self.left.take(current), goes_right, dtype=np.intp)
            (non_leaf,) = (self.feature.take(current) != LEAF).nonzero()
            if len(non_leaf) < len(current):
                nodes[active] = current
                active = active.take(non_leaf)
                current = current.take(non_leaf)
                row_starts = row_starts.take(non_leaf)
        return nodes

    def leaves(self, features: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return the leaf that each row reaches from each root, with shape (n_roots, n_rows)."""
        n_rows = len(features)
        nodes = np.repeat(roots, n_rows)
        if n_rows >= MIN_DIVIDED_ROWS:
            for tree_nodes in nodes.reshape(len(roots), n_rows):
                self._divide(features, tree_nodes)
        return self.descend(
            features, np.tile(np.arange(n_rows), len(roots)), nodes
        ).reshape(len(roots), n_rows)

    def _divide(self, features: np.ndarray, nodes: np.ndarray) -> None:
        """Partition rows from their common node until each group is small or at a leaf. Updates ``nodes`` in place."""
        stack = [(nodes[0], np.arange(len(nodes)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) < MIN_DIVIDED_ROWS or self.feature[node] == LEAF:
                nodes[rows] = node
            else:
                goes_right = (
                    features[:, self.feature[node]][rows] > self.threshold[node]
                )
                stack += [
                    (self.left[node], rows.compress(~goes_right)),
                    (self.left[node] + 1, rows.compress(goes_right)),
                ]

    def _extend(self, others: Sequence[Trees]) -> None:
        for name, values in list(vars(self).items()):
            setattr(
                self,
                name,
                np.concatenate([values, *(getattr(other, name) for other in others)]),
            )


def splitmix64_hash(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Return 64-bit hashes of ``values`` with ``salt``, using the SplitMix64 finaliser.

    Deriving randomness from hashes of keys and node paths makes trees independent of partitioning and task retries.
    """
    salt = np.atleast_1d(salt).astype(np.uint64)
    mixed = values.astype(np.uint64) + (salt + 1) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to floats in [0, 1)."""
    return (hashes >> 11) * 2.0**-53
