"""Per-tile Jaccard similarity join using a compressed trie of sorted sets, traversed by all probe sets at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from tabloom.llm.text.arrays import run_offsets


@dataclass(slots=True)
class _Node:
    """Trie node for the sets that share a prefix. ``edge`` holds the tokens between the parent and this node."""

    edge: np.ndarray
    children: dict[int, _Node] = field(default_factory=dict)
    # Indices of the sets that end at this node.
    members: list[int] = field(default_factory=list)
    # Pruning bounds for this subtree: maximum remaining suffix length and minimum total set size.
    longest_rest: int = 0
    smallest_size: int = sys.maxsize


class PrefixTree:
    """Compressed trie over sets represented as ascending arrays of small integers.

    A set's size may exceed its array length, because tokens unique to that set can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._root = _Node(np.empty(0, np.int64))
        self._sizes = sizes.tolist()
        for set_id, tokens in enumerate(sets):
            self._insert(set_id, tokens)

    def _insert(self, set_id: int, suffix: np.ndarray) -> None:
        node = self._root
        while len(suffix):
            first_token = int(suffix[0])
            child = node.children.setdefault(first_token, _Node(suffix))
            prefix_length = _common_prefix_length(child.edge, suffix)
            if prefix_length < len(child.edge):
                subtree, prefix, child.edge = (
                    child,
                    child.edge[:prefix_length],
                    child.edge[prefix_length:],
                )
                child = _Node(
                    prefix,
                    {int(subtree.edge[0]): subtree},
                    [],
                    len(subtree.edge) + subtree.longest_rest,
                )
                child.smallest_size, node.children[first_token] = (
                    subtree.smallest_size,
                    child,
                )
            node, suffix = child, suffix[prefix_length:]
            node.longest_rest = max(node.longest_rest, len(suffix))
            node.smallest_size = min(node.smallest_size, self._sizes[set_id])
        node.members.append(set_id)

    def search(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        n_tokens: int,
        threshold: Fraction,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, overlaps) for matches with Jaccard similarity of at least ``threshold``.

        A probe's overlap with a prefix is computed once for all sets that share it. The probe is pruned from a
        subtree when even a full match of the shorter remaining suffix would miss the threshold for its smallest set.
        """
        bitmaps = _Bitmaps(probes, n_tokens)
        # Jaccard(A, B) >= p / q is equivalent to overlap >= p / (p + q) * (|A| + |B|).
        numerator = threshold.numerator
        denominator = threshold.numerator + threshold.denominator
        probe_ids = np.arange(len(probes))
        stack = [
            (child, probe_ids, np.zeros(len(probes), np.int64))
            for child in self._root.children.values()
        ]
        while stack:
            node, active_ids, overlaps = stack.pop()
            overlaps = overlaps + bitmaps.overlaps(node.edge, active_ids)
            for set_id in node.members:
                is_match = denominator * overlaps >= numerator * (
                    sizes[active_ids] + self._sizes[set_id]
                )
                if is_match.any():
                    yield set_id, active_ids[is_match], overlaps[is_match]
            if node.children:
                max_overlaps = overlaps + np.minimum(
                    bitmaps.count_after(node.edge[-1], active_ids), node.longest_rest
                )
                is_candidate = denominator * max_overlaps >= numerator * (
                    sizes[active_ids] + node.smallest_size
                )
                if is_candidate.any():
                    active_ids, overlaps = (
                        active_ids[is_candidate],
                        overlaps[is_candidate],
                    )
                    stack.extend(
                        (child, active_ids, overlaps)
                        for child in node.children.values()
                    )


class _Bitmaps:
    """Bitmap encoding of the probe sets, for vectorised matching against a trie edge."""

    def __init__(self, sets: Sequence[np.ndarray], n_tokens: int):
        lengths = np.fromiter(map(len, sets), np.int64, len(sets))
        tokens = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), lengths)
        self._words = np.zeros((n_tokens // 64 + 1, len(sets)), np.uint64)
        np.add.at(
            self._words.reshape(-1), (tokens >> 6) * len(sets) + set_ids, _bits(tokens)
        )
        self._n_tokens = n_tokens
        self._ordered = set_ids * n_tokens + tokens
        self._ends = np.cumsum(lengths)

    def overlaps(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Return each selected set's intersection size with ``tokens``, which must be sorted ascending."""
        word_offsets = run_offsets(tokens >> 6)[:-1]
        masks = np.add.reduceat(_bits(tokens), word_offsets)
        words = self._words[(tokens[word_offsets] >> 6)[:, None], set_ids]
        return np.bitwise_count(words & masks[:, None]).sum(axis=0, dtype=np.int64)

    def count_after(self, token: int, set_ids: np.ndarray) -> np.ndarray:
        """Count the tokens greater than ``token`` in each selected set."""
        return self._ends[set_ids] - np.searchsorted(
            self._ordered, set_ids * self._n_tokens + token, side="right"
        )


def _bits(tokens: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (tokens & 63).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = left[:min_length] != right[:min_length]
    return int(mismatches.argmax()) if mismatches.any() else min_length
