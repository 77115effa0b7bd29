"""Vectorised lookups in a sorted array of hashes."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tabloom.llm.text.arrays import lengths_to_offsets


class HashIndex:
    """An index over a sorted array of distinct, uniformly distributed 64-bit hashes.

    Hashes are bucketed by their upper bits, so a lookup takes about one probe.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bits = max(len(keys).bit_length(), 12)

    def __reduce__(self) -> tuple:
        return HashIndex, (self.keys,)

    @cached_property
    def _directory(self) -> np.ndarray:
        """The start offset of each bucket in ``keys``."""
        return lengths_to_offsets(
            np.bincount(self._upper_bits(self.keys), minlength=1 << self._bits)
        ).astype(np.int32)

    def _upper_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in ``keys``, or -1 if it is not found."""
        indices = np.full(len(hashes), -1)
        buckets = self._upper_bits(hashes)
        probes = self._directory[buckets]
        bucket_ends = self._directory[buckets + 1]
        pending = np.flatnonzero(probes < bucket_ends)
        probes = probes[pending]
        while len(pending):
            is_match = self.keys[probes] == hashes[pending]
            indices[pending[is_match]] = probes[is_match]
            keep_probing = ~is_match & (probes + 1 < bucket_ends[pending])
            pending = pending[keep_probing]
            probes = probes[keep_probing] + 1
        return indices
