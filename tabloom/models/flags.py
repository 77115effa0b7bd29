"""Fast lookup of the nonzero indices in sparse boolean masks."""

from __future__ import annotations

import numpy as np

FLAGS_PER_WORD = 8
# Above this density, few 64-bit words are all zeros and can be skipped.
SPARSE_DENSITY_THRESHOLD = 1 / 24


def set_places(mask: np.ndarray) -> np.ndarray:
    """Return ``flatnonzero`` of a boolean mask, skipping zeros a word at a time where NumPy scans one by one."""
    flat = mask.ravel()
    if np.count_nonzero(flat) > SPARSE_DENSITY_THRESHOLD * len(flat):
        return flat.nonzero()[0]
    n_aligned = len(flat) - len(flat) % FLAGS_PER_WORD
    words = flat[:n_aligned].view(np.uint64)
    (word_indices,) = (words != 0).nonzero()
    (offsets,) = words.take(word_indices).view(bool).nonzero()
    indices = word_indices.take(offsets >> 3) << 3 | offsets & 7
    return (
        indices
        if n_aligned == len(flat)
        else np.concatenate([indices, n_aligned + flat[n_aligned:].nonzero()[0]])
    )
