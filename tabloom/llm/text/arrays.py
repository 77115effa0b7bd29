"""Index arithmetic on flat NumPy arrays that store many short sequences contiguously."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and the odd integer nearest to 2^64 divided by the golden ratio.
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# The five primes of XXH64.
XXH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def xxhash64(values: np.ndarray, seeds: np.ndarray | int = 42) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of bigint values. For multiple columns, pass each hash as the next seed."""

    def rotate_left(x: np.ndarray, bits: int) -> np.ndarray:
        return x << np.uint64(bits) | x >> np.uint64(64 - bits)

    prime1, prime2, prime3, prime4, prime5 = XXH_PRIMES
    hashes = rotate_left(values.astype(np.uint64) * prime2, 31) * prime1 ^ (
        seeds + prime5 + np.uint64(8)
    )
    hashes = rotate_left(hashes, 27) * prime1 + prime4
    for shift, prime in ((33, prime2), (29, prime3)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= prime
    return hashes ^ hashes >> np.uint64(32)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of ``width`` consecutive hashes, indexed by window start."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[shift : shift + n_windows]
    return mix(window_hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer key with its indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order]).tolist()
    for start, stop in zip(offsets, offsets[1:]):
        yield int(keys[order[start]]), order[start:stop]


def is_duplicated(hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    ties = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    duplicate_mask = np.zeros(len(hashes), bool)
    duplicate_mask[order[ties]] = duplicate_mask[order[ties + 1]] = True
    return duplicate_mask


def span_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
