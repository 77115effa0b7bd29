"""A bytes-to-bytes cache backed by three flat, fixed-size arrays.

A dict uses over 100 bytes per short entry, and the process retains the memory of its small objects after it is
deleted. Here the overhead is about 20 bytes per entry, and all memory is freed at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabloom.llm.text.arrays import lengths_to_offsets
from tabloom.llm.text.chunks import MAX_CACHED_CHUNK_BYTES, MAX_CACHE_ENTRIES
from tabloom.runtime.tasks import to_vector

# Average number of bytes reserved per key-value pair.
ENTRY_BYTES = 32
SLOTS_PER_ENTRY = 4


class PackedCache:
    """A direct-mapped cache for at most ``max_entries`` short keys.

    Each key hashes to one slot. Occupied slots are not overwritten, and hits are verified by comparing the key
    bytes. When full, the cache evicts the newest half of its entries, since frequent keys tend to be seen first.
    """

    def __init__(self, max_entries: int = MAX_CACHE_ENTRIES):
        self._entry_in_slot = np.full(SLOTS_PER_ENTRY * max_entries, -1, np.int32)
        # Entry ``e`` stores its key as string ``2 * e`` and its value as string ``2 * e + 1``.
        self._bytes = np.empty(ENTRY_BYTES * max_entries, np.uint8)
        self._offsets = np.zeros(2 * max_entries + 1, np.int32)
        self._max_entries = max_entries
        self._n_entries = 0

    def values(
        self, keys: Sequence[bytes], compute: Callable[[list[bytes]], pa.Array]
    ) -> pa.Array:
        """Return the value for each key, calling ``compute`` on the cache misses."""
        slots = np.fromiter(map(hash, keys), np.int64, len(keys)) % len(
            self._entry_in_slot
        )
        key_array = pa.array(keys, pa.binary())
        strings = self._strings()
        entries = self._entry_in_slot[slots]
        is_hit = entries >= 0
        is_hit[is_hit] = to_vector(
            pc.equal(strings.take(2 * entries[is_hit]), key_array.filter(is_hit))
        )
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached = strings.take(2 * entries[hits] + 1)
        computed = compute([keys[i] for i in misses.tolist()])
        self._remember(slots[misses], key_array.take(misses), computed)
        return pa.concat_arrays([cached, computed]).take(
            np.argsort(np.append(hits, misses), kind="stable")
        )

    def _strings(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._bytes)]
        return pa.Array.from_buffers(pa.binary(), 2 * self._n_entries, buffers)

    def _remember(self, slots: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        """Insert the short keys whose slots are free, up to capacity, and evict the newest half on overflow."""
        lengths = np.column_stack(
            [to_vector(pc.binary_length(strings)) for strings in (keys, values)]
        )
        eligible = np.flatnonzero(
            (self._entry_in_slot[slots] < 0) & (lengths[:, 0] <= MAX_CACHED_CHUNK_BYTES)
        )
        first_entry = self._n_entries
        start = int(self._offsets[2 * self._n_entries])
        has_capacity = start + np.cumsum(lengths[eligible].sum(axis=1)) <= len(
            self._bytes
        )
        added = eligible[has_capacity][: self._max_entries - first_entry]
        if len(added):
            offsets = lengths_to_offsets(lengths[added].ravel())
            interleaved = pa.concat_arrays([keys, values]).take(
                np.column_stack([added, len(keys) + added]).ravel()
            )
            self._n_entries += len(added)
            self._bytes[start : start + offsets[-1]] = np.frombuffer(
                interleaved.buffers()[2], np.uint8, offsets[-1]
            )
            self._offsets[2 * first_entry : 2 * self._n_entries + 1] = start + offsets
            self._entry_in_slot[slots[added]] = np.arange(first_entry, self._n_entries)
        if len(added) < len(eligible):
            self._n_entries //= 2
            self._entry_in_slot[self._entry_in_slot >= self._n_entries] = -1
