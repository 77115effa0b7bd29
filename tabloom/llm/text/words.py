"""Split batches of texts into words, represented as byte ranges in a shared buffer."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabloom.llm.text.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_offsets,
)

# Texts are processed in slices of about this many bytes to keep temporary arrays small.
SLICE_BYTES = 2 << 20
LIMB_BYTES = 8
LIMB_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(LIMB_BYTES + 1)], np.uint64
)


def byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_WHITESPACE = byte_class_table(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices with about ``target_bytes`` of ``text`` each. A text is never split."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        boundaries = run_offsets(starts // target_bytes).tolist()
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, stop - start)


class Words:
    """The words of a batch of UTF-8 texts, indexed consecutively across all texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``first[t]:first[t + 1]``.
    ``fold_case`` lower-cases A-Z.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        alphabet: bytes = NOT_WHITESPACE,
        fold_case: bool = False,
    ):
        # A newline before each text separates words; the padding keeps the last 8-byte read in bounds.
        data = b"\n".join([b"", *texts, b"\n" * LIMB_BYTES])
        self.data = data.lower() if fold_case else data
        self.text_starts = (
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
            + 1
        )
        in_word = np.frombuffer(self.data.translate(alphabet), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        limbs = np.ndarray(
            len(self.data) - LIMB_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix(limbs[self.starts] & LIMB_MASKS[np.minimum(lengths, LIMB_BYTES)])
        hashes += lengths.view(np.uint64)
        long_ids = np.flatnonzero(lengths > LIMB_BYTES)
        if len(long_ids):
            n_tail = (lengths[long_ids] - 1) // LIMB_BYTES
            ids = np.repeat(long_ids, n_tail)
            offset = concat_ranges(1, n_tail) * LIMB_BYTES
            tail = (
                limbs[self.starts[ids] + offset]
                & LIMB_MASKS[np.minimum(lengths[ids] - offset, LIMB_BYTES)]
            )
            hashes[long_ids] += np.add.reduceat(
                mix(mix(tail) + offset.view(np.uint64)), lengths_to_offsets(n_tail)[:-1]
            )
        return mix(hashes)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of ``width`` words within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of ``width`` words within a single text."""
        starts = self.window_starts(width)
        return starts, rolling_hashes(self.hashes, width)[starts]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each text's distinct shingles, ordered by text.

        A non-empty text with fewer than ``width`` words produces a single shingle.
        """
        starts, hashes = self.windows(width)
        text_ids = self.owners[starts]
        short_ids = np.flatnonzero((self.counts > 0) & (self.counts < width))
        short_hashes = np.zeros(len(short_ids), np.uint64)
        for i in range(width - 1):
            mask = self.counts[short_ids] > i
            short_hashes[mask] = (
                short_hashes[mask] * GOLDEN_RATIO_64
                + self.hashes[self.first[short_ids[mask]] + i]
            )
        insert_at = np.searchsorted(text_ids, short_ids)
        text_ids = np.insert(text_ids, insert_at, short_ids)
        hashes = np.insert(hashes, insert_at, mix(short_hashes))
        boundaries = run_offsets(text_ids).tolist()
        for start, stop in zip(boundaries, boundaries[1:]):
            hashes[start:stop].sort()
        distinct = run_offsets(text_ids, hashes)[:-1]
        return text_ids[distinct], hashes[distinct]

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the words of each non-empty half-open span, joined by single spaces."""
        normalized, offsets = self._single_spaced
        return [
            normalized[a:b]
            for a, b in zip(offsets[starts].tolist(), (offsets[stops] - 1).tolist())
        ]

    @cached_property
    def _single_spaced(self) -> tuple[bytes, np.ndarray]:
        """A buffer of all words, each followed by one space, and their start offsets."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        buffer[self.ends] = ord(" ")
        gap_starts = np.concatenate([[0], self.ends + 1])
        gap_lengths = np.append(self.starts, len(buffer)) - gap_starts
        has_gap = gap_lengths > 0
        gap_indices = concat_ranges(gap_starts[has_gap], gap_lengths[has_gap])
        return np.delete(buffer, gap_indices).tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )
