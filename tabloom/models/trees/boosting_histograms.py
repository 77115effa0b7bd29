"""Gradient, Hessian and row-count histograms. Sparse rows skip zeros, and only non-empty cells are shuffled.

All sums are integers, so trees are deterministic regardless of row order or partitioning.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GRADIENT, HESSIAN, ROWS = range(3)
# Gradients and Hessians are quantized to integer multiples of this step.
GRADIENT_STEP = 2.0**-24
# One complex addition updates all three sums: the imaginary part packs the row count above this many Hessian bits.
HESSIAN_BITS = 38
MAX_PACKED_ROWS = (1 << (53 - HESSIAN_BITS)) - 1
CELLS_PER_STRIP = 8
# Strips are accumulated in batches that fit in the CPU cache.
STRIPS_PER_BATCH = 8192
# Mapping a bin code to its cell takes about 50 times the code's memory, so tiles are converted in batches.
VALUES_PER_STEP = 1 << 17


class CellLayout(NamedTuple):
    """One histogram cell per non-zero bin code of ``features``, in descending code order. ``ranks`` break ties."""

    features: np.ndarray
    ranks: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return int(self.starts[-1])

    def occupied(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and cell index of each non-zero bin code. Codes are clipped to their feature's highest bin."""
        rows, features = np.nonzero(codes)
        return rows, np.maximum(
            self.starts[features + 1] - codes[rows, features], self.starts[features]
        )


class RowCells(NamedTuple):
    """Each row's cell indices, out of ``size`` cells, stored in fixed-width ``strips`` for fast gathering.

    Strips are padded with dummy cell indices past the real ones.
    """

    size: int
    strips: np.ndarray
    first_strips: np.ndarray

    @classmethod
    def of(
        cls, n_rows: int, size: int, rows: np.ndarray, cells: np.ndarray
    ) -> RowCells:
        """Build from (row, cell) pairs, which must be sorted by row."""
        lengths = np.bincount(rows, minlength=n_rows)
        first_strips = np.append(0, np.cumsum(-(-lengths // CELLS_PER_STRIP)))
        padding = size + 1 + np.arange(CELLS_PER_STRIP)
        strips = np.tile(
            padding.astype(np.min_scalar_type(padding[-1])), (first_strips[-1], 1)
        )
        strips.ravel()[
            concat_ranges(first_strips[:-1] * CELLS_PER_STRIP, lengths)
        ] = cells
        return cls(size, strips, first_strips)

    @classmethod
    def joined(cls, parts: list[RowCells]) -> RowCells:
        """Concatenate the rows of ``parts`` in order."""
        lengths = np.concatenate([np.diff(part.first_strips) for part in parts])
        return cls(
            parts[0].size,
            np.concatenate([part.strips for part in parts]),
            prefix_sums(lengths),
        )

    def sums(
        self,
        rows: np.ndarray,
        derivatives: np.ndarray,
        groups: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Sum gradients, Hessians and row counts, indexed by (statistic, group, cell). The last cell holds totals."""
        stride = self.size + 1 + CELLS_PER_STRIP
        values = _pack_derivatives(derivatives)
        offsets = groups * stride
        total = None
        for start in range(0, max(len(rows), 1), MAX_PACKED_ROWS):
            batch = slice(start, start + MAX_PACKED_ROWS)
            packed = np.zeros((n_groups, stride), np.complex128)
            self._add(packed.ravel(), rows[batch], offsets[batch], values[batch])
            sums = _unpack_sums(packed)
            total = sums if total is None else total + sums
        return total[..., : self.size + 1]

    def _add(
        self,
        packed: np.ndarray,
        rows: np.ndarray,
        offsets: np.ndarray,
        values: np.ndarray,
    ) -> None:
        np.add.at(packed, offsets + self.size, values)
        first_strips = self.first_strips.take(rows)
        lengths = self.first_strips[1:].take(rows) - first_strips
        strips = concat_ranges(first_strips, lengths)
        offsets = offsets.repeat(lengths)
        values = values.repeat(lengths)
        for start in range(0, len(strips), STRIPS_PER_BATCH):
            batch = slice(start, start + STRIPS_PER_BATCH)
            for cells in self.strips.take(strips[batch], axis=0).T:
                np.add.at(packed, cells.astype(np.intp) + offsets[batch], values[batch])


class Histogram(NamedTuple):
    """A node's sparse histogram: three ``totals``, ascending non-empty ``cells``, and their (3, n_cells) ``sums``."""

    totals: np.ndarray
    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, totals: np.ndarray, dense: np.ndarray) -> Histogram:
        """Build from a dense (3, n_cells) array, dropping empty cells and downcasting where the values fit."""
        cells = np.flatnonzero(dense[ROWS] != 0)
        sums = dense.take(cells, axis=1)
        sums_dtype = np.int32 if np.abs(sums).max(initial=0) < 1 << 31 else np.int64
        return cls(
            totals.copy(),
            cells.astype(np.min_scalar_type(dense.shape[1])),
            sums.astype(sums_dtype),
        )


class HistogramAccumulator:
    """A running sum of histograms with ``size`` cells."""

    def __init__(self, size: int):
        self._totals = np.zeros(3, np.int64)
        self._sums = np.zeros((3, size), np.int64)

    def add(self, histogram: Histogram, sign: int = 1) -> HistogramAccumulator:
        self._totals += sign * histogram.totals
        cells = histogram.cells.astype(np.intp)
        for acc, sums in zip(self._sums, histogram.sums):
            np.add.at(acc, cells, np.multiply(sums, sign, dtype=np.int64))
        return self

    def result(self) -> Histogram:
        return Histogram.of(self._totals, self._sums)


def build_histograms(
    columns: np.ndarray, rows: np.ndarray, derivatives: np.ndarray, n_codes: int
) -> np.ndarray:
    """Sum gradients, Hessians and row counts over ``rows``, indexed by (statistic, column, bin code)."""
    total = np.zeros((3, len(columns), n_codes), np.int64)
    for batch in (
        slice(start, start + MAX_PACKED_ROWS)
        for start in range(0, len(rows), MAX_PACKED_ROWS)
    ):
        values = _pack_derivatives(derivatives[batch])
        packed = np.zeros(total.shape[1:], np.complex128)
        for column, sums in zip(columns, packed):
            np.add.at(sums, column.take(rows[batch]).astype(np.intp), values)
        total += _unpack_sums(packed)
    return total


def _pack_derivatives(derivatives: np.ndarray) -> np.ndarray:
    return derivatives.astype(np.float64).view(np.complex128).ravel() + 1j * (
        1 << HESSIAN_BITS
    )


def _unpack_sums(packed: np.ndarray) -> np.ndarray:
    sums = np.empty((3, *packed.shape), np.int64)
    sums[GRADIENT], sums[HESSIAN] = packed.real, packed.imag
    np.right_shift(sums[HESSIAN], HESSIAN_BITS, out=sums[ROWS])
    sums[HESSIAN] &= (1 << HESSIAN_BITS) - 1
    return sums


def batch_rows(codes: np.ndarray) -> list[np.ndarray]:
    """Split a matrix into row batches small enough to map to cells in one call."""
    return np.array_split(codes, 1 + codes.size // VALUES_PER_STEP)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all (start, length) pairs."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums along the last axis, with a leading zero."""
    cumulative = np.empty((*values.shape[:-1], values.shape[-1] + 1), np.int64)
    cumulative[..., 0] = 0
    values.cumsum(axis=-1, out=cumulative[..., 1:])
    return cumulative
