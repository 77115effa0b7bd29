"""Nearest-neighbour joins using Voronoi partitioning (based on Lu et al., 2012).

Reference rows are partitioned by nearest centroid. Queries are shuffled to their candidate cells, each tile returns
its local top ``k`` rows per query, and a top-k window merges the results. Exact search probes a query's own cell,
then every cell that the triangle inequality cannot prune. In high dimensions few cells are pruned, so this second
phase compares query blocks with reference blocks without a shuffle, and returns only rows that are no further away
than the neighbours already found. Approximate search probes the nearest few cells of a two-level index, which has
no cap on its cell count. Within a tile, lower bounds prune most pairs before full distances are computed.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.models.examples import NO_FOLD, Examples
from tabloom.models.neighbours.distances import Points, distance_matrix, nearest
from tabloom.operators.splits import deterministic_uniform
from tabloom.runtime.aggregation import aggregate_arrays
from tabloom.runtime.frames import cached
from tabloom.runtime.storage import checkpoint
from tabloom.runtime.tasks import to_matrix, to_vector, with_batch_columns
from tabloom.runtime.tiling import (
    apply_to_block_pairs,
    apply_to_pairings,
    build_compressed_blocks,
)

MAX_CENTRES = 2048
LLOYD_PASSES = 2
# Probability that an approximate search misses the requested recall.
RECALL_RISK = 1e-3
# Number of query-cell distances to compute per chunk.
PAIRS_PER_BATCH = 1 << 22
COORDINATE_BYTES = 8
# Without this cap, narrow rows would produce too few blocks to parallelise.
MAX_BLOCK_ROWS = 1 << 15
# Relative tolerance that keeps pruning conservative despite rounding errors in centroid distances.
PRUNING_TOLERANCE = 1e-6
MATCH_SCHEMA = "key bigint, distance double, neighbour bigint, label int, cell int"

Rows = pa.RecordBatch | pa.Table


@dataclass(frozen=True)
class MetricSpace:
    """A distance metric over features that are first divided by ``scale``."""

    metric: str = "euclidean"
    scale: np.ndarray | float = 1.0

    def coordinates(self, rows: Rows) -> np.ndarray:
        return np.divide(to_matrix(rows["features"]), self.scale, dtype=np.float64)

    def matches(
        self, k: int, queries: Rows, reference: Rows, radius: np.ndarray | None = None
    ) -> pa.Table:
        """Return each query's ``k`` nearest reference rows, within ``radius`` if given, in ``MATCH_SCHEMA``."""
        query_idx, row_idx, distances = nearest(
            self._points(queries), self._points(reference), k, self.metric, radius
        )
        neighbour_columns = [
            reference[name].take(row_idx) for name in ("key", "label", "cell")
        ]
        names = ["key", "distance", "neighbour", "label", "cell"]
        return pa.table(
            [queries["key"].take(query_idx), distances, *neighbour_columns], names
        )

    def _points(self, rows: Rows) -> Points:
        return Points(
            to_vector(rows["key"]), to_vector(rows["fold"]), self.coordinates(rows)
        )


@dataclass(frozen=True)
class VoronoiCells:
    """A Voronoi partition of the feature space, defined by at most ``MAX_CENTRES`` centroids."""

    space: MetricSpace
    centres: np.ndarray

    @classmethod
    def fit(cls, reference: Examples, space: MetricSpace, count: int) -> VoronoiCells:
        """Sample centroids by hash and refine them with a few k-means passes; they affect only speed or recall."""
        if count <= 1:
            return cls(space, np.zeros((1, reference.width)))
        sample = (
            _hash_sample(reference.rows, reference.n_rows, min(count, MAX_CENTRES))
            .select("features")
            .toArrow()
        )
        cells = cls(space, np.unique(space.coordinates(sample), axis=0))
        for _ in range(LLOYD_PASSES):
            sums, sizes = aggregate_arrays(
                reference.rows.select("features"), _cell_totals, cells
            )
            cells = cls(
                space, sums.reshape(len(sizes), -1)[sizes > 0] / sizes[sizes > 0, None]
            )
        return cells

    def __len__(self) -> int:
        return len(self.centres)

    def distances(self, rows: Rows) -> np.ndarray:
        """Return the row-to-centroid distance matrix, with shape (n_rows, n_cells)."""
        return distance_matrix(
            self.space.coordinates(rows), self.centres, self.space.metric
        )

    def own_cells(self, rows: Rows) -> np.ndarray:
        """Return the index of each row's nearest centroid."""
        return self.distances(rows).argmin(axis=1).astype(np.int32)

    def with_own_cell(self, rows: DataFrame) -> DataFrame:
        """Add a ``cell`` column with each row's assigned cell."""
        if len(self) == 1:
            return rows.withColumn("cell", F.lit(0))
        return with_batch_columns(
            rows, lambda batch: [self.own_cells(batch)], "cell int"
        )

    def within_reach(self, queries: Rows) -> np.ndarray:
        """Return a (query, cell) mask of the other cells that may hold a row within the search radius ``reach``."""
        distances = self.distances(queries)
        own_cell = to_vector(queries["cell"])
        own_dist = distances[np.arange(len(queries)), own_cell, None]
        slack = PRUNING_TOLERANCE * distances.max(axis=1, keepdims=True)
        lower_bound = (distances - own_dist - slack) / 2
        if self.space.metric == "euclidean":
            # The distance to the hyperplane bisecting the two centroids is a tighter bound.
            unique_cells, inverse = np.unique(own_cell, return_inverse=True)
            centre_dist = distance_matrix(
                self.centres[unique_cells], self.centres, "euclidean"
            )[inverse]
            lower_bound *= np.maximum(
                (distances + own_dist - slack)
                / (centre_dist + slack + np.finfo(float).tiny),
                1,
            )
        return ~(lower_bound > to_vector(queries["reach"])[:, None]) & (
            own_cell[:, None] != np.arange(len(self))
        )


@dataclass(frozen=True)
class TwoLevelCells(VoronoiCells):
    """A two-level quantiser with one cell per sum of a coarse centroid and a shared offset (Babenko et al., 2016).

    This represents millions of cells with only thousands of vectors. Cells are Euclidean regardless of the search
    metric, and support only approximate search, since a row is not always assigned to its nearest cell.
    """

    offsets: np.ndarray

    @classmethod
    def fit(cls, reference: Examples, space: MetricSpace, count: int) -> TwoLevelCells:
        euclidean = MetricSpace("euclidean", space.scale)
        coarse = VoronoiCells.fit(reference, euclidean, math.ceil(count**0.75))

        def compute_residuals(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [
                euclidean.coordinates(batch) - coarse.centres[coarse.own_cells(batch)]
            ]

        residuals = with_batch_columns(
            reference.rows, compute_residuals, "features array<double>", ["features"]
        )
        fine = VoronoiCells.fit(
            dataclasses.replace(reference, rows=residuals),
            MetricSpace(),
            math.ceil(count / len(coarse)),
        )
        return cls(euclidean, coarse.centres, fine.centres)

    def __len__(self) -> int:
        return len(self.centres) * len(self.offsets)

    def distances(self, rows: Rows) -> np.ndarray:
        offset_products = self.space.coordinates(rows) @ self.offsets.T
        cell_terms = 2 * self.centres @ self.offsets.T + np.square(self.offsets).sum(
            axis=1
        )
        squared = (
            np.square(super().distances(rows))[:, :, None]
            - 2 * offset_products[:, None]
            + cell_terms
        )
        return np.sqrt(np.maximum(squared, 0)).reshape(len(rows), -1)

    def own_cells(self, rows: Rows) -> np.ndarray:
        coarse_idx = super().distances(rows).argmin(axis=1)
        fine_dist = distance_matrix(
            self.space.coordinates(rows) - self.centres[coarse_idx],
            self.offsets,
            "euclidean",
        )
        return (coarse_idx * len(self.offsets) + fine_dist.argmin(axis=1)).astype(
            np.int32
        )


def _cell_totals(batch: pa.RecordBatch, cells: VoronoiCells) -> list[np.ndarray]:
    """Return the coordinate sums and row count per cell for one batch."""
    membership = cells.own_cells(batch) == np.arange(len(cells))[:, None]
    return [membership @ cells.space.coordinates(batch), membership.sum(axis=1)]


def _hash_sample(rows: DataFrame, n_rows: int, count: int) -> DataFrame:
    """Sample the ``count`` rows with the smallest key hashes, filtering out most rows before the top-k."""
    key_hash = deterministic_uniform("key")
    return (
        rows.where(key_hash <= (2 * count + 50) / max(n_rows, 1))
        .orderBy(key_hash)
        .limit(count)
    )


def _limit_duplicates(reference: Examples, k: int) -> DataFrame:
    """Keep the ``k`` lowest keys per fold and feature vector; ties break by key, so no others can be neighbours.

    Spark also applies the limit before the shuffle, so a large group of duplicates never lands in a single task.
    """
    window = Window.partitionBy(F.xxhash64("features"), "fold", "features").orderBy(
        "key"
    )
    ranked = reference.rows.select(
        "key", "label", "fold", "features", F.row_number().over(window).alias("copy")
    )
    return ranked.where(F.col("copy") <= k).drop("copy")


class NeighbourIndex:
    """Reference examples partitioned into cells for ``k``-nearest-neighbour search.

    Searches return (key, neighbours): a list of (distance, neighbour key, label, cell), nearest first,
    with distances rounded to nine decimals and ties broken by the lower key.
    """

    def __init__(
        self, reference: Examples, space: MetricSpace, k: int, cells: VoronoiCells
    ):
        self._space = space
        self._cells = cells
        self._k = k
        self._tile_rows = reference.rows_per_task(COORDINATE_BYTES)
        self._rows = self._cells.with_own_cell(_limit_duplicates(reference, k))
        self._sizes = np.array([reference.n_rows])
        if len(cells) > 1:
            self._rows = checkpoint(self._rows)
            self._sizes = _cell_sizes(self._rows, len(cells))

    @classmethod
    def for_exact_search(
        cls, reference: Examples, space: MetricSpace, k: int
    ) -> NeighbourIndex:
        """Build an index with cells as large as a task allows, to minimise query replication."""
        count = math.ceil(reference.n_rows / reference.rows_per_task(COORDINATE_BYTES))
        return cls(reference, space, k, VoronoiCells.fit(reference, space, count))

    @classmethod
    def for_approximate_search(
        cls, reference: Examples, space: MetricSpace, k: int
    ) -> NeighbourIndex:
        """Build an index with about sqrt(n_rows) cells, balancing the costs of selecting and scanning cells."""
        return cls(
            reference,
            space,
            k,
            TwoLevelCells.fit(reference, space, math.isqrt(reference.n_rows)),
        )

    def exact(self, queries: DataFrame, across_folds: bool = False) -> DataFrame:
        """Find each query's exact nearest neighbours, excluding its own fold if ``across_folds`` is set."""
        fold = F.col("fold") if across_folds else F.lit(NO_FOLD)
        assigned = self._cells.with_own_cell(
            queries.select("key", fold.alias("fold"), "features")
        )
        if len(self._cells) == 1:
            return self._best(self._matches(assigned))
        with cached(assigned):
            local_top_k = checkpoint(self._best(self._matches(assigned)))
            radius = F.get("neighbours", self._k - 1)["distance"].alias("reach")
            with_radius = assigned.join(
                local_top_k.select("key", radius), "key", "left"
            ).fillna(math.inf, ["reach"])
            cross_cell_matches = self._matches_within_reach(
                with_radius, _cell_sizes(assigned, len(self._cells))
            )
        return self._best(
            local_top_k.select("key", F.inline("neighbours")).unionByName(
                cross_cell_matches
            )
        )

    def approximate(self, queries: DataFrame, recall: float) -> DataFrame:
        """Find approximate neighbours, probing as many cells as a query sample needs to achieve ``recall``."""
        queries = queries.select("key", F.lit(NO_FOLD).alias("fold"), "features")
        cells = self._cells
        sizes = self._sizes
        k = self._k
        n_probes = self._probes_needed(queries, recall)

        def select_nearest_cells(batch: Rows) -> np.ndarray:
            order = cells.distances(batch).argsort(axis=1, kind="stable")
            needs_more_rows = np.cumsum(sizes[order], axis=1) - sizes[order] < k
            probe_mask = np.zeros(order.shape, bool)
            np.put_along_axis(
                probe_mask,
                order,
                needs_more_rows | (np.arange(len(cells)) < n_probes),
                axis=1,
            )
            return probe_mask

        return self._best(
            self._matches(
                _route_queries_to_cells(queries, select_nearest_cells, len(cells))
            )
        )

    def _probes_needed(self, queries: DataFrame, recall: float) -> int:
        """Estimate the probe count by ranking the cells of a bounded sample's true neighbours, found in one scan.

        The sample is held to half the allowed miss rate. By the Chernoff bound, it is large enough that the full
        query set then exceeds the allowed miss rate with probability below ``RECALL_RISK``.
        """
        miss_rate = 1 - recall
        sample = _hash_sample(
            queries, queries.count(), math.ceil(-8 * math.log(RECALL_RISK) / miss_rate)
        ).toArrow()
        if not len(sample):
            return 1
        match_sample = partial(self._space.matches, self._k, sample)

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from match_sample(batch).to_batches()

        ground_truth = self._best(self._rows.mapInArrow(scan_partition, MATCH_SCHEMA))
        true_cells = dict(ground_truth.select("key", "neighbours.cell").collect())
        cell_ranks = [
            self._cells.distances(sample.slice(row_idx, 1))[0]
            .argsort(kind="stable")
            .argsort()[true_cells[key]]
            for row_idx, key in enumerate(sample["key"].to_pylist())
        ]
        return 1 + int(
            np.quantile(np.concatenate(cell_ranks), 1 - miss_rate / 2, method="higher")
        )

    def _matches(self, visitors: DataFrame) -> DataFrame:
        """Return each query's top-k matches in every tile of the ``cell`` it was routed to."""
        match_tile = partial(self._space.matches, self._k)
        return apply_to_pairings(
            visitors, self._rows, self._sizes, self._tile_rows, match_tile, MATCH_SCHEMA
        )

    def _matches_within_reach(
        self, queries: DataFrame, query_counts: np.ndarray
    ) -> DataFrame:
        """Return each query's top-k matches within ``reach`` in other cells, given the query count per cell."""
        space = self._space
        k = self._k
        block_rows = min(self._tile_rows, MAX_BLOCK_ROWS)

        def match_blocks(visitors: pa.Table, reference: pa.Table) -> Iterator[pa.Table]:
            probes = visitors["cells"].combine_chunks()
            query_idx = probes.value_parent_indices().filter(
                to_vector(probes.flatten()) == reference["cell"][0].as_py()
            )
            if len(query_idx):
                visitors = visitors.drop_columns("cells").take(query_idx)
                yield space.matches(
                    k, visitors, reference, to_vector(visitors["reach"])
                )

        with_probes = _add_probe_cells(
            queries, self._cells.within_reach, len(self._cells)
        )
        # Reference sketches are recomputed for every query block, so pack cells with few queries into one block.
        group_ids = _group_cells(query_counts, block_rows)
        grouped = with_probes.withColumn(
            "cell", collection_literal(group_ids, "array<int>")[F.col("cell")]
        )
        query_blocks = build_compressed_blocks(
            grouped, np.bincount(group_ids, query_counts), block_rows
        )
        return apply_to_block_pairs(
            query_blocks,
            build_compressed_blocks(self._rows, self._sizes, block_rows),
            match_blocks,
            MATCH_SCHEMA,
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        """Collect each query's top-k matches into a sorted list."""
        window = Window.partitionBy("key").orderBy("distance", "neighbour")
        top_k = matches.withColumn("place", F.row_number().over(window)).where(
            F.col("place") <= self._k
        )
        neighbour = F.struct("distance", "neighbour", "label", "cell")
        return top_k.groupBy("key").agg(
            F.sort_array(F.collect_list(neighbour)).alias("neighbours")
        )


def _cell_sizes(rows: DataFrame, n_cells: int) -> np.ndarray:
    sizes = dict(rows.groupBy("cell").count().collect())
    return np.array([sizes.get(cell, 0) for cell in range(n_cells)])


def _group_cells(sizes: np.ndarray, max_rows: int) -> list[int]:
    """Assign a group ID to each cell so that every group has at most ``max_rows`` rows or is a single cell."""
    group_ids, group_id, group_size = [], 0, 0
    for size in sizes.tolist():
        if group_size and group_size + size > max_rows:
            group_id, group_size = group_id + 1, 0
        group_ids.append(group_id)
        group_size += size
    return group_ids


def _route_queries_to_cells(
    queries: DataFrame, select_cells: Callable[[Rows], np.ndarray], n_cells: int
) -> DataFrame:
    """Explode each query into one row per ``cell`` selected by ``select_cells``."""
    with_probes = checkpoint(_add_probe_cells(queries, select_cells, n_cells))
    return with_probes.select(
        "key", "fold", "features", F.explode("cells").alias("cell")
    )


def _add_probe_cells(
    queries: DataFrame, select_cells: Callable[[Rows], np.ndarray], n_cells: int
) -> DataFrame:
    """Add a ``cells`` array column with the cells that ``select_cells`` selects for each query."""

    def list_probe_cells(rows: pa.RecordBatch) -> pa.Array:
        probe_mask = select_cells(rows)
        offsets = np.append(0, np.cumsum(probe_mask.sum(axis=1)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.nonzero(probe_mask)[1].astype(np.int32)
        )

    def build_cells_column(batch: pa.RecordBatch) -> list[pa.Array]:
        step = max(1, PAIRS_PER_BATCH // n_cells)
        return [
            pa.concat_arrays(
                [
                    list_probe_cells(batch.slice(start, step))
                    for start in range(0, len(batch), step)
                ]
            )
        ]

    return with_batch_columns(queries, build_cells_column, "cells array<int>")
