"""Executor-side state for boosted fits, independent of how the table is partitioned into tiles.

Each tile's bin codes are cached once, alongside its rows' class scores for all fits and the gradients of the current
stage. The first pass of a stage applies the previous stage's score update, so the update needs no separate job.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast

from tabloom.models.base import softmax
from tabloom.models.examples import Examples
from tabloom.models.trees.binning import BinnedBlock, BinMapper
from tabloom.models.trees.boosting_curves import HeldOutRows, HeldOutScore, score_stages
from tabloom.models.trees.boosting_growth import Level, Stage
from tabloom.models.trees.boosting_histograms import GRADIENT_STEP, CellLayout
from tabloom.models.trees.boosting_splits import SplitConstraints
from tabloom.runtime.resident import (
    CheckpointManager,
    assembled,
    dealt,
    derive_cached_rdd,
)
from tabloom.runtime.session import task_bytes
from tabloom.runtime.tasks import pack, ship_package, to_vector, unpack

STAGES_PER_CHECKPOINT = 10


class Workload(NamedTuple):
    """A set of fits on one table, each with the index of the first stage to score on its held-out rows.

    ``top_codes`` holds, per feature, the number of split thresholds that leave enough rows above them.
    """

    train: Examples
    coding: BinMapper
    top_codes: np.ndarray
    initial_margins: np.ndarray
    first_scored: np.ndarray
    most_leaves: int

    @property
    def n_trees(self) -> int:
        return self.initial_margins.size

    @property
    def features(self) -> np.ndarray:
        """Indices of the features with at least one candidate split."""
        return np.flatnonzero(self.top_codes)

    @property
    def density(self) -> float:
        """Fraction of nonzero bin codes among the splittable features."""
        n_nonzero = sum(
            rows_above[0]
            for rows_above, top_code in zip(self.coding.rows_beyond, self.top_codes)
            if top_code
        )
        return n_nonzero / max(1, self.train.n_rows * len(self.features))

    def group(self, group_index: int, n_groups: int) -> Workload:
        """Return one group's workload, with fits assigned to groups round-robin."""
        fit_slice = slice(group_index, None, n_groups)
        return self._replace(
            initial_margins=self.initial_margins[fit_slice],
            first_scored=self.first_scored[fit_slice],
        )

    def layout(self, features: np.ndarray) -> CellLayout:
        """Build the histogram cell layout for the given features. Features with more thresholds win ties."""
        ranks = np.argsort(np.argsort(-self.coding.cut_counts, kind="stable"))
        return CellLayout(
            features, ranks[features], np.append(0, np.cumsum(self.top_codes[features]))
        )

    def row_bytes(self, n_features: float) -> float:
        """Estimate task memory per row: bin codes, occupied cells, and a score, two derivatives and a node per tree."""
        history_bytes = (
            8 * STAGES_PER_CHECKPOINT / self.train.n_folds
            if np.isfinite(self.first_scored).any()
            else 0
        )
        return (
            32
            + (1 + 2 * self.density) * n_features
            + (20 + history_bytes) * self.n_trees
        )


class Gradients(NamedTuple):
    """Per-tree row gradients and Hessians, bitmaps of the sampled ``rows`` and ``features``, and split constraints."""

    derivatives: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    limits: list[SplitConstraints]

    @classmethod
    def of(
        cls, state: TileState, stages: Sequence[Stage], n_features: int
    ) -> Gradients:
        """Compute the derivatives of the log loss at the current scores."""
        _, n_rows, n_classes = state.margins.shape
        derivatives = np.empty((len(stages), n_classes, n_rows, 2), np.int32)
        is_label = state.labels[:, None] == np.arange(n_classes)
        for stage_derivatives, stage in zip(derivatives, stages):
            probabilities = softmax(state.margins[stage.fit])
            stage_derivatives[..., 0] = np.rint(
                (probabilities - is_label) / GRADIENT_STEP
            ).T
            stage_derivatives[..., 1] = np.rint(
                probabilities * (1 - probabilities) / GRADIENT_STEP
            ).T
        row_bitmaps = np.packbits(
            [stage.drawn_rows(state.keys, state.folds) for stage in stages], axis=1
        )
        return cls(
            derivatives.reshape(len(stages) * n_classes, n_rows, 2),
            row_bitmaps.repeat(n_classes, axis=0),
            np.packbits(
                np.concatenate(
                    [stage.drawn_features(n_classes, n_features) for stage in stages]
                ),
                axis=1,
            ),
            [stage.rule.limits for stage in stages for _ in range(n_classes)],
        )


class TileState(NamedTuple):
    """A tile's rows, their ``margins`` indexed by fit, row and class, and the current stage's ``gradients``.

    ``held_out`` covers the stages since the last checkpoint, and only the rows selected by the ``reports`` mask.
    """

    keys: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    reports: np.ndarray
    margins: np.ndarray
    gradients: Gradients | None = None
    held_out: tuple[HeldOutRows, ...] = ()

    def moved(
        self, stages: Sequence[Stage], updates: np.ndarray, score_indices: Sequence[int]
    ) -> TileState:
        """Return a copy with margin ``updates`` (by tree and row) added and held-out rows recorded under any ``score_indices``."""
        margins, held_out_rows = self.margins.copy(), []
        for stage, stage_updates in zip(stages, np.split(updates, len(stages))):
            margins[stage.fit] += stage_updates.T
        for stage, score_index in zip(stages, score_indices):
            rows = np.flatnonzero(self.reports & (self.folds == stage.held_out))
            held_out_rows.append(
                HeldOutRows(score_index, self.labels[rows], margins[stage.fit, rows])
            )
        return self._replace(
            margins=margins, gradients=None, held_out=(*self.held_out, *held_out_rows)
        )


class Tiles(ABC):
    """Runs the passes of a stage: :meth:`begin`, alternating :meth:`divide` and :meth:`search`, then :meth:`finish`.

    State is checkpointed every few stages, and all cached data can be recomputed from the last checkpoint.
    """

    _codes: RDD
    _state: RDD

    def __init__(self, workload: Workload):
        self._work = workload
        self._spark = workload.train.rows.sparkSession
        self._checkpoints = CheckpointManager(self._spark)
        self._stages: Sequence[Stage] = ()
        # The previous stage's deferred state update, and the other cached RDDs it reads.
        self._pending: tuple[Callable[..., TileState], list[RDD]] = (
            _restore_from_checkpoint,
            [],
        )
        # Cached RDDs to unpersist after the next pass, and broadcasts needed until the next checkpoint.
        self._stale: list[RDD] = []
        self._sent: list[Broadcast] = []
        # Stages that have not been scored yet, and the checkpoints containing their held-out rows.
        self._unscored: list[Stage] = []
        self._unreported: list[RDD] = []
        self._n_unsaved = 0

    def begin(self, stages: Sequence[Stage]) -> np.ndarray:
        """Start the given stages, one per active fit, and return the ``SPLIT`` row of each root."""
        (apply_pending, dependencies), n_features = (
            self._pending,
            self._work.train.width,
        )

        def compute_gradients(*inputs: object) -> TileState:
            state = apply_pending(*inputs)
            return state._replace(gradients=Gradients.of(state, stages, n_features))

        self._stages = stages
        self._replace_state(compute_gradients, dependencies)
        return self._after_pass(self._search_roots())

    @abstractmethod
    def divide(self, level: Level) -> None:
        """Route rows from the level's parent nodes to their children, without a separate pass."""

    def search(self, level: Level) -> np.ndarray:
        """Compute the ``SPLIT`` rows of the level's splittable children in one pass."""
        return self._after_pass(self._search_children(level))

    def finish(self, values: np.ndarray) -> None:
        """Add the values of each row's leaf nodes to its scores."""
        (compute_updates, dependencies), stages = self._steps(values), self._stages
        start_index = len(self._unscored)
        self._unscored += [
            stage
            for stage in stages
            if stage.number >= self._work.first_scored[stage.fit]
        ]
        score_indices = range(start_index, len(self._unscored))
        self._pending = (
            lambda state, *inputs: state.moved(
                stages, compute_updates(*inputs), score_indices
            ),
            dependencies,
        )
        self._n_unsaved += 1
        if self._n_unsaved >= STAGES_PER_CHECKPOINT:
            self._save()

    def held_out_scores(self, stepwise: bool) -> list[tuple[Stage, HeldOutScore]]:
        """Return the stages finished since the last call, each with its score on its held-out fold."""
        if not self._unscored:
            return []
        if self._n_unsaved:
            self._save()
        states_rdd = self._spark.sparkContext.union(self._unreported).mapPartitions(
            assembled
        )
        held_out_rdd = states_rdd.map(attrgetter("held_out")).filter(len)
        stages, self._unscored, self._unreported = self._unscored, [], []
        class_sizes = self._work.train.sizes[[stage.held_out for stage in stages]]
        return list(
            zip(
                stages,
                score_stages(
                    held_out_rdd, class_sizes, stepwise, task_bytes(self._spark)
                ),
            )
        )

    def close(self) -> None:
        self._stale.append(self._state)
        self._release()
        self._checkpoints.discard()

    @abstractmethod
    def _search_roots(self) -> np.ndarray:
        """Assign all rows to the root nodes and find the best split for each root."""

    @abstractmethod
    def _search_children(self, level: Level) -> np.ndarray:
        """Run the split-finding pass for :meth:`search`."""

    @abstractmethod
    def _steps(self, values: np.ndarray) -> tuple[Callable[..., np.ndarray], list[RDD]]:
        """Return a function that computes a tile's margin updates by tree and row, and the cached RDDs it reads."""

    def _load(
        self,
        n_tiles: int,
        partition_block: Callable[[BinnedBlock], Iterable[tuple[int, BinnedBlock]]],
        prepare_codes: Callable[[int, np.ndarray], tuple[object, np.ndarray]],
    ) -> None:
        """Load the table into tiles with a single shuffle. ``partition_block`` assigns binned rows to tiles.

        ``prepare_codes(tile_id, codes)`` returns the codes laid out for the tile's passes, and a mask of the rows it scores.
        """
        bin_mapper = self._work.coding
        initial_margins = self._work.initial_margins

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                block = BinnedBlock(
                    *(to_vector(batch[name]) for name in ("key", "label", "fold")),
                    bin_mapper.encode(batch),
                )
                tile_ids, tile_blocks = zip(*partition_block(block))
                yield pa.record_batch(
                    {"tile": list(tile_ids), "piece": list(map(pack, tile_blocks))}
                )

        def build_tile(
            tile_id: int, records: Iterable[tuple[int, bytes]]
        ) -> Iterator[tuple[object, TileState]]:
            blocks = [unpack(payload) for _, payload in records] or [
                BinnedBlock(*np.zeros((4, 0), np.int64))
            ]
            columns = list(map(np.concatenate, zip(*blocks)))
            keys, labels, folds, codes = (
                values[np.argsort(columns[0], kind="stable")] for values in columns
            )
            tile_codes, report_mask = prepare_codes(tile_id, codes)
            yield tile_codes, TileState(
                keys,
                labels,
                folds,
                report_mask,
                initial_margins[:, None].repeat(len(keys), axis=1),
            )

        ship_package(self._spark)
        train_df = self._work.train.rows.select("key", "label", "fold", "features")
        shuffled_rdd = dealt(
            train_df.mapInArrow(encode_batches, "tile bigint, piece binary").rdd,
            n_tiles,
        )
        tiles_rdd = derive_cached_rdd(
            lambda tile: tile,
            shuffled_rdd.mapPartitionsWithIndex(build_tile, preservesPartitioning=True),
        )
        self._codes = self._checkpoints.save(
            derive_cached_rdd(lambda tile: tile[0], tiles_rdd)
        )
        self._state = self._checkpoints.save(
            derive_cached_rdd(lambda tile: tile[1], tiles_rdd)
        )
        tiles_rdd.unpersist()

    def _send(self, value: object) -> Broadcast:
        """Broadcast an input of the cached state so it is not serialized with the lineage of every later task."""
        self._sent.append(self._spark.sparkContext.broadcast(value))
        return self._sent[-1]

    def _replace_state(
        self, update_fn: Callable[..., TileState], dependencies: Sequence[RDD]
    ) -> None:
        self._stale.append(self._state)
        self._state = derive_cached_rdd(update_fn, self._state, *dependencies)

    def _after_pass(self, splits: np.ndarray) -> np.ndarray:
        while self._stale:
            self._stale.pop().unpersist()
        return splits

    def _save(self) -> None:
        self._replace_state(*self._pending)
        self._checkpoints.save(self._state)
        self._pending, self._n_unsaved = (_restore_from_checkpoint, []), 0
        if self._unscored:
            self._unreported.append(self._state)
        self._release()
        self._checkpoints.discard(but=[self._codes, self._state, *self._unreported])

    def _release(self) -> None:
        while self._stale:
            self._stale.pop().unpersist()
        while self._sent:
            self._sent.pop().unpersist()


def _restore_from_checkpoint(state: TileState) -> TileState:
    """Return the state without its held-out rows, which remain in the checkpoint."""
    return state._replace(held_out=())
