"""Train boosted fits, either individually or as the folds and candidates of a hyperparameter search.

Each tree level takes one pass, shared by all classes, folds and candidates, and splits are chosen on the executors.
The table is partitioned into at least two tiles: by feature if its measured size allows, otherwise by row. Both
strategies produce the same trees because sums are integers and ties are broken deterministically.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np

from tabloom.models.examples import Examples
from tabloom.models.trees.binning import BinMapper
from tabloom.models.trees.boosting_by_columns import ColumnTiles, column_grid
from tabloom.models.trees.boosting_by_rows import RowShards
from tabloom.models.trees.boosting_curves import HeldOutScore
from tabloom.models.trees.boosting_growth import BoostingParams, NodeTable, Stage
from tabloom.models.trees.boosting_tiles import Tiles, Workload
from tabloom.models.trees.nodes import Trees
from tabloom.runtime.frames import run_concurrently


@dataclass(frozen=True)
class BoostedFit:
    """A boosted model with the stages trained so far."""

    rule: BoostingParams
    held_out: int
    initial_margins: np.ndarray
    gains: np.ndarray
    stages: tuple[Trees, ...] = ()

    def margins(
        self, codes: np.ndarray, base_margins: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute class scores for binned rows, starting from ``base_margins`` if given, otherwise the initial margins."""
        roots = np.arange(len(self.initial_margins))
        start = (
            np.tile(self.initial_margins, (len(codes), 1))
            if base_margins is None
            else base_margins
        )
        return sum(
            (trees.value[trees.leaves(codes, roots)].T for trees in self.stages), start
        )


class BoostingRun:
    """A training run for initially untrained fits. Rows and scores stay on the executors until the run is closed.

    Each fit retains the data for :meth:`held_out_scores` from its zero-based stage ``first_scored`` onward.
    """

    def __init__(
        self,
        train: Examples,
        bin_mapper: BinMapper,
        fits: Sequence[BoostedFit],
        first_scored: Sequence[int] = (),
    ):
        self.fits = list(fits)
        self._spark = train.rows.sparkSession
        min_leaf = min(fit.rule.limits.min_leaf for fit in fits)
        workload = Workload(
            train,
            bin_mapper,
            top_codes=np.array(
                [
                    np.count_nonzero(rows_above >= min_leaf)
                    for rows_above in bin_mapper.rows_beyond
                ]
            ),
            initial_margins=np.array([fit.initial_margins for fit in fits]),
            first_scored=np.array(first_scored or [np.inf] * len(fits)),
            most_leaves=max(fit.rule.most_leaves(train.n_rows) for fit in fits),
        )
        n_groups, n_tiles = column_grid(workload) or (1, None)
        load_tiles = partial(ColumnTiles, n_tiles=n_tiles) if n_tiles else RowShards
        self._groups = run_concurrently(
            self._spark,
            load_tiles,
            [workload.group(group, n_groups) for group in range(n_groups)],
        )

    def advance(self, target_stages: Sequence[int]) -> None:
        """Train each fit until it reaches its target number of stages."""

        def train_group(group: int) -> None:
            fit_slice = slice(group, None, len(self._groups))
            self.fits[fit_slice] = _run_boosting(
                self._groups[group], self.fits[fit_slice], target_stages[fit_slice]
            )

        run_concurrently(self._spark, train_group, range(len(self._groups)))

    def held_out_scores(self, stepwise: bool = False) -> list[list[HeldOutScore]]:
        """Return each fit's held-out fold score for every stage added since the last call.

        Metrics use the class scores stored in the tiles, so no tree is re-evaluated. All fits and stages are
        ranked together, so the number of jobs does not depend on how many there are. The area under the curve uses
        the trapezoidal rule or, if ``stepwise``, average precision.
        """
        scores_by_group = run_concurrently(
            self._spark, lambda tiles: tiles.held_out_scores(stepwise), self._groups
        )
        scores: list[list[HeldOutScore]] = [[] for _ in self.fits]
        for group, group_scores in enumerate(scores_by_group):
            for stage, score in group_scores:
                scores[group + stage.fit * len(self._groups)].append(score)
        return scores

    def close(self) -> None:
        for tiles in self._groups:
            tiles.close()


def advance_fits(
    train: Examples,
    bin_mapper: BinMapper,
    fit_targets: Sequence[tuple[BoostedFit, int]],
) -> list[BoostedFit]:
    """Train the fit in each (untrained fit, stage count) pair for that many stages."""
    fits, target_stages = zip(*fit_targets)
    with closing(BoostingRun(train, bin_mapper, fits)) as run:
        run.advance(target_stages)
        return run.fits


def _run_boosting(
    tiles: Tiles, fits: list[BoostedFit], target_stages: Sequence[int]
) -> list[BoostedFit]:
    """Train the fits stage by stage and level by level, sharing every pass over the data."""
    n_classes = len(fits[0].initial_margins)
    n_features = len(fits[0].gains)
    while active_fits := [
        (index, fit)
        for index, fit in enumerate(fits)
        if len(fit.stages) < target_stages[index]
    ]:
        stages = [
            Stage(index, len(fit.stages), fit.held_out, fit.rule)
            for index, fit in active_fits
        ]
        nodes = NodeTable(stages, n_classes)
        splits = tiles.begin(stages)
        while len(splits):
            level = nodes.divide(splits)
            tiles.divide(level)
            splits = tiles.search(level) if level.may_split.any() else ()
        values, stage_results = nodes.finish(n_features)
        tiles.finish(values)
        for (index, fit), (trees, gains) in zip(active_fits, stage_results):
            fits[index] = dataclasses.replace(
                fit, stages=(*fit.stages, trees), gains=fit.gains + gains
            )
    return fits
