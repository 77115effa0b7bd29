"""Score rows with boosted models of any size.

Trees are serialized with the tasks, so their size is checked against the broadcast limit. Larger models are applied
in batches of stages that each fit within the limit, with the running margins stored in a column between batches.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.models.trees.binning import BinMapper
from tabloom.models.trees.boosting_training import BoostedFit
from tabloom.runtime.session import broadcast_bytes
from tabloom.runtime.storage import checkpoint
from tabloom.runtime.tasks import to_matrix, to_vector, with_batch_columns

RUNNING_MARGINS_COLUMN = "_running_margins"

# Keyed by (candidate, fold to score). A fold of None means all rows.
Fits = Mapping[tuple[int, int | None], BoostedFit]


@dataclass(frozen=True)
class StageBatch:
    """Consecutive stages of a set of fits. If ``resumes`` is set, input rows include margins from earlier stages."""

    coding: BinMapper
    fits: Fits
    resumes: bool

    @property
    def inputs(self) -> list[str]:
        """The input columns required for scoring."""
        return ["features", RUNNING_MARGINS_COLUMN] if self.resumes else ["features"]

    def margins(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the margins after these stages, indexed by (row, candidate, class)."""
        n_classes = len(next(iter(self.fits.values())).initial_margins)
        margins = np.zeros(
            (len(batch), 1 + max(candidate for candidate, _ in self.fits), n_classes)
        )
        if self.resumes:
            margins += to_matrix(batch[RUNNING_MARGINS_COLUMN]).reshape(margins.shape)
        codes = self.coding.encode(batch)
        for (candidate, fold), fit in self.fits.items():
            rows = slice(None) if fold is None else to_vector(batch["fold"]) == fold
            margins[rows, candidate] = fit.margins(
                codes[rows], margins[rows, candidate] if self.resumes else None
            )
        return margins

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Add the running margins column, and checkpoint so these trees are not serialized with later tasks."""

        def compute_running_margins(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [self.margins(batch).reshape(len(batch), -1)]

        return checkpoint(
            with_batch_columns(
                df,
                compute_running_margins,
                f"{RUNNING_MARGINS_COLUMN} array<double>",
                [RUNNING_MARGINS_COLUMN],
            )
        )


def apply_all_but_last_batch(
    df: DataFrame, bin_mapper: BinMapper, fits: Fits
) -> tuple[DataFrame, StageBatch]:
    """Apply all but the last stage batch; return the result and that batch. Fits within the limit form one batch."""
    *earlier_batches, last_batch = _runs(
        bin_mapper, fits, broadcast_bytes(df.sparkSession)
    )
    for stage_batch in earlier_batches:
        df = stage_batch.applied_to(df)
    return df, last_batch


def _runs(bin_mapper: BinMapper, fits: Fits, max_bytes: int) -> Iterator[StageBatch]:
    """Yield stage batches whose trees fit in ``max_bytes``. An oversized stage gets a batch of its own."""
    batch_starts, batch_bytes = [0], 0
    for stage, stage_trees in enumerate(
        zip_longest(*(fit.stages for fit in fits.values()))
    ):
        stage_bytes = sum(trees.nbytes for trees in stage_trees if trees is not None)
        if batch_bytes and batch_bytes + stage_bytes > max_bytes:
            batch_starts.append(stage)
            batch_bytes = 0
        batch_bytes += stage_bytes
    for start, end in zip_longest(batch_starts, batch_starts[1:]):
        batch_fits = {
            key: dataclasses.replace(fit, stages=fit.stages[start:end])
            for key, fit in fits.items()
        }
        yield StageBatch(bin_mapper, batch_fits, resumes=start > 0)
