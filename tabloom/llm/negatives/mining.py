"""Exact mining of hard negatives that score almost as high as an anchor's positives.

Rows are hash-partitioned by id into blocks of bounded size, which avoids skew from frequent labels or vectors. Anchors
are partitioned separately. Each task searches one block for one anchor partition and returns the local top-k per score
window, which are then merged into a global top-k. The search runs twice: once for the positives, and once for the
negatives in the windows below the positive scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import require_columns
from tabloom.llm.negatives.threshold_search import ScoreWindow, SortedLists
from tabloom.llm.text.arrays import groups
from tabloom.runtime.session import get_core_count, task_bytes
from tabloom.runtime.tasks import to_vector
from tabloom.runtime.tiling import apply_to_tiles
from tabloom.runtime.workspace import materialize, workspace

# Each vector component is held in memory as a raw value, a quantised integer and a sorted list entry.
COMPONENT_BYTES = 24
FULL_SCORE_RANGE = -(1 << 63), (1 << 63) - 1
RESULT_COLUMNS = ["anchor_id", "window", "vec_id", "score"]


class _QuantisedVectors(NamedTuple):
    """Quantised embeddings, sorted by id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positive_scores: pa.ChunkedArray


# Tuples of (anchor id, window index, score window, candidate ids indexed by the window's rows).
_SearchResults = Iterator[tuple[int, int, ScoreWindow, np.ndarray]]


@dataclass(frozen=True)
class NegativeMiner:
    """Mine hard negatives from a DataFrame with ``vec_id``, ``label`` and ``embedding`` columns.

    Each component x is quantised to floor(``scale`` * x), and a row's score is its inner product with the anchor. Rows
    are ranked by descending score, then ascending id. An anchor's positives are the top ``n_positives`` other rows
    with its label. A positive's negatives are the top ``n_negatives`` rows with a different label that score between
    ``min_percent`` and ``max_percent`` of its score. With the defaults, a positive scoring below 0 has no negatives.

    Rows with a null id, label or vector, or with a null or non-finite component, are filtered out. The rest are
    deduplicated by id, keeping the smallest by label and vector. Shorter vectors are zero-padded. Extra columns are
    ignored, and empty input produces empty output. Vectors whose scores could overflow 64 bits raise an error.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError("n_positives, n_negatives and scale must be positive")

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Return (anchor, positive, negative) triplets for rows matching ``is_anchor``, using all rows as candidates.

        Columns: ``anchor_id``, ``positive_id``, ``rank`` (1-based within each positive), ``negative_id``,
        ``positive_score`` and ``negative_score``.
        """
        with workspace(embeddings.sparkSession, "negative-mining") as tables:
            rows = _filter_valid_rows(embeddings, is_anchor)
            rows = (
                tables.save(_deduplicate_by_id(rows))
                if _has_duplicate_ids(rows)
                else rows
            )
            grid = _Grid.of(rows, self.scale)
            anchors = rows.where("is_anchor")

            unscored_anchors = anchors.withColumn(
                "positive_scores", F.lit(None).cast("array<bigint>")
            )
            top_matches = _best(
                grid.search(unscored_anchors, self._positives), self.n_positives
            )
            positives = tables.save(
                top_matches.selectExpr(
                    "anchor_id",
                    "rank - 1 AS window",
                    "vec_id AS positive_id",
                    "score AS positive_score",
                )
            )
            scores = F.sort_array(F.collect_list("positive_score"), asc=False).alias(
                "positive_scores"
            )
            scores_by_anchor = positives.groupBy(
                F.col("anchor_id").alias("vec_id")
            ).agg(scores)
            scored_anchors = anchors.join(scores_by_anchor.hint("merge"), "vec_id")
            negatives = _best(
                grid.search(scored_anchors, self._negatives), self.n_negatives
            )

            triplets = negatives.join(
                positives.hint("merge"), ["anchor_id", "window"]
            ).selectExpr(
                "anchor_id",
                "positive_id",
                "rank",
                "vec_id AS negative_id",
                "positive_score",
                "score AS negative_score",
            )
            return materialize(triplets, "hard-negatives")

    def _positives(
        self, anchors: _QuantisedVectors, block: _QuantisedVectors
    ) -> _SearchResults:
        indices_by_label = dict(groups(block.labels))
        for label, anchor_indices in groups(anchors.labels):
            if label in indices_by_label:
                ids = block.ids[indices_by_label[label]]
                index = SortedLists(block.vectors[indices_by_label[label]])
                for anchor_id, anchor in zip(
                    anchors.ids[anchor_indices], anchors.vectors[anchor_indices]
                ):
                    window = ScoreWindow(*FULL_SCORE_RANGE, self.n_positives)
                    index.search(anchor, [window], ids != anchor_id)
                    yield anchor_id, 0, window, ids

    def _negatives(
        self, anchors: _QuantisedVectors, block: _QuantisedVectors
    ) -> _SearchResults:
        index = SortedLists(block.vectors)
        for anchor_id, label, anchor, scores in zip(*anchors):
            windows = list(map(self._window_below, scores.as_py()))
            index.search(anchor, windows, block.labels != label)
            yield from (
                (anchor_id, window_idx, window, block.ids)
                for window_idx, window in enumerate(windows)
            )

    def _window_below(self, score: int) -> ScoreWindow:
        return ScoreWindow(
            -(-self.min_percent * score // 100),
            self.max_percent * score // 100,
            self.n_negatives,
        )


class _Grid(NamedTuple):
    """Input rows and quantisation scale, tiled as ``n_blocks`` candidate blocks by ``n_lanes`` anchor partitions."""

    rows: DataFrame
    scale: int
    n_blocks: int
    n_lanes: int

    @classmethod
    def of(cls, rows: DataFrame, scale: int) -> _Grid:
        spark = rows.sparkSession
        n_rows, n_anchors, n_dims = rows.agg(
            F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))
        ).first()
        rows_per_task = max(1, task_bytes(spark) // (COMPONENT_BYTES * (n_dims or 1)))
        n_blocks = max(2, get_core_count(spark), math.ceil(n_rows / rows_per_task))
        return cls(rows, scale, n_blocks, max(1, math.ceil(n_anchors / rows_per_task)))

    def search(
        self,
        anchors: DataFrame,
        search_fn: Callable[[_QuantisedVectors, _QuantisedVectors], _SearchResults],
    ) -> DataFrame:
        """Apply ``search_fn`` to every (anchor partition, block) pair and return rows with ``RESULT_COLUMNS``."""
        rows, scale, n_blocks, n_anchor_partitions = self
        block, anchor_partition = (
            F.pmod(F.xxhash64("vec_id"), F.lit(count))
            for count in (n_blocks, n_anchor_partitions)
        )
        n_tiles = n_blocks * n_anchor_partitions
        anchor_tiles = F.sequence(
            anchor_partition * n_blocks, (anchor_partition + 1) * n_blocks - 1
        )
        candidate_tiles = F.sequence(block, F.lit(n_tiles - 1), F.lit(n_blocks))
        tiled = anchors.withColumn("tile", F.explode(anchor_tiles)).unionByName(
            rows.withColumns(
                {"is_anchor": F.lit(False), "tile": F.explode(candidate_tiles)}
            ),
            allowMissingColumns=True,
        )

        def search_tile(_: int, table: pa.Table) -> pa.Table:
            results = [np.zeros((len(RESULT_COLUMNS), 0), np.int64)]
            for anchor_id, window_idx, window, ids in search_fn(
                *_split_anchors_and_candidates(table, scale)
            ):
                results.append(
                    np.stack(
                        np.broadcast_arrays(
                            anchor_id, window_idx, ids[window.rows], window.scores
                        )
                    )
                )
            return pa.table(list(np.concatenate(results, axis=1)), names=RESULT_COLUMNS)

        return apply_to_tiles(
            tiled,
            n_tiles,
            search_tile,
            ", ".join(f"{name} bigint" for name in RESULT_COLUMNS),
        )


def _filter_valid_rows(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    require_columns(embeddings, ["vec_id", "label", "embedding"])
    anchor_flag = F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"), "label", "embedding", anchor_flag
    )
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return rows.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    )


def _has_duplicate_ids(rows: DataFrame) -> bool:
    return not rows.groupBy("vec_id").count().where("count > 1").isEmpty()


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    min_record = F.min(F.struct("label", "embedding", "is_anchor")).alias("least")
    return rows.groupBy("vec_id").agg(min_record).select("vec_id", "least.*")


def _best(candidates: DataFrame, k: int) -> DataFrame:
    window_spec = Window.partitionBy("anchor_id", "window").orderBy(
        F.desc("score"), "vec_id"
    )
    return candidates.withColumn("rank", F.row_number().over(window_spec)).where(
        F.col("rank") <= k
    )


def _split_anchors_and_candidates(
    tile: pa.Table, scale: int
) -> tuple[_QuantisedVectors, _QuantisedVectors]:
    """Split a tile into quantised anchors and candidates. Use int32 if all scores and thresholds fit, else int64."""
    tile = tile.sort_by("vec_id")
    lengths = to_vector(pc.list_value_length(tile["embedding"]))
    is_anchor = to_vector(tile["is_anchor"])
    vectors = np.zeros((len(tile), max(lengths.max(), 1)))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = to_vector(
        pc.list_flatten(tile["embedding"])
    )
    vectors = np.floor(scale * vectors)
    max_abs = np.abs(vectors).max(axis=0)
    score_bound = (
        (np.abs(vectors[is_anchor]) * max_abs).sum(axis=1).max(initial=max_abs.max())
    )
    if not score_bound < 2.0**63:
        raise ValueError(
            f"Components of up to {max_abs.max():g} after scaling give scores beyond 64 bits"
        )
    vectors = vectors.astype(np.int32 if score_bound < 2.0**31 else np.int64)
    ids = to_vector(tile["vec_id"])
    labels = to_vector(tile["label"].combine_chunks().dictionary_encode().indices)

    def select_rows(mask: np.ndarray) -> _QuantisedVectors:
        return _QuantisedVectors(
            ids[mask], labels[mask], vectors[mask], tile["positive_scores"].filter(mask)
        )

    return select_rows(is_anchor), select_rows(~is_anchor)
