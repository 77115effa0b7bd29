"""Decision trees, random forests (Breiman, 2001) and extremely randomised trees (Geurts et al., 2006)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.models.base import OUT_OF_FOLD_COLUMNS, Classifier, fold_jobs
from tabloom.models.examples import NO_FOLD, Examples
from tabloom.models.trees.binning import DEFAULT_BINS, BinnedBlock, BinMapper
from tabloom.models.trees.forest_growth import ForestBuilder, TreeParams
from tabloom.models.trees.forest_model import (
    ForestModel,
    materialise_tree_group,
    sum_votes,
    normalise_votes,
)
from tabloom.models.trees.forest_training import Trunks, leaf_votes, grow_trunk_groups
from tabloom.models.trees.nodes import LEAF, Trees
from tabloom.operators.cells import union_by_name
from tabloom.runtime.frames import cached
from tabloom.runtime.tasks import to_arrow
from tabloom.runtime.workspace import materialize, workspace

CRITERIA = ("gini", "entropy")
VOTE_KEY_COLUMNS = ["candidate", "fold", "key", "label"]
VOTE_SCHEMA = "candidate int, fold int, key bigint, label int, votes array<double>"


@dataclass(frozen=True)
class ClassificationTrees(Classifier):
    """Base class with the hyperparameters shared by tree classifiers. ``max_depth=None`` means unlimited depth."""

    n_estimators: int = 100
    criterion: str = "gini"
    max_depth: int | None = None
    min_samples_leaf: int = 1
    balanced: bool = False
    max_bins: int = DEFAULT_BINS
    seed: int = 42

    bootstrap: ClassVar[bool] = False
    random_cuts: ClassVar[bool] = False
    all_features: ClassVar[bool] = False

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"Unknown criterion {self.criterion!r}; choose from {CRITERIA}"
            )
        if (
            min(
                self.n_estimators,
                self.min_samples_leaf,
                1 if self.max_depth is None else self.max_depth,
            )
            < 1
        ):
            raise ValueError(
                "n_estimators, min_samples_leaf and max_depth must be positive"
            )

    def fit(self, train: Examples) -> ForestModel:
        bin_mapper = self._coding(train)
        params = self._rule(train, bin_mapper, NO_FOLD)
        with cached(bin_mapper.with_codes(train.rows)) as binned_df:
            groups = [
                materialise_tree_group(trunks, binned_df, params)
                for _, trunks in grow_trunk_groups(
                    train, binned_df, bin_mapper, [params]
                )
            ]
        return ForestModel(train, bin_mapper, params, groups)

    @classmethod
    def out_of_fold(cls, candidates: Sequence[Self], train: Examples) -> DataFrame:
        """Compute out-of-fold predictions, sharing passes and shuffles across all fits.

        Branches score the held-out rows in the task that grew them. Candidates that differ only in tree count or
        depth are derived by truncating a single trained forest.
        """
        if len({(type(candidate), candidate.max_bins) for candidate in candidates}) > 1:
            return super().out_of_fold(candidates, train)
        candidate_groups = _group_nested_candidates(candidates)
        n_classes = len(train.classes)
        bin_mapper = candidates[0]._coding(train)
        jobs = fold_jobs(candidate_groups, train)
        fit_params = [
            candidate_groups[group_id].largest._rule(train, bin_mapper, fold)
            for group_id, fold in jobs
        ]
        binned_df = bin_mapper.with_codes(train.rows)
        with workspace(binned_df.sparkSession, "forest-votes") as tables, cached(
            binned_df
        ):
            partial_votes = []
            for fit_ids, trunks in grow_trunk_groups(
                train, binned_df, bin_mapper, fit_params
            ):
                votes = _held_out_votes(
                    trunks,
                    binned_df,
                    [candidate_groups[jobs[fit_id][0]] for fit_id in fit_ids],
                )
                partial_votes.append(
                    tables.save(
                        votes.groupBy(*VOTE_KEY_COLUMNS).agg(sum_votes(n_classes))
                    )
                )
            total_votes = (
                union_by_name(partial_votes)
                .groupBy(*VOTE_KEY_COLUMNS)
                .agg(sum_votes(n_classes))
            )
            return materialize(
                normalise_votes(total_votes, n_classes).select(*OUT_OF_FOLD_COLUMNS),
                "forest-scores",
            )

    @property
    def depth_limit(self) -> float:
        return self.max_depth or math.inf

    def _coding(self, train: Examples) -> BinMapper:
        return (
            BinMapper.raw(train)
            if self.random_cuts
            else BinMapper.by_quantile(train, self.max_bins)
        )

    def _rule(
        self, train: Examples, bin_mapper: BinMapper, held_out_fold: int
    ) -> TreeParams:
        return TreeParams(
            n_trees=self.n_estimators,
            criterion=self.criterion,
            max_depth=self.depth_limit,
            min_leaf=self.min_samples_leaf,
            n_candidates=train.width if self.all_features else math.isqrt(train.width),
            n_bins=2 if self.random_cuts else int(bin_mapper.cut_counts.max()) + 1,
            random_cuts=self.random_cuts,
            bootstrap=self.bootstrap,
            class_weights=train.class_weights(self.balanced, held_out_fold),
            held_out=held_out_fold,
            seed=self.seed,
        )


class _CandidateGroup(NamedTuple):
    """Candidates, keyed by index, whose forests are all contained in the forest trained with ``largest``."""

    largest: ClassificationTrees
    members: dict[int, ClassificationTrees]

    def cut(
        self, builder: ForestBuilder, params: TreeParams
    ) -> Iterator[tuple[int, Trees]]:
        """Yield each candidate's index and the builder's trees truncated to that candidate's tree count and depth."""
        for candidate_id, candidate in self.members.items():
            yield candidate_id, builder.cut_to(
                candidate.n_estimators - params.first_tree, candidate.depth_limit
            )


def _held_out_votes(
    trunks: Trunks, binned_df: DataFrame, candidate_groups: Sequence[_CandidateGroup]
) -> DataFrame:
    """Return one tree group's trunk and branch votes as ``VOTE_SCHEMA`` rows, given each fit's candidate group."""
    n_classes = len(trunks.rules[0].class_weights)

    def filter_held_out(block: BinnedBlock, fit_id: int) -> BinnedBlock:
        return BinnedBlock(
            *(values[block.folds == trunks.rules[fit_id].held_out] for values in block)
        )

    def to_vote_batch(
        candidate_id: int, rows: BinnedBlock, votes: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            np.full_like(rows.folds, candidate_id),
            rows.folds,
            rows.keys,
            rows.labels,
        ]
        return pa.record_batch(
            [*columns, to_arrow(votes[:, :n_classes])],
            names=[*VOTE_KEY_COLUMNS, "votes"],
        )

    def compute_branch_votes(
        tile_id: int, branches: ForestBuilder, block: BinnedBlock
    ) -> pa.Table:
        fit_id = trunks.tiles[tile_id].fit
        rows = filter_held_out(block, fit_id)
        forests = candidate_groups[fit_id].cut(branches, trunks.rules[fit_id])
        return pa.Table.from_batches(
            [
                to_vote_batch(
                    i, rows, trunks.branch_votes(tile_id, trees, rows.keys, rows.codes)
                )
                for i, trees in forests
            ]
        )

    def compute_trunk_votes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in map(trunks.coding.read_block, filter(len, batches)):
            for fit_id, (params, builder) in enumerate(
                zip(trunks.rules, trunks.groves)
            ):
                rows = filter_held_out(block, fit_id)
                roots = np.arange(params.n_trees)
                for candidate_id, trees in candidate_groups[fit_id].cut(
                    builder, params
                ):
                    if trees.value[trees.feature == LEAF].any():
                        leaves = trees.leaves(rows.codes, roots)
                        yield to_vote_batch(
                            candidate_id,
                            rows,
                            leaf_votes(params, trees, leaves, roots, rows.keys),
                        )

    return trunks.grow_branches(binned_df, compute_branch_votes, VOTE_SCHEMA).union(
        binned_df.mapInArrow(compute_trunk_votes, VOTE_SCHEMA)
    )


def _group_nested_candidates(
    candidates: Sequence[ClassificationTrees],
) -> list[_CandidateGroup]:
    """Group candidates by all hyperparameters except tree count and depth."""
    by_params: dict[ClassificationTrees, dict[int, ClassificationTrees]] = {}
    for candidate_id, candidate in enumerate(candidates):
        by_params.setdefault(replace(candidate, n_estimators=1, max_depth=None), {})[
            candidate_id
        ] = candidate
    candidate_groups = []
    for members in by_params.values():
        deepest = max(members.values(), key=lambda member: member.depth_limit)
        max_trees = max(member.n_estimators for member in members.values())
        candidate_groups.append(
            _CandidateGroup(replace(deepest, n_estimators=max_trees), members)
        )
    return candidate_groups


@dataclass(frozen=True)
class DecisionTree(ClassificationTrees):
    """A single greedy tree that considers every feature at each node."""

    n_estimators: int = 1
    all_features: ClassVar[bool] = True


@dataclass(frozen=True)
class RandomForest(ClassificationTrees):
    """Trees trained on bootstrap samples. Each node considers sqrt(n_features) of its non-constant features."""

    bootstrap: ClassVar[bool] = True


@dataclass(frozen=True)
class ExtraTrees(ClassificationTrees):
    """Trees trained on all rows with random split thresholds.

    Each candidate feature gets one threshold, drawn uniformly between its minimum and maximum in the node.
    """

    random_cuts: ClassVar[bool] = True
