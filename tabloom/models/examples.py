"""Labelled examples in the common input format for all classifiers."""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import (
    column,
    collection_literal,
    data_columns,
    require_columns,
)
from tabloom.operators.cells import filter_finite_rows
from tabloom.operators.splits import DEFAULT_SEED, split_at_random, with_folds
from tabloom.runtime.frames import cached, collect_at_most, spread
from tabloom.runtime.session import task_bytes
from tabloom.runtime.tasks import to_matrix

MAX_CLASSES = 1000
TYPICAL_ROWS = 101
# Per-row task memory in addition to the features: key, label, scores and indices.
ROW_OVERHEAD_BYTES = 128
# Rows have fold 0 until folds are assigned, and a fit that holds out NO_FOLD trains on all rows.
NO_FOLD = -1


@dataclass(frozen=True)
class Examples:
    """``rows`` has a unique bigint ``key``, a ``label`` indexing ``classes``, ``features`` and a ``fold``."""

    rows: DataFrame
    classes: tuple
    class_type: str
    feature_names: tuple[str, ...]
    n_folds: int = 1

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.feature_names)

    @cached_property
    def sizes(self) -> np.ndarray:
        """Row counts by fold and class."""
        counts = np.zeros((self.n_folds, len(self.classes)), dtype=np.int64)
        for fold, label, count in self.rows.groupBy("fold", "label").count().collect():
            counts[fold, label] = count
        return counts

    @cached_property
    def typical_rows(self) -> np.ndarray:
        """The features of a small hash-based sample, used only to centre the data in a way robust to outliers."""
        sample = (
            self.rows.orderBy(F.hash("key"), "key")
            .limit(TYPICAL_ROWS)
            .select("features")
            .toArrow()
        )
        if not len(sample):
            raise ValueError("No row is left to train on")
        return to_matrix(sample["features"]).astype(np.float64)

    @property
    def n_rows(self) -> int:
        return int(self.sizes.sum())

    def fingerprint(self) -> str:
        """Return the row count and a checksum of the keys, labels and features, independent of row order."""
        (digest,) = self.rows.agg(
            F.hex(F.bit_xor(F.xxhash64("key", "label", "features")))
        ).first()
        return f"{self.n_rows} rows with digest {digest}"

    def class_sizes(self, held_out: int = NO_FOLD) -> np.ndarray:
        """Return the number of training rows per class, excluding the held-out fold."""
        counts = self.sizes[np.arange(self.n_folds) != held_out].sum(axis=0)
        if not counts.any():
            raise ValueError("No row is left to train on")
        return counts

    def class_weights(self, balanced: bool, held_out: int = NO_FOLD) -> np.ndarray:
        """Return each class's sample weight: 1, or if ``balanced``, scaled so non-empty classes have equal totals."""
        counts = self.class_sizes(held_out)
        if not balanced:
            return np.ones(len(counts))
        return counts.sum() / (np.count_nonzero(counts) * np.maximum(counts, 1))

    def class_name(self, class_index: Column) -> Column:
        """Map a class index back to its original label value."""
        return collection_literal(list(self.classes), f"array<{self.class_type}>")[
            class_index
        ]

    def where(self, condition: Column | str) -> Examples:
        """Filter the examples by a condition."""
        return dataclasses.replace(self, rows=self.rows.where(condition))

    def with_holdout(
        self,
        test_fraction: float = 0.2,
        stratified: bool = True,
        seed: int = DEFAULT_SEED,
    ) -> Examples:
        """Add an ``is_test`` column that marks a random train/test split."""
        split_df = split_at_random(
            self.rows, "key", test_fraction, "label" if stratified else None, seed
        )
        return dataclasses.replace(self, rows=split_df)

    def with_folds(self, n_folds: int = 5, seed: int | None = DEFAULT_SEED) -> Examples:
        """Assign rows to stratified folds: shuffled, or in key order if ``seed`` is None."""
        folds_df = with_folds(self.rows, "key", "label", n_folds, seed)
        return dataclasses.replace(self, rows=folds_df, n_folds=n_folds)

    def rows_per_task(self, bytes_per_value: int, extra_bytes: int = 0) -> int:
        """Return the number of rows that fit in one task's memory budget."""
        row_bytes = self.width * bytes_per_value + extra_bytes + ROW_OVERHEAD_BYTES
        return max(1, task_bytes(self.rows.sparkSession) // row_bytes)

    def partitions_for(self, values_per_task: int) -> int:
        """Return the partition count that gives each task about ``values_per_task`` feature values."""
        return max(1, math.ceil(self.n_rows * self.width / values_per_task))


@dataclass(frozen=True)
class LabelledTable:
    """A training table with a ``target`` column and a unique integer ``key``.

    ``features`` names numeric columns (by default all except target and key) or one array column without
    missing values. ``classes`` defaults to the target's sorted distinct values.
    """

    table: DataFrame
    target: str
    key: str
    features: Sequence[str] | str | None = None
    classes: Sequence | None = None

    @contextmanager
    def examples(self) -> Iterator[Examples]:
        """Yield the rows that have a target and all features, cached for the duration of the context."""
        df, feature_cols = self.table, None
        if isinstance(self.features, str):
            vector = column(self.features)
        else:
            feature_cols = require_columns(
                df, self.features or data_columns(df, self.key, self.target)
            )
            df = filter_finite_rows(df, feature_cols)
            vector = F.array(*map(column, feature_cols)).cast("array<double>")
        selected_df = df.select(
            column(self.key).cast("bigint"), column(self.target), vector
        )
        with cached(
            spread(selected_df.toDF("key", "target", "features").dropna(), "key")
        ) as valid_df:
            classes, n_features = self._classes_and_width(valid_df)
            class_type = dict(valid_df.dtypes)["target"]
            label = (
                F.array_position(
                    collection_literal(list(classes), f"array<{class_type}>"),
                    F.col("target"),
                )
                - 1
            )
            encoded_df = valid_df.withColumns(
                {"label": label.cast("int"), "fold": F.lit(0)}
            ).drop("target")
            yield Examples(
                encoded_df,
                classes,
                class_type,
                tuple(feature_cols or map(str, range(n_features))),
            )

    def _classes_and_width(self, df: DataFrame) -> tuple[tuple, int]:
        distinct_df = df.select("target", F.array_size("features")).distinct()
        target_width_pairs = collect_at_most(distinct_df, MAX_CLASSES, "classes")
        targets = {target for target, _ in target_width_pairs}
        widths = {width for _, width in target_width_pairs}
        classes = tuple(self.classes or sorted(targets))
        if len(widths) != 1:
            raise ValueError(
                f"Examples with one number of features are needed, found {sorted(widths)}"
            )
        if not targets <= set(classes):
            raise ValueError(
                f"Labels {sorted(targets - set(classes))} are not among the classes"
            )
        return classes, widths.pop()
