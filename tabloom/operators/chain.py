"""Chains of named preprocessing steps: fitted on training rows, then applied, saved and loaded.

Steps that work value by value say which columns they need counted. One scan serves all such steps in a row.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NumericType, StringType

from tabloom.functions.columns import columns_of_type, require_columns
from tabloom.operators.encoding import OneHotEncoder, OrdinalEncoder
from tabloom.operators.preprocessing import (
    ValueCountsProvider,
    DropColumns,
    DropDuplicates,
    Imputer,
    StandardScaler,
    Step,
)
from tabloom.operators.value_counts import ValueCounts
from tabloom.runtime.frames import cached, create_local_dataframe
from tabloom.runtime.workspace import workspace
from tabloom.sources.snapshots import (
    find_latest_snapshot,
    read_snapshot,
    write_snapshot,
)

StepList = Mapping[str, Mapping[str, Any]] | Iterable[tuple[str, Mapping[str, Any]]]


@dataclass(frozen=True)
class TrainingTable:
    """What a step is fitted on: the previous step's output, its row key and its target, if any."""

    rows: DataFrame
    key: str
    target: str | None = None
    counts: ValueCounts | None = None

    def counted(self, columns: Sequence[str]) -> ValueCountsProvider | None:
        """The value counts of the rows, if they are known for all these columns."""
        return (
            self.counts.of
            if self.counts and self.counts.names >= set(columns)
            else None
        )

    def choose(
        self, columns: Sequence[str] | None, kind: type[DataType] = DataType
    ) -> list[str]:
        """The given columns, checked; by default all of a ``kind`` besides key and target."""
        if columns is None:
            return columns_of_type(self.rows, kind, [self.key, self.target])
        return require_columns(self.rows, columns)


StepFitter = Callable[..., Step]


class _StepKind(NamedTuple):
    fit: StepFitter
    counts: Callable[..., Sequence[str]] | None


_step_registry: dict[str, _StepKind] = {}


def register_step(
    name: str, counts: Callable[..., Sequence[str]] | None = None
) -> Callable[[StepFitter], StepFitter]:
    """Decorator that makes ``fit(table: TrainingTable, **options) -> Step`` available under ``name``.

    A step that only drops columns, or makes each value from the one in its place alone, can declare with
    ``counts(table, **options)`` the columns whose value counts it needs. It then finds them in ``table.counted``.
    """

    def register(fitter: StepFitter) -> StepFitter:
        _step_registry[name] = _StepKind(fitter, counts)
        return fitter

    return register


def _no_columns(table: TrainingTable, **options: object) -> list[str]:
    return []


def _columns_to_fill_by_count(
    table: TrainingTable,
    strategy: str = "most_frequent",
    columns: Sequence[str] | None = None,
    fallback: object = None,
) -> list[str]:
    return table.choose(columns) if strategy == "most_frequent" else []


def _columns_to_encode(
    table: TrainingTable, columns: Sequence[str] | None = None
) -> list[str]:
    return table.choose(columns, StringType)


@register_step("drop_columns", counts=_no_columns)
def _drop_columns(table: TrainingTable, columns: Sequence[str]) -> Step:
    return DropColumns(table.choose(columns))


@register_step("drop_duplicates")
def _drop_duplicates(table: TrainingTable) -> Step:
    return DropDuplicates(table.key)


@register_step("fill_missing", counts=_columns_to_fill_by_count)
def _fill_missing(
    table: TrainingTable,
    strategy: str = "most_frequent",
    columns: Sequence[str] | None = None,
    fallback: object = None,
) -> Step:
    columns = table.choose(
        columns, DataType if strategy == "most_frequent" else NumericType
    )
    return Imputer.fit(table.rows, columns, strategy, fallback, table.counted(columns))


@register_step("ordinal_encode", counts=_columns_to_encode)
def _ordinal_encode(table: TrainingTable, columns: Sequence[str] | None = None) -> Step:
    columns = _columns_to_encode(table, columns)
    return OrdinalEncoder.fit(table.rows, columns, table.counted(columns))


@register_step("one_hot_encode")
def _one_hot_encode(table: TrainingTable, columns: Sequence[str] | None = None) -> Step:
    return OneHotEncoder.fit(table.rows, table.choose(columns, StringType))


@register_step("standard_scale", counts=_no_columns)
def _standard_scale(table: TrainingTable, columns: Sequence[str] | None = None) -> Step:
    columns = table.choose(columns, NumericType)
    return StandardScaler.fit(table.rows, columns, table.counted(columns))


@dataclass(frozen=True)
class Chain(Step):
    """Fitted steps that run in order."""

    steps: list[Step]

    @classmethod
    def fit(cls, table: TrainingTable, steps: StepList) -> Chain:
        """Fit ``(name, options)`` steps in order, each on the output of the one before."""
        steps = list(steps.items() if isinstance(steps, Mapping) else steps)
        unknown = [name for name, _ in steps if name not in _step_registry]
        if unknown:
            raise ValueError(
                f"Unknown steps {unknown}; registered are {sorted(_step_registry)}"
            )
        fitted: list[Step] = []
        with workspace(
            table.rows.sparkSession, "value-counts"
        ) as tables, ExitStack() as caches:
            for position, (name, options) in enumerate(steps):
                if columns := _columns_to_count(table, steps[position:]):
                    table = dataclasses.replace(
                        table,
                        counts=ValueCounts.measure(table.rows, columns, tables.save),
                    )
                fitted.append(step := _step_registry[name].fit(table, **options))
                if position + 1 < len(steps):
                    rows = step.transform(table.rows)
                    # Removing rows takes a shuffle, which every later step would otherwise repeat.
                    rows = (
                        caches.enter_context(cached(rows))
                        if step.training_only
                        else rows
                    )
                    counts = (
                        table.counts.after(step.transform)
                        if table.counts and _step_registry[name].counts
                        else None
                    )
                    table = dataclasses.replace(table, rows=rows, counts=counts)
        return cls(fitted)

    def transform(self, frame: DataFrame, training: bool = False) -> DataFrame:
        """Apply the steps; those that remove rows apply to ``training`` rows only."""
        for step in self.steps:
            if training or not step.training_only:
                frame = step.transform(frame)
        return frame


def _columns_to_count(
    table: TrainingTable, steps: Sequence[tuple[str, Mapping[str, Any]]]
) -> list[str]:
    """If the first step lacks counts, those that it and the value-by-value steps right after it have declared."""
    in_a_row = takewhile(lambda step: _step_registry[step[0]].counts, steps)
    declared = [
        _step_registry[name].counts(table, **options) for name, options in in_a_row
    ]
    if not declared or not declared[0] or table.counted(declared[0]):
        return []
    return list(dict.fromkeys(name for columns in declared for name in columns))


def save_step(spark: SparkSession, step: Step, folder: str) -> None:
    """Save a fitted step, chain or regression model: its tables first, then a JSON manifest naming them."""

    def describe(value: object) -> dict:
        if isinstance(value, DataFrame):
            name = uuid.uuid4().hex
            value.write.parquet(f"{folder}/tables/{name}")
            return {"$table": name}
        if isinstance(value, Step) and dataclasses.is_dataclass(value):
            fields = {
                field.name: getattr(value, field.name)
                for field in dataclasses.fields(value)
            }
            return {"$step": type(value).__name__, **fields}
        raise TypeError(f"Cannot save a {type(value).__name__}")

    manifest = json.dumps(step, default=describe)
    write_snapshot(
        create_local_dataframe(spark, [(manifest,)], "manifest string"),
        f"{folder}/manifest",
    )


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Whether a save to the folder has been completed."""
    return find_latest_snapshot(spark, f"{folder}/manifest") is not None


def load_step(spark: SparkSession, folder: str) -> Step:
    """What :func:`save_step` last saved in the folder."""
    step_classes = {
        step_class.__name__: step_class for step_class in Step.__subclasses__()
    }

    def restore(members: dict) -> object:
        if "$table" in members:
            return spark.read.parquet(f"{folder}/tables/{members['$table']}")
        if "$step" in members:
            return step_classes[members.pop("$step")](**members)
        return members

    return json.loads(
        read_snapshot(spark, f"{folder}/manifest").first().manifest, object_hook=restore
    )
