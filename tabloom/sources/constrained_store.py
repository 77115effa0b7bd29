"""Stored tables that enforce not-null, length, primary-key and foreign-key constraints on every write.

Parquet does not enforce constraints. Table definitions are persisted in the store's directory, so they apply to
every client that opens the store. A store supports one writer at a time.

Deletes are merge-on-read and rewrite no data files. Each delete writes one snapshot with the locations of the deleted
rows in all affected tables, and reads filter those rows out. Only complete snapshots are applied, so a delete is
atomic across tables.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from graphlib import TopologicalSorter
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabloom.functions.columns import column, columns_of_type, require_columns
from tabloom.operators.cells import union_by_name
from tabloom.operators.joins import broadcast_if_small
from tabloom.runtime.storage import SharedPath
from tabloom.runtime.workspace import Workspace, materialize, workspace
from tabloom.sources.snapshots import iter_complete_snapshots, write_snapshot
from tabloom.sources.warehouse import Warehouse

DEFINITIONS = "definitions"
DELETIONS = "deletions"
ROW_LOCATION_COLUMNS = ["_file", "_row"]
QUARANTINE_SUFFIX = "_refused"
STORED = "stored"


@dataclass(frozen=True)
class TableDefinition:
    """SQL column definitions (with optional defaults) and constraints. ``references`` maps foreign keys to tables.

    Foreign keys in ``on_delete_cascade`` act as ON DELETE CASCADE. All others block deletion of the parent row.
    """

    columns: Mapping[str, str]
    primary_key: str
    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)
    on_delete_cascade: Sequence[str] = ()

    def __post_init__(self) -> None:
        if non_fk_cols := set(self.on_delete_cascade) - set(self.references):
            raise ValueError(f"Only references can cascade, not {sorted(non_fk_cols)}")

    @property
    def constrained_columns(self) -> set[str]:
        return {self.primary_key, *self.not_null, *self.max_length, *self.references}


class ConstrainedStore:
    """The constrained tables in one directory, each with a quarantine table for rejected rows."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._warehouse = Warehouse(spark, base_dir)
        self._definitions: dict[str, TableDefinition] = {}
        for file_name in SharedPath(spark, f"{base_dir}/{DEFINITIONS}").child_names():
            (definition_json,) = spark.read.text(
                f"{base_dir}/{DEFINITIONS}/{file_name}"
            ).first()
            self._open(
                file_name.removesuffix(".json"),
                TableDefinition(**json.loads(definition_json)),
            )

    def create_table(self, name: str, definition: TableDefinition) -> None:
        """Create the table if it does not exist. An existing table keeps its definition."""
        if name in self._definitions:
            return
        constrained_cols = definition.constrained_columns
        parent_tables = set(definition.references.values())
        if unknown := (constrained_cols - set(definition.columns)) | (
            parent_tables - set(self._definitions)
        ):
            raise ValueError(
                f"The constraints of {name} name unknown columns or tables: {sorted(unknown)}"
            )
        self._open(name, definition)
        path = SharedPath(
            self._warehouse.spark, f"{self._warehouse.folder}/{DEFINITIONS}/{name}.json"
        )
        path.create(json.dumps(dataclasses.asdict(definition)).encode())

    def table(self, name: str) -> DataFrame:
        """Return the table's current rows. Do not read its files directly, as they still contain deleted rows."""
        return self._placed_rows(name).drop(*ROW_LOCATION_COLUMNS)

    def refused(self, name: str) -> DataFrame:
        """Return the table's quarantined rows with their rejection ``reason``."""
        return self._warehouse.table(name + QUARANTINE_SUFFIX)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Append valid rows, quarantine the rest, and return each row's key and ``status``.

        The status is the first match among 'not_null' (NaN counts as null), 'too_long', 'duplicate_key',
        'no_parent' and 'stored'. If several valid rows share a new key, one is stored and the rest are rejected as
        duplicates. Defaults apply only to columns missing from ``df``, which must include all constrained columns.
        """
        target_df = self._warehouse.table(name)
        definition = self._definitions[name]
        dtypes = dict(target_df.dtypes)
        require_columns(df, definition.constrained_columns)
        cast_cols = [
            column(c).cast(dtypes[c]).alias(c)
            for c in require_columns(target_df, df.columns)
        ]
        with workspace(df.sparkSession, "constraints") as scratch:
            checked_df = self._with_reason(df.select(*cast_cols), name)
            validated_df = scratch.save(
                _reject_duplicate_keys(checked_df, definition.primary_key, scratch)
            )
            rejected_df = validated_df.where("_reason IS NOT NULL").withColumnRenamed(
                "_reason", "reason"
            )
            self._warehouse.append(name + QUARANTINE_SUFFIX, rejected_df)
            self._warehouse.append(
                name, validated_df.where("_reason IS NULL").drop("_reason")
            )
            status = F.coalesce("_reason", F.lit(STORED)).alias("status")
            return materialize(
                validated_df.select(column(definition.primary_key), status),
                "write-outcomes",
            )

    def delete(self, name: str, condition: Column | str) -> dict[str, DataFrame]:
        """Delete the rows matching ``condition`` and cascade the delete to dependent rows.

        Returns the deleted keys of this table and each descendant table. Nothing is deleted if any remaining row
        would be orphaned. Deleted keys can be reused by later writes, and deletes are idempotent.
        """
        spark = self._warehouse.spark
        parent_tables = {
            table: definition.references.values()
            for table, definition in self._definitions.items()
        }
        with workspace(spark, "deletion") as scratch:
            to_delete = {
                name: scratch.save(
                    self._keys_and_places(
                        name, self._placed_rows(name).where(condition)
                    )
                )
            }
            for table in TopologicalSorter(parent_tables).static_order():
                if to_delete.keys() & parent_tables[table]:
                    to_delete[table] = self._dependants(table, to_delete, scratch)
            deleted_keys = {
                table: materialize(df.drop(*ROW_LOCATION_COLUMNS), "deleted-keys")
                for table, df in to_delete.items()
            }
            if not to_delete[name].isEmpty():
                locations_df = union_by_name(
                    df.select(F.lit(table).alias("_table"), *ROW_LOCATION_COLUMNS)
                    for table, df in to_delete.items()
                )
                write_snapshot(locations_df, f"{self._warehouse.folder}/{DELETIONS}")
        return deleted_keys

    def _placed_rows(self, name: str) -> DataFrame:
        """Return the non-deleted rows with their file name and row index."""
        spark = self._warehouse.spark
        df = self._warehouse.table(name).selectExpr(
            "*", "_metadata.file_name _file", "_metadata.row_index _row"
        )
        if deletion_paths := list(
            iter_complete_snapshots(spark, f"{self._warehouse.folder}/{DELETIONS}")
        ):
            deleted_df = (
                spark.read.parquet(*deletion_paths)
                .where(F.col("_table") == name)
                .select(*ROW_LOCATION_COLUMNS)
            )
            df = df.join(
                broadcast_if_small(deleted_df), ROW_LOCATION_COLUMNS, "left_anti"
            )
        return df

    def _keys_and_places(
        self, name: str, df: DataFrame, *extra_cols: Column
    ) -> DataFrame:
        return df.select(
            column(self._definitions[name].primary_key),
            *ROW_LOCATION_COLUMNS,
            *extra_cols,
        )

    def _dependants(
        self, name: str, to_delete: Mapping[str, DataFrame], scratch: Workspace
    ) -> DataFrame:
        """Return the rows that reference rows being deleted. Each must do so via at least one cascading foreign key."""
        definition = self._definitions[name]
        df = self._placed_rows(name)
        fk_matches = {}
        for i, (fk_col, parent_table) in enumerate(definition.references.items()):
            if parent_table in to_delete:
                keys_df = broadcast_if_small(
                    to_delete[parent_table]
                    .drop(*ROW_LOCATION_COLUMNS)
                    .toDF(f"_doomed_{i}")
                )
                df = df.join(keys_df, column(fk_col) == F.col(f"_doomed_{i}"), "left")
                fk_matches[fk_col] = F.col(f"_doomed_{i}").isNotNull()
        cascades = _any_of(
            [
                is_match
                for c, is_match in fk_matches.items()
                if c in definition.on_delete_cascade
            ]
        ).alias("_cascades")
        matched_df = scratch.save(
            self._keys_and_places(
                name, df.where(_any_of(list(fk_matches.values()))), cascades
            )
        )
        if not matched_df.where("NOT _cascades").isEmpty():
            raise ValueError(
                f"Nothing was deleted, because rows of {name} would lose what they refer to"
            )
        return matched_df.drop("_cascades")

    def _open(self, name: str, definition: TableDefinition) -> None:
        self._warehouse.create_table(name, definition.columns)
        self._warehouse.create_table(
            name + QUARANTINE_SUFFIX, {**definition.columns, "reason": "STRING"}
        )
        self._definitions[name] = definition

    def _with_reason(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's first constraint violation as ``_reason``, based on the tables' state before this write."""
        definition = self._definitions[name]
        float_cols = columns_of_type(df, DoubleType | FloatType)
        required_cols = [definition.primary_key, *definition.not_null]
        null_checks = [column(c).isNull() for c in required_cols] + [
            F.isnan(column(c)) for c in required_cols if c in float_cols
        ]
        length_checks = [
            F.length(column(c)) > limit for c, limit in definition.max_length.items()
        ]

        joined_df, key_exists_or_null = df, []
        for i, (key_col, table) in enumerate(
            [(definition.primary_key, name), *definition.references.items()]
        ):
            existing_keys_df = self.table(table).select(
                column(self._definitions[table].primary_key).alias(f"_held_{i}")
            )
            # Force a sort-merge join: stored keys compress so well that Spark would try to broadcast millions of them.
            joined_df = joined_df.join(
                existing_keys_df.hint("merge"),
                column(key_col) == F.col(f"_held_{i}"),
                "left",
            )
            key_exists_or_null.append(
                column(key_col).isNull() | F.col(f"_held_{i}").isNotNull()
            )
        reason = (
            F.when(_any_of(null_checks), "not_null")
            .when(_any_of(length_checks), "too_long")
            .when(key_exists_or_null[0], "duplicate_key")
            .when(
                _any_of([~has_parent for has_parent in key_exists_or_null[1:]]),
                "no_parent",
            )
        )
        return joined_df.select(*map(column, df.columns), reason.alias("_reason"))


def _reject_duplicate_keys(
    checked_df: DataFrame, key_col: str, scratch: Workspace
) -> DataFrame:
    """Reject all but the first valid row per key, without shuffling all of a key's rows to one partition."""
    indexed_df = scratch.save(
        checked_df.withColumn("_place", F.monotonically_increasing_id())
    )
    valid_by_key = indexed_df.where("_reason IS NULL").groupBy(
        column(key_col).alias("_key")
    )
    duplicates_df = valid_by_key.agg(
        F.min("_place").alias("_first"), F.count("*").alias("_claims")
    ).where("_claims > 1")
    reason = F.coalesce(
        "_reason", F.when(F.col("_place") > F.col("_first"), "duplicate_key")
    )
    joined_df = indexed_df.join(
        broadcast_if_small(scratch.save(duplicates_df)),
        column(key_col) == F.col("_key"),
        "left",
    )
    return joined_df.withColumn("_reason", reason).drop(
        "_place", *duplicates_df.columns
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
