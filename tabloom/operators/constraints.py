"""Database constraints for tables that do not enforce them: checks, referential integrity and cascading deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import column, require_columns
from tabloom.operators.cells import nan_to_null, union_by_name


def count_violations(
    frame: DataFrame,
    key: str,
    not_null: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
    unique: Sequence[str] = (),
) -> DataFrame:
    """Return the number of violating rows and their smallest key for each rule and column.

    Row-level rules share one scan. Every row with a duplicated non-null value violates ``unique``.
    """
    max_length = max_length or {}
    if not require_columns(frame, [*not_null, *max_length, *unique]):
        raise ValueError("No constraint to check")
    rows = nan_to_null(frame)
    first_key_name = f"first_{key}"

    def build_summary(rule: str, name: str, count: Column, first_key: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(name).alias("column_name"),
            count.alias("n_violations"),
            first_key.alias(first_key_name),
        )

    checks = [("not_null", name, column(name).isNull()) for name in not_null]
    checks += [
        ("max_length", name, F.length(column(name)) > limit)
        for name, limit in max_length.items()
    ]
    summaries = [
        build_summary(
            rule,
            name,
            F.count_if(is_violation),
            F.min(F.when(is_violation, column(key))),
        )
        for rule, name, is_violation in checks
    ]
    results = (
        [rows.agg(F.array(*summaries).alias("findings")).select(F.inline("findings"))]
        if checks
        else []
    )
    for name in unique:
        by_value = rows.where(column(name).isNotNull()).groupBy(
            column(name).alias("value")
        )
        duplicates = by_value.agg(
            F.count("*").alias("n"), F.min(key).alias(first_key_name)
        ).where("n > 1")
        summary = build_summary(
            "unique", name, F.coalesce(F.sum("n"), F.lit(0)), F.min(first_key_name)
        )
        results.append(duplicates.agg(summary.alias("finding")).select("finding.*"))
    return union_by_name(results)


def find_unmatched_keys(
    parent: DataFrame, child: DataFrame, parent_key: str, child_key: str
) -> DataFrame:
    """Return keys found on only one side of a one-to-one relationship, as 'orphan_child' or 'missing_child'."""
    parents = parent.select(parent_key, F.lit(True).alias("has_parent"))
    children = child.select(
        F.col(child_key).alias(parent_key), F.lit(True).alias("has_child")
    ).dropna()
    problem = F.when(F.col("has_parent"), "missing_child").otherwise("orphan_child")
    unmatched = parents.join(children, parent_key, "full").where(
        "has_parent IS NULL OR has_child IS NULL"
    )
    return unmatched.select(parent_key, problem.alias("problem"))


def cascade_delete(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str,
    child_key: str,
    condition: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return both tables after removing the parent rows that match ``condition`` and their child rows."""
    deleted_keys = parent.where(condition).select(F.col(parent_key).alias(child_key))
    remaining_children = child.join(deleted_keys, child_key, "left_anti").select(
        *child.columns
    )
    return parent.where(~condition.eqNullSafe(True)), remaining_children
