"""A fitted forest, stored as tables because the size of unpruned trees scales with the data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.functions.arrays import array_sum, first_greatest
from tabloom.models.base import Model
from tabloom.models.examples import Examples
from tabloom.models.trees.binning import BinnedBlock, BinMapper
from tabloom.models.trees.explanations import (
    NODE_SCHEMA,
    importance_table,
    node_paths,
    node_rows,
)
from tabloom.models.trees.forest_growth import ForestBuilder, TreeParams, batch_trees
from tabloom.models.trees.forest_training import Trunks, leaf_votes
from tabloom.models.trees.nodes import Trees
from tabloom.operators.cells import union_by_name
from tabloom.operators.metrics import accuracy
from tabloom.runtime.frames import cached, create_local_dataframe
from tabloom.runtime.session import broadcast_bytes
from tabloom.runtime.tasks import pack, to_arrow, to_vector, unpack, with_batch_columns
from tabloom.runtime.tiling import apply_to_pairings
from tabloom.runtime.workspace import materialize, workspace

# A group's table has one row per tile, plus a row with this sentinel ID whose ``trees`` column holds the trunks.
TRUNK_TILE_ID = -1
GROUP_SCHEMA = "tile bigint, trees binary, gains map<int, double>, grove binary"


def materialise_tree_group(
    trunks: Trunks, binned_df: DataFrame, forest_params: TreeParams
) -> DataFrame:
    """Grow a tree group's branches and store them with its trunks. A single-tree fit stores its builder in ``grove``."""

    def get_nonzero_gains(builder: ForestBuilder) -> list[tuple[int, float]]:
        return [
            (feature, builder.gains[feature])
            for feature in np.flatnonzero(builder.gains).tolist()
        ]

    def serialise_tile(
        tile_id: int, branches: ForestBuilder, _: BinnedBlock
    ) -> pa.Table:
        row = (
            tile_id,
            pack(branches.trees),
            get_nonzero_gains(branches),
            pack(branches) if forest_params.n_trees == 1 else None,
        )
        return pa.table([[value] for value in row], schema=arrow_schema)

    arrow_schema = to_arrow_schema(StructType.fromDDL(GROUP_SCHEMA))
    trunks_df = create_local_dataframe(
        binned_df.sparkSession,
        [(TRUNK_TILE_ID, pack(trunks), get_nonzero_gains(trunks.groves[0]), None)],
        GROUP_SCHEMA,
    )
    group_df = trunks.grow_branches(binned_df, serialise_tile, GROUP_SCHEMA).union(
        trunks_df
    )
    return materialize(group_df.hint("rebalance"), "forest")


def sum_votes(length: int) -> Column:
    """Return an aggregate expression for the element-wise sum of ``votes``."""
    return F.array(
        *[F.expr(f"sum(votes[{position}])") for position in range(length)]
    ).alias("votes")


def normalise_votes(votes_df: DataFrame, n_classes: int) -> DataFrame:
    """Convert votes to probabilities and a prediction. With no votes (e.g. all bootstraps empty), all classes tie."""
    votes = F.slice("votes", 1, n_classes)
    total = F.col("_total")
    probabilities = F.transform(
        votes, lambda count: F.when(total > 0, count / total).otherwise(1 / n_classes)
    )
    scored_df = (
        votes_df.withColumn("_total", array_sum(votes))
        .withColumn("probability", probabilities)
        .drop("_total")
    )
    return scored_df.withColumn("prediction", first_greatest(F.col("probability")))


@dataclass(frozen=True)
class ForestModel(Model):
    """A fitted forest with one ``GROUP_SCHEMA`` table per tree group.

    Scoring also adds ``oob_trees`` and ``oob_prediction``: the count and the prediction of the trees
    that would not have sampled the row. For training rows, this is an out-of-bag estimate.
    """

    train: Examples
    coding: BinMapper
    rule: TreeParams
    groups: Sequence[DataFrame]
    compares_only: ClassVar[bool] = True

    @cached_property
    def _sizes(self) -> list[int]:
        """The serialised size of each group's trees, in bytes."""
        groups_df = union_by_name(
            group.withColumn("number", F.lit(index))
            for index, group in enumerate(self.groups)
        )
        return [
            size
            for _, size in sorted(
                groups_df.groupBy("number").agg(F.sum(F.length("trees"))).collect()
            )
        ]

    def score(self, rows: DataFrame) -> DataFrame:
        n_classes = len(self.train.classes)
        if sum(self._sizes) <= broadcast_bytes(rows.sparkSession):
            votes_df = _with_votes(
                rows, self.coding, list(map(_load_full_trees, self.groups))
            )
        else:
            votes_df = rows.drop("features").join(
                self._votes_by_group(rows.select("key", "features")), "key"
            )
        oob_trees = F.element_at("votes", -1).cast("int")
        oob_prediction = F.when(
            oob_trees > 0, first_greatest(F.slice("votes", n_classes + 1, n_classes))
        )
        scored_df = normalise_votes(votes_df, n_classes)
        return scored_df.withColumns(
            {"oob_trees": oob_trees, "oob_prediction": oob_prediction}
        ).drop("votes")

    def importances(self) -> DataFrame:
        """Return the :func:`importance_table`. Gains are summed as decimals so the result is order-independent."""
        by_feature = (
            union_by_name(self.groups).select(F.explode("gains")).groupBy("key")
        )
        gains = np.zeros(self.train.width)
        for feature, gain in by_feature.agg(
            F.sum(F.col("value").cast("decimal(38, 18)"))
        ).collect():
            gains[feature] = gain
        return importance_table(
            self.train.rows.sparkSession, self.train.feature_names, gains
        )

    def nodes(self) -> DataFrame:
        """Return one row per decision tree node, with its rule and training row count per class.

        Each tile's branches are processed independently, so this scales to trees of any size.
        """
        (group,) = self.groups
        feature_names = self.train.feature_names
        arrow_schema = to_arrow_schema(StructType.fromDDL(NODE_SCHEMA))
        trunks = _load_trunks(group)

        def describe_nodes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trunk_paths = node_paths(trunks.groves[0].trees, ["root"])
            for row in (row for batch in batches for row in batch.to_pylist()):
                if row["tile"] == TRUNK_TILE_ID:
                    branch_roots = {
                        leaf for tile in trunks.tiles for leaf in tile.leaves.nodes
                    }
                    builder = trunks.groves[0]
                    paths = {
                        node: trunk_paths[node]
                        for node in trunk_paths.keys() - branch_roots
                    }
                else:
                    builder = unpack(row["grove"])
                    paths = node_paths(
                        builder.trees,
                        [
                            trunk_paths[leaf]
                            for leaf in trunks.tiles[row["tile"]].leaves.nodes
                        ],
                    )
                rows = node_rows(
                    builder,
                    paths,
                    feature_names,
                    trunks.coding.cuts,
                    trunks.rules[0].class_weights,
                )
                yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

        nodes_df = group.select("tile", "grove").mapInArrow(describe_nodes, NODE_SCHEMA)
        return nodes_df.withColumn(
            "prediction", self.train.class_name(F.col("prediction"))
        ).orderBy("path")

    def details(self, scored_df: DataFrame) -> dict[str, DataFrame]:
        tables = {"importances": self.importances()}
        if self.rule.bootstrap:
            tables["out_of_bag"] = scored_df.where("NOT is_test").agg(
                accuracy("oob_prediction").alias("accuracy")
            )
        elif self.rule.n_trees == 1 and not self.rule.random_cuts:
            tables["nodes"] = self.nodes()
        return tables

    def _votes_by_group(self, features_df: DataFrame) -> DataFrame:
        """Compute (key, votes) for a forest too large to broadcast. Bin rows once, then score groups in batches."""
        spark = features_df.sparkSession
        vote_sum = sum_votes(2 * len(self.train.classes) + 1)
        limit = broadcast_bytes(spark)
        with workspace(spark, "forest-votes") as tables, cached(
            self.coding.with_codes(features_df)
        ) as binned_df:
            partial_votes = [
                tables.save(
                    _with_votes(
                        binned_df, self.coding, list(map(_load_full_trees, batch))
                    )
                    if batch_bytes <= limit
                    else self._shuffled_votes(binned_df, *batch)
                    .groupBy("key")
                    .agg(vote_sum)
                )
                for batch, batch_bytes in self._runs(limit)
            ]
            return materialize(
                union_by_name(partial_votes).groupBy("key").agg(vote_sum),
                "forest-scores",
            )

    def _runs(self, limit: int) -> Iterator[tuple[list[DataFrame], int]]:
        """Yield batches of consecutive groups with their byte size. Only a single-group batch can exceed ``limit``."""
        batch, batch_bytes = [], 0
        for group, size in zip(self.groups, self._sizes):
            if batch and batch_bytes + size > limit:
                yield batch, batch_bytes
                batch, batch_bytes = [], 0
            batch.append(group)
            batch_bytes += size
        yield batch, batch_bytes

    def _shuffled_votes(self, binned_df: DataFrame, group: DataFrame) -> DataFrame:
        """Compute a group's partial votes by co-partitioning rows and branches by tile."""
        trunks = _load_trunks(group)

        def compute_tile_votes(tile_rows: pa.Table, tile_trees: pa.Table) -> pa.Table:
            tile_id = tile_trees["cell"][0].as_py()
            branches = unpack(tile_trees["trees"][0].as_py())
            keys = to_vector(tile_rows["key"])
            votes = trunks.branch_votes(
                tile_id, branches, keys, trunks.coding.read_codes(tile_rows)
            )
            return pa.table({"key": keys, "votes": to_arrow(votes)})

        branch_votes_df = apply_to_pairings(
            visitors=trunks.route(binned_df).withColumnRenamed("tile", "cell"),
            residents=group.where(F.col("tile") != TRUNK_TILE_ID).selectExpr(
                "tile AS cell", "tile AS key", "trees"
            ),
            resident_counts=[1] * len(trunks.tiles),
            max_rows=self.train.rows_per_task(self.coding.dtype.itemsize),
            compute=compute_tile_votes,
            schema="key bigint, votes array<double>",
        )
        return union_by_name(
            [
                branch_votes_df,
                _with_votes(
                    binned_df, self.coding, [(trunks.rules[0], trunks.groves[0].trees)]
                ),
            ]
        )


def _load_trunks(group: DataFrame) -> Trunks:
    return unpack(
        group.where(F.col("tile") == TRUNK_TILE_ID).select("trees").collect()[0].trees
    )


def _load_full_trees(group: DataFrame) -> tuple[TreeParams, Trees]:
    """Collect a group to the driver and assemble its complete trees. The caller must check its size first."""
    by_tile = {
        tile_id: unpack(payload)
        for tile_id, payload in group.select("tile", "trees").collect()
    }
    trunks = by_tile.pop(TRUNK_TILE_ID)
    trunks.groves[0].trees.graft(
        [
            (trunks.tiles[tile_id].leaves.nodes, branches)
            for tile_id, branches in by_tile.items()
        ]
    )
    return trunks.rules[0], trunks.groves[0].trees


def _with_votes(
    rows: DataFrame, coding: BinMapper, forests: Sequence[tuple[TreeParams, Trees]]
) -> DataFrame:
    """Replace ``features`` (or ``codes`` if it is absent) with the ``votes`` of trees small enough to broadcast."""
    input_col, get_codes = (
        ("features", coding.encode)
        if "features" in rows.columns
        else ("codes", coding.read_codes)
    )

    def compute_votes(batch: pa.RecordBatch) -> list[np.ndarray]:
        codes = get_codes(batch)
        keys = to_vector(batch["key"])
        partial_votes = (
            leaf_votes(params, trees, trees.leaves(codes, roots), roots, keys)
            for params, trees in forests
            for roots in batch_trees(np.arange(params.n_trees), len(keys))
        )
        return [sum(partial_votes)]

    return with_batch_columns(rows, compute_votes, "votes array<double>", [input_col])
