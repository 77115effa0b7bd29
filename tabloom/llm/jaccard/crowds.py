"""Split skewed cells into subtrees to avoid all-pairs comparisons between pages that share boilerplate.

A cell is skewed if many of its sets are not yet connected, since each of them would be replicated to all of its
lanes. The sets in such cells traverse the top of a prefix tree breadth-first, with one DataFrame per level.

Each tree edge is a *phrase*: a group of tokens that occur in nearly the same sets, such as those of one paragraph.
Two sets are compared in the subtree whose path lists their first common phrases. A set therefore follows every path
that skips few enough of its tokens, and is pruned from a subtree once it has too few tokens left to match the
smallest set there. Token grouping and phrase order affect only subtree size, not correctness.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.runtime.workspace import Workspace

MEMBER_COLUMNS = ["cell", "node", "label", "weight"]
# A cell is skewed if its unconnected sets fill more lanes than this.
SKEW_LANE_THRESHOLD = 2
# Tokens form a phrase if their posting lists agree on this many MinHash values.
PHRASE_HASHES = 4
# A subtree is split further only if its cost drops to at most this fraction.
MAX_COST_RATIO = 0.9


@dataclass(frozen=True)
class SkewHandler:
    """Splits skewed cells, given member rows of ``cell``, ``node``, ``weight`` and a connected component ``label``.

    ``sets`` holds each node's ``size`` and ``tokens``.
    """

    sets: DataFrame
    threshold: Fraction
    lane_weight: int
    tables: Workspace

    def divided(self, members: DataFrame) -> DataFrame:
        """Split skewed cells if that lowers the join cost. Similar sets with different labels stay co-located."""
        members = members.select(*MEMBER_COLUMNS)
        skewed_cells = self.tables.save(self._loads(members).where("is_crowded"))
        if skewed_cells.isEmpty():
            return members
        skewed_members = (
            members.join(skewed_cells, "cell", "left_semi").drop("cell").distinct()
        )
        subtrees = self._subtrees(
            self.tables.save(
                skewed_members.join(self.sets.select("node", "size"), "node")
            )
        )
        if _total_cost(self._loads(subtrees)) >= _total_cost(skewed_cells):
            return members
        return self.tables.save(
            members.join(skewed_cells, "cell", "left_anti").unionByName(subtrees)
        )

    def _subtrees(self, skewed_members: DataFrame) -> DataFrame:
        """Split subtrees until they are no longer skewed or splitting stops helping, and return their members."""
        node_phrases = self._steps(skewed_members)
        leaves = []
        frontier = skewed_members.withColumns(
            {"cell": F.lit(0), "matched": F.lit(0), "rest": F.col("size")}
        )
        branches, loads = self._branches(frontier, node_phrases)
        while True:
            leaves.append(
                branches.join(loads.where("NOT is_crowded"), "cell", "left_semi")
            )
            skewed_cells = loads.where("is_crowded").select("cell", "cost")
            if skewed_cells.isEmpty():
                return self.tables.save(
                    reduce(
                        DataFrame.union, (df.select(*MEMBER_COLUMNS) for df in leaves)
                    )
                )
            frontier = branches.join(skewed_cells, "cell", "left_semi")
            branches, loads = self._branches(frontier, node_phrases)
            child_costs = loads.groupBy(F.col("parent").alias("cell")).agg(
                F.sum("cost").alias("cost_below")
            )
            unsplit_cells = skewed_cells.join(child_costs, "cell").where(
                F.col("cost_below") > MAX_COST_RATIO * F.col("cost")
            )
            unsplit_cells = self.tables.save(unsplit_cells.select("cell"))
            leaves.append(frontier.join(unsplit_cells, "cell", "left_semi"))
            loads = loads.join(unsplit_cells.toDF("parent"), "parent", "left_anti")

    def _steps(self, skewed_members: DataFrame) -> DataFrame:
        """Count each node's tokens ``within`` each ``phrase`` and from it ``onward``, most informative phrase first.

        Every set ends with a null sentinel phrase, which is the edge for pairs with no further tokens in common.
        """
        postings = self.sets.join(skewed_members, "node", "left_semi").select(
            "node", F.explode("tokens").alias("token")
        )
        phrase_id = F.xxhash64(
            *[F.min(F.xxhash64("node", F.lit(seed))) for seed in range(PHRASE_HASHES)]
        )
        tokens = postings.groupBy("token").agg(
            phrase_id.alias("phrase"), F.count("*").alias("holders")
        )
        tokens = self.tables.save(tokens.where("holders > 1"))
        idf_sum = F.sum(F.log(skewed_members.count() / F.col("holders"))).alias(
            "information"
        )
        phrases = self.tables.save(tokens.groupBy("phrase").agg(idf_sum))
        token_counts = (
            postings.join(tokens, "token")
            .groupBy("node", "phrase")
            .agg(F.count("*").alias("within"))
        )
        suffix_size = F.sum("within").over(
            Window.partitionBy("node").orderBy("information", "phrase")
        )
        node_phrases = token_counts.join(phrases, "phrase").select(
            "node", "phrase", "within", suffix_size.alias("onward")
        )
        return self.tables.save(
            node_phrases.union(
                skewed_members.select("node", F.lit(None), F.lit(0), F.lit(0))
            )
        )

    def _branches(
        self, frontier: DataFrame, node_phrases: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Expand the frontier by one level and return the members and loads of the child subtrees.

        ``matched`` counts a member's tokens in the phrases on its path, and ``rest`` counts the tokens after them.
        """
        p = self.threshold.numerator
        q = self.threshold.denominator
        expanded = frontier.join(node_phrases, "node").where(
            f"onward <= rest AND (matched + onward) * {q} >= size * {p}"
        )
        expanded = expanded.select(
            F.col("cell").alias("parent"),
            F.xxhash64("cell", F.isnull("phrase"), "phrase").alias("cell"),
            *MEMBER_COLUMNS[1:],
            "size",
            F.expr("matched + within").alias("matched"),
            F.expr("onward - within").alias("rest"),
            F.expr(f"(matched + onward) * {p + q} DIV {p} - size").alias("reach"),
        )
        size_bounds = expanded.groupBy("cell").agg(
            F.min("size").alias("min_size"), F.max("reach").alias("max_reach")
        )
        candidates = expanded.join(self.tables.save(size_bounds), "cell").where(
            "min_size <= reach AND size <= max_reach"
        )
        branches = self.tables.save(candidates.drop("reach", "min_size", "max_reach"))
        return branches, self.tables.save(self._loads(branches, "parent"))

    def _loads(self, members: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute the skew flag ``is_crowded`` and ``cost`` (weight shuffled to tiles) of each multi-label cell."""
        label_weights = members.groupBy(*extra_keys, "cell", "label").agg(
            F.sum("weight").alias("weight")
        )
        total_weight = F.sum("weight").cast("double")
        probe_weight = total_weight - F.max("weight")
        lanes = F.ceil(total_weight / self.lane_weight)
        probe_lanes = F.ceil(probe_weight / self.lane_weight)
        cost = total_weight * probe_lanes + probe_weight * (lanes - 1)
        is_skewed = F.least(probe_lanes, F.count("*") - 1) > SKEW_LANE_THRESHOLD
        loads = label_weights.groupBy(*extra_keys, "cell").agg(
            cost.alias("cost"), is_skewed.alias("is_crowded")
        )
        return loads.where("cost > 0")


def _total_cost(loads: DataFrame) -> float:
    return loads.agg(F.sum("cost")).first()[0] or 0.0
