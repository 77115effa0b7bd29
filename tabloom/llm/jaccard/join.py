"""Detect near duplicates with an exact Jaccard similarity join on word shingle sets, using prefix trees.

1. Each set's tokens are sorted in a global order, and identical sets are deduplicated to one representative.
2. Prefix filtering: two similar sets share a token in their prefixes. The sets with such a token form a cell, keyed
   by its most typical set (the pivot), so the many tokens of a near-duplicate cluster produce only a few cells.
3. Each cell is hash-partitioned into lanes of bounded size, and each lane is self-joined using a prefix tree.
4. Across the lanes of a large cell, only sets that are not yet connected to its largest component need to be joined.
   A cluster of a million near duplicates therefore takes linear work without losing connectivity.
5. Skewed cells, in which many sets remain unconnected, are first split into subtrees by longer prefixes (``crowds``).

Shingles are compared by 57-bit hashes; two 20,000-word texts have a collision probability of 1 in 300 million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.jaccard.crowds import SkewHandler
from tabloom.llm.jaccard.ordered_sets import HOT_KEY_DOCUMENTS, build_ordered_sets
from tabloom.llm.jaccard.prefix_tree import PrefixTree
from tabloom.llm.shuffle.components import connected_components
from tabloom.llm.shuffle.documents import KEY_COLUMNS, KeyedDocuments, restore_doc_id
from tabloom.runtime.session import get_shuffle_partitions
from tabloom.runtime.workspace import Workspace, materialize, workspace

# A set's weight is its token count plus this overhead, which bounds both the tokens and the sets per lane.
SET_WEIGHT = 1000
TILE_COLUMNS = ["cell", "lane", "probe_lane"]
EDGE_SCHEMA = "a bigint, b bigint, jaccard double"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of distinct word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words`` words is a
    single shingle; null texts and texts without words have none and never match. ``lane_weight`` and
    ``heavy_documents`` affect only task size. Each text is shingled whole, using tens of times its size in memory.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    lane_weight: int = 500_000
    heavy_documents: int = HOT_KEY_DOCUMENTS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_words must be positive"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, its connected component's smallest id.

        Rows with the same id and different texts are separate documents. Rows with a null id are matched normally;
        a component with only null ids gets a null ``component_id``.
        """
        keyed_docs = KeyedDocuments(documents)
        component_id = restore_doc_id("leader.doc").alias("component_id")
        return keyed_docs.per_row(
            self._with_leaders(keyed_docs).select(
                *KEY_COLUMNS, "n_shingles", component_id
            )
        )

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each connected component, preserving all columns."""
        keyed_docs = KeyedDocuments(documents)
        deduplicated = keyed_docs.without(
            self._with_leaders(keyed_docs).where(
                F.col("leader") != F.struct(*KEY_COLUMNS)
            )
        )
        return (
            deduplicated.dropDuplicates(["doc_id", "text"])
            if keyed_docs.ids_repeat
            else deduplicated
        )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and a mapping from rows to those sets.

        The first DataFrame has ``doc_a``, ``doc_b`` and ``jaccard``, with one row per pair. The second has each row's
        ``doc_id`` and its ``representative``, the smallest id with an identical set. A cluster of similar but distinct
        texts produces a quadratic number of pairs, so prefer :meth:`components` for deduplication.
        """
        keyed_docs = KeyedDocuments(documents)
        with workspace(documents.sparkSession, "jaccard-join") as tables:
            execution = _JoinExecution(self, keyed_docs, tables)
            members = execution.crowds.divided(
                execution.members.withColumn("label", F.col("node"))
            )
            edges = execution.links_across(
                members.withColumn("is_probe", F.lit(True)), False
            )
            for side in "ab":
                edges = edges.join(
                    execution.sets.select(
                        F.col("node").alias(side), F.col("doc").alias(f"doc_{side}")
                    ),
                    side,
                )
            ordered_edges = edges.selectExpr(
                "least(doc_a, doc_b) AS a", "greatest(doc_a, doc_b) AS b", "jaccard"
            )
            pairs = ordered_edges.select(
                restore_doc_id("a").alias("doc_a"),
                restore_doc_id("b").alias("doc_b"),
                "jaccard",
            )
            duplicate_groups = execution.with_leaders(
                execution.copies.toDF("node", "root")
            )
            membership = keyed_docs.per_row(
                duplicate_groups.select(
                    *KEY_COLUMNS, restore_doc_id("leader.doc").alias("representative")
                )
            )
            return materialize(pairs, "jaccard-pairs"), membership

    def _with_leaders(self, keyed_docs: KeyedDocuments) -> DataFrame:
        with workspace(keyed_docs.rows.sparkSession, "jaccard-join") as tables:
            execution = _JoinExecution(self, keyed_docs, tables)
            return execution.with_leaders(execution.roots())


class _JoinExecution:
    """Intermediate tables of one join. ``node`` is a key's numeric id, and ``label`` is the node used in its edges."""

    def __init__(
        self, config: JaccardJoin, keyed_docs: KeyedDocuments, tables: Workspace
    ):
        self._tables = tables
        self._lane_weight = config.lane_weight
        self._threshold = Fraction(config.threshold).limit_denominator(10_000)
        sets = build_ordered_sets(
            keyed_docs.distinct,
            config.shingle_words,
            self._threshold,
            config.heavy_documents,
        )
        self.sets = tables.save(
            sets.withColumn("node", F.monotonically_increasing_id())
        )
        digests = self.sets.where("digest IS NOT NULL").select(
            F.col("node").alias("a"), "digest"
        )
        representatives = digests.groupBy("digest").agg(F.min("a").alias("b"))
        self.copies = tables.save(
            digests.join(tables.save(representatives), "digest")
            .where("a != b")
            .select("a", "b")
        )
        self.members = self._cell_members()
        self.crowds = SkewHandler(self.sets, self._threshold, self._lane_weight, tables)

    def _cell_members(self) -> DataFrame:
        """Return ``cell``, ``node``, ``weight`` and the cell's ``lanes``. Any two similar sets share a cell."""
        p = self._threshold.numerator
        q = self._threshold.denominator
        # The overlap is at least p / q of either set, so at least that many tokens remain from the first common one.
        prefix = F.slice(
            "tokens", 1, F.expr(f"int(n_shared - (size * {p} + {q - 1}) DIV {q} + 1)")
        )
        prefixes = self.sets.where("tokens IS NOT NULL").select(
            "node", "size", "n_shared", prefix.alias("prefix")
        )
        prefixes = prefixes.join(
            self.copies.select(F.col("a").alias("node")), "node", "left_anti"
        )
        # Positional filter: ``reach`` is the largest set size that the tokens from this position on can still match.
        postings = prefixes.select(
            "node", "size", "n_shared", F.posexplode("prefix").alias("place", "token")
        )
        postings = postings.withColumn(
            "reach", F.expr(f"(n_shared - place) * {p + q} DIV {p} - size")
        )
        token_stats = postings.groupBy("token").agg(
            F.count("*").alias("holders"),
            F.min("size").alias("min_size"),
            F.max("reach").alias("max_reach"),
            F.max(F.struct(F.col("n_shared") / F.col("size"), "node"))["node"].alias(
                "cell"
            ),
        )
        candidate_tokens = self._tables.save(
            token_stats.where("holders > 1 AND min_size <= max_reach")
        )
        members = postings.join(candidate_tokens, "token").where(
            "min_size <= reach AND size <= max_reach"
        )
        members = members.select(
            "cell", "node", (F.col("n_shared") + SET_WEIGHT).alias("weight")
        )
        members = self._tables.save(members.distinct())
        return self._with_lane_counts(members, lanes=F.lit(True))

    def roots(self) -> DataFrame:
        """Return ``(node, root)`` for every node that is connected to a smaller one."""
        roots = connected_components(
            self._links_within().select("a", "b").unionByName(self.copies), self._tables
        )
        split_members = self.members.where("lanes > 1").join(roots, "node", "left")
        split_members = self._tables.save(
            split_members.withColumn("label", F.coalesce("root", "node"))
        )
        if split_members.isEmpty():
            return roots
        split_members = self.crowds.divided(split_members)
        component_sizes = split_members.groupBy("cell", "label").count()
        largest_components = self._tables.save(
            component_sizes.groupBy("cell").agg(
                F.max(F.struct("count", "label"))["label"].alias("main")
            )
        )
        flagged_members = split_members.join(largest_components, "cell").withColumn(
            "is_probe", F.col("label") != F.col("main")
        )
        merged_roots = connected_components(
            self.links_across(flagged_members, True), self._tables
        )
        remapped = roots.join(merged_roots.toDF("root", "new_root"), "root", "left")
        return remapped.select(
            "node", F.coalesce("new_root", "root").alias("root")
        ).unionByName(merged_roots)

    def with_leaders(self, roots: DataFrame) -> DataFrame:
        """Materialize each key with its ``n_shingles`` and ``leader``, the smallest key with the same root."""
        doc_key = F.struct(*KEY_COLUMNS)
        nodes = self.sets.select(*KEY_COLUMNS, "node", "size").join(
            roots, "node", "left"
        )
        nodes = nodes.withColumn("root", F.coalesce("root", "node"))
        leaders = (
            nodes.groupBy("root")
            .agg(F.min(doc_key).alias("leader"), F.count("*").alias("n"))
            .where("n > 1")
        )
        nodes_with_leaders = nodes.join(self._tables.save(leaders), "root", "left")
        columns = F.col("size").alias("n_shingles"), F.coalesce(
            "leader", doc_key
        ).alias("leader")
        return materialize(
            nodes_with_leaders.select(*KEY_COLUMNS, *columns), "near-duplicates"
        )

    def _links_within(self) -> DataFrame:
        """Return a spanning forest of each lane's edges. A cell's pivot is replicated to all lanes to connect them."""
        lane_members = self.members.select(
            "cell", _hash_to_lane("lanes").alias("lane"), "node"
        )
        pivots = self.members.where("lanes > 1 AND node = cell")
        rows = lane_members.unionByName(
            pivots.select("cell", _explode_lanes("lanes").alias("lane"), "node")
        )
        role_columns = {
            "probe_lane": F.lit(0),
            "label": F.col("node"),
            "is_probe": F.lit(True),
            "is_stored": F.lit(True),
        }
        return self._join_tiles(rows.withColumns(role_columns), True)

    def links_across(self, members: DataFrame, spanning_only: bool) -> DataFrame:
        """Return the edges between members flagged ``is_probe`` and all members of the same cell."""
        members = self._with_lane_counts(
            members, lanes=F.lit(True), probe_lanes=F.col("is_probe")
        )
        members = members.where("probe_lanes > 0")
        build_side = members.withColumns(
            {
                "lane": _hash_to_lane("lanes"),
                "probe_lane": _explode_lanes("probe_lanes"),
            }
        )
        build_side = build_side.withColumn(
            "is_probe",
            F.col("is_probe") & (F.col("probe_lane") == _hash_to_lane("probe_lanes")),
        )
        probe_side = members.where("is_probe")
        probe_side = probe_side.withColumns(
            {
                "lane": _explode_lanes("lanes"),
                "probe_lane": _hash_to_lane("probe_lanes"),
            }
        )
        is_build_lane = F.col("lane") == _hash_to_lane("lanes")
        rows = build_side.unionByName(probe_side.where(~is_build_lane))
        return self._join_tiles(
            rows.withColumn("is_stored", is_build_lane), spanning_only
        ).distinct()

    def _with_lane_counts(self, members: DataFrame, **conditions: Column) -> DataFrame:
        """Add a column per named condition with the number of lanes needed for the cell's matching members."""
        lane_counts = [
            F.least(
                F.ceil(F.sum(F.when(condition, F.col("weight"))) / self._lane_weight),
                F.count_if(condition),
            ).alias(name)
            for name, condition in conditions.items()
        ]
        return members.join(
            self._tables.save(members.groupBy("cell").agg(*lane_counts)), "cell"
        )

    def _join_tiles(self, rows: DataFrame, spanning_only: bool) -> DataFrame:
        threshold = self._threshold

        def join_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, tile in groupby(_tile_rows(batches), itemgetter(0)):
                _, *columns, sets = zip(*tile)
                yield from _join_tile(
                    *map(np.array, columns), sets, threshold, spanning_only
                )

        rows = rows.select(*TILE_COLUMNS, "node", "label", "is_stored", "is_probe")
        with_tokens = rows.join(
            self.sets.where("tokens IS NOT NULL").select("node", "size", "tokens"),
            "node",
        )
        partitioned = with_tokens.repartition(
            get_shuffle_partitions(rows.sparkSession), *TILE_COLUMNS
        ).sortWithinPartitions(*TILE_COLUMNS)
        return partitioned.mapInArrow(join_partition, EDGE_SCHEMA)


def _hash_to_lane(lane_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(lane_count_col))


def _explode_lanes(lane_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(lane_count_col) - 1))


def _tile_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        tile_keys = zip(*(batch[name].tolist() for name in TILE_COLUMNS))
        sets = batch["tokens"].to_numpy(zero_copy_only=False)
        yield from zip(
            tile_keys,
            *(
                batch[name].tolist()
                for name in ("label", "size", "is_stored", "is_probe")
            ),
            sets,
        )


def _join_tile(
    labels: np.ndarray,
    sizes: np.ndarray,
    is_stored: np.ndarray,
    is_probe: np.ndarray,
    sets: tuple[np.ndarray, ...],
    threshold: Fraction,
    spanning_only: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield one tile's edges from the smaller label to the larger, or just a spanning forest if ``spanning_only``."""
    build_rows = np.flatnonzero(is_stored)
    probe_rows = np.flatnonzero(is_probe)
    if len(sets) < 2 or not len(build_rows) or not len(probe_rows):
        return
    vocabulary, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(ranks, np.cumsum([len(tokens) for tokens in sets[:-1]]))
    tree = PrefixTree([encoded_sets[row] for row in build_rows], sizes[build_rows])
    matches = tree.search(
        [encoded_sets[row] for row in probe_rows],
        sizes[probe_rows],
        len(vocabulary),
        threshold,
    )
    components = np.arange(len(sets))
    for build_index, probe_indices, overlaps in matches:
        row, neighbors = build_rows[build_index], probe_rows[probe_indices]
        if spanning_only:
            should_merge = np.zeros(len(sets), bool)
            should_merge[components[neighbors]] = True
            components[should_merge[components]] = components[row]
        else:
            jaccard = overlaps / (sizes[row] + sizes[neighbors] - overlaps)
            is_ordered = labels[neighbors] > labels[row]
            yield _build_edge_batch(
                np.full(is_ordered.sum(), labels[row]),
                labels[neighbors[is_ordered]],
                jaccard[is_ordered],
            )
    if (labels[components] != labels).any():
        # Link to the smallest label to minimize the work left for the connected components step.
        min_labels = labels.copy()
        np.minimum.at(min_labels, components, labels)
        needs_edge = min_labels[components] != labels
        yield _build_edge_batch(
            min_labels[components][needs_edge],
            labels[needs_edge],
            pa.nulls(needs_edge.sum(), pa.float64()),
        )


def _build_edge_batch(
    a: np.ndarray, b: np.ndarray, jaccard: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({"a": a, "b": b, "jaccard": jaccard})
