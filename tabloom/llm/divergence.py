"""Measure vocabulary divergence between the sources of a corpus and find each source's most distinctive terms.

Every pair of sources in a language is compared on every term. This source x source x term computation is partitioned
along all three axes: each task handles two source blocks and one term block, and receives a copy of the matching
slices. Partial divergences are then summed along the term axis. Slices are sparse and list only the terms present in
a source. Terms that a task never sees each contribute the same amount, which is added at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import require_columns
from tabloom.llm.shuffle.documents import map_texts, text_bytes
from tabloom.llm.text.arrays import binary_array
from tabloom.llm.text.words import Words, byte_class_table
from tabloom.operators.joins import broadcast_if_small
from tabloom.runtime.frames import spread
from tabloom.runtime.tasks import to_vector
from tabloom.runtime.workspace import materialize, workspace

# ASCII letters and all non-ASCII bytes.
LETTERS = byte_class_table(rb"[A-Za-z\x80-\xFF]")
# Probabilities are stored as fixed-point integers with this scale.
PROBABILITY_SCALE = 1_000_000_000
GROUP_COLUMNS = ["lang", "source"]
# Number of (document, term) pairs a task buffers before aggregating and flushing them.
MAX_BUFFERED_PAIRS = 1_500_000
TERM_COUNT_SCHEMA = (
    "lang string, source string, term binary, count bigint, documents bigint"
)
CELL_COLUMNS = ["lang", "first_block", "second_block", "term_block"]
PARTIAL_SCHEMA = "lang string, source string, item string, value bigint, n_terms bigint, per_absent_term bigint"


@dataclass(frozen=True)
class SourceAudit:
    """Compares the term distributions of ``text`` across (``lang``, ``source``) groups.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased. A language's vocabulary is the V
    terms found in at least ``min_documents`` of its rows. In a group or language with N vocabulary term occurrences, a
    term occurring ``count`` times has the smoothed probability p = 1 + floor(10^9 (count + 1) / (N + V)). Its
    divergence from a probability q is floor((p - q)^2 / q), as in Pearson's chi-squared. All arithmetic is exact.

    A null text, language or source is treated as empty. Duplicate rows are counted and other columns are ignored.
    Groups without terms are still compared, and empty input returns no rows. Task memory is some tens of times the
    byte size of the task's longest text. Block sizes affect only partitioning, not the result.
    """

    min_documents: int = 3
    top_terms: int = 200
    groups_per_block: int = 128
    terms_per_block: int = 16_384

    def __post_init__(self) -> None:
        if (
            min(
                self.min_documents,
                self.top_terms,
                self.groups_per_block,
                self.terms_per_block,
            )
            < 1
        ):
            raise ValueError("All settings must be positive")

    def report(self, documents: DataFrame) -> DataFrame:
        """Return a report with columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

        For part 'pair', the items are all other sources in the language, and the value is the divergence from each,
        summed over the vocabulary. For part 'term', the items are the group's ``top_terms`` most overrepresented terms
        relative to its language, and the value is the divergence from the language's probability. Ranks start at 1
        within each group and part, ordered by value descending and then by item.
        """
        require_columns(documents, [*GROUP_COLUMNS, "text"])
        group_keys = [
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in GROUP_COLUMNS
        ]
        texts = documents.select(*group_keys, text_bytes())
        with workspace(documents.sparkSession, "source-audit") as tables:
            counts = tables.save(self._kept_counts(texts))
            groups = tables.save(_group_totals(texts, counts))
            term_probs = counts.join(
                broadcast_if_small(groups), GROUP_COLUMNS
            ).withColumn("p", _smoothed_probability("count", "group_total"))
            ranked_pairs = _rank_divergences(
                self._pair_divergences(term_probs, groups), "pair"
            )
            ranked_terms = _rank_divergences(
                _term_divergences(term_probs), "term"
            ).where(F.col("rank") <= self.top_terms)
            return materialize(
                ranked_pairs.unionByName(ranked_terms), "source-divergences"
            )

    def _kept_counts(self, texts: DataFrame) -> DataFrame:
        """Count vocabulary terms per group and per language. ``is_first`` flags one row per language and term."""
        partial_counts = map_texts(
            spread(texts, "text"), _count_terms, TERM_COUNT_SCHEMA
        ).repartition("lang", "term")
        counts = partial_counts.groupBy(*GROUP_COLUMNS, "term").agg(
            *[F.sum(name).alias(name) for name in ("count", "documents")]
        )
        term_window = Window.partitionBy("lang", "term")
        lang_stats = {
            "documents": F.sum("documents").over(term_window),
            "lang_count": F.sum("count").over(term_window),
            "is_first": F.col("source") == F.min("source").over(term_window),
        }
        return (
            counts.withColumns(lang_stats)
            .where(F.col("documents") >= self.min_documents)
            .drop("documents")
        )

    def _pair_divergences(self, term_probs: DataFrame, groups: DataFrame) -> DataFrame:
        n_term_blocks = F.greatest(
            F.ceil(F.col("n_terms") / self.terms_per_block), F.lit(1)
        )
        n_group_blocks = F.greatest(
            F.ceil(F.col("n_groups") / self.groups_per_block), F.lit(2)
        )
        entries = F.collect_list(F.struct("term", "p")).alias("entries")
        nonempty_slices = term_probs.groupBy(
            *GROUP_COLUMNS,
            F.pmod(F.xxhash64("term"), n_term_blocks).alias("term_block"),
        ).agg(entries)
        nonempty_slices = nonempty_slices.select(
            *GROUP_COLUMNS, "term_block", "entries.term", "entries.p"
        ).hint("merge")
        group_term_blocks = groups.withColumn(
            "term_block", _explode_range(n_term_blocks)
        )
        slices = group_term_blocks.join(
            nonempty_slices, [*GROUP_COLUMNS, "term_block"], "left"
        )
        replicated = slices.select(
            *GROUP_COLUMNS,
            "term_block",
            "term",
            "p",
            _smoothed_probability("0", "group_total").alias("absent_p"),
            F.pmod(F.xxhash64("source"), n_group_blocks).alias("block"),
            _explode_range(n_group_blocks).alias("other"),
        ).withColumns(
            {
                "first_block": F.least("block", "other"),
                "second_block": F.greatest("block", "other"),
            }
        )

        partial_sums = replicated.groupBy(*CELL_COLUMNS).applyInArrow(
            _cell_divergences, PARTIAL_SCHEMA
        )
        agg_exprs = F.sum("value").alias("value"), F.sum("n_terms").alias("n_seen")
        totals = (
            partial_sums.groupBy(*GROUP_COLUMNS, "item", "per_absent_term")
            .agg(*agg_exprs)
            .join(groups.hint("merge"), GROUP_COLUMNS)
        )
        return totals.withColumn(
            "value", F.expr("value + (n_terms - n_seen) * per_absent_term")
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``TERM_COUNT_SCHEMA`` batches, aggregated map-side so that a task emits few rows per common term."""

    def aggregate_counts(chunks: list[pa.Table]) -> list[pa.RecordBatch]:
        by_term = pa.concat_tables(chunks).group_by(
            [*GROUP_COLUMNS, "term"], use_threads=False
        )
        totals = by_term.aggregate([("count", "sum"), ([], "count_all")])
        return totals.rename_columns(
            [*GROUP_COLUMNS, "term", "count", "documents"]
        ).to_batches(1 << 16)

    buffer: list[pa.Table] = []
    for batch in batches:
        words = Words(batch["text"].to_pylist(), LETTERS, fold_case=True)
        if len(words):
            words_and_separators = binary_array(
                words.data, np.column_stack([words.starts, words.ends]).ravel()
            )
            terms = words_and_separators.take(
                np.arange(0, len(words_and_separators), 2)
            ).dictionary_encode()
            pairs, counts = np.unique(
                words.owners << 32 | to_vector(terms.indices), return_counts=True
            )
            group_keys = {name: batch[name].take(pairs >> 32) for name in GROUP_COLUMNS}
            buffer.append(
                pa.table(
                    group_keys
                    | {
                        "term": terms.dictionary.take(pairs.astype(np.uint32)),
                        "count": counts,
                    }
                )
            )
        if sum(map(len, buffer)) >= MAX_BUFFERED_PAIRS:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _group_totals(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's vocabulary ``group_total`` with its language's total, ``n_terms`` and ``n_groups``."""
    zero_counts = texts.select(
        *GROUP_COLUMNS, F.lit(0).alias("count"), F.lit(False).alias("is_first")
    )
    by_group = (
        counts.select(*zero_counts.columns).union(zero_counts).groupBy(*GROUP_COLUMNS)
    )
    lang_window = Window.partitionBy("lang")
    return by_group.agg(
        F.sum("count").alias("group_total"), F.count_if("is_first").alias("n_terms")
    ).withColumns(
        {
            "lang_total": F.sum("group_total").over(lang_window),
            "n_terms": F.sum("n_terms").over(lang_window),
            "n_groups": F.count("*").over(lang_window),
        }
    )


def _smoothed_probability(count: str, total: str) -> Column:
    """Apply add-one smoothing, using decimals because large counts times ``PROBABILITY_SCALE`` overflow 64 bits."""
    return F.expr(
        f"1 + CAST({count} + 1 AS decimal(19)) * {PROBABILITY_SCALE} DIV greatest({total} + n_terms, 1)"
    )


def _term_divergences(term_probs: DataFrame) -> DataFrame:
    overrepresented = term_probs.withColumn(
        "q", _smoothed_probability("lang_count", "lang_total")
    ).where("p > q")
    return overrepresented.selectExpr(
        *GROUP_COLUMNS, "string(term) AS item", "(p - q) * (p - q) DIV q AS value"
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _cell_divergences(cell: pa.Table) -> pa.Table:
    """Compute ``PARTIAL_SCHEMA`` rows for the ordered group pairs assigned to a cell, over the terms in its slices."""
    terms = pc.list_flatten(cell["term"]).combine_chunks().dictionary_encode()
    absent_probs = to_vector(cell["absent_p"])
    blocks = to_vector(cell["block"])
    probs = absent_probs[:, None].repeat(len(terms.dictionary), axis=1)
    row_indices = np.arange(len(cell)).repeat(
        to_vector(pc.list_value_length(cell["term"]).fill_null(0))
    )
    probs[row_indices, to_vector(terms.indices)] = to_vector(pc.list_flatten(cell["p"]))

    is_pair = (to_vector(cell["other"])[:, None] == blocks) & ~np.eye(
        len(cell), dtype=bool
    )
    divergences = [
        (np.square(p - probs[mask]) // probs[mask]).sum(axis=1)
        for p, mask in zip(probs, is_pair)
    ]
    left, right = is_pair.nonzero()
    return pa.table(
        {
            "lang": cell["lang"].take(left),
            "source": cell["source"].take(left),
            "item": cell["source"].take(right),
            "value": np.concatenate(divergences),
            "n_terms": np.full(len(left), probs.shape[1]),
            "per_absent_term": np.square(absent_probs[left] - absent_probs[right])
            // absent_probs[right],
        }
    )


def _rank_divergences(divergences: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )
    return divergences.select(
        *GROUP_COLUMNS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
