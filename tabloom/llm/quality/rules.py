"""Filter out documents that are too short, too repetitive, or perplexity outliers for their language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.quality.kneser_ney import KneserNeyModel
from tabloom.llm.shuffle.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    KeyedDocuments,
    map_texts,
)
from tabloom.llm.text.statistics import STATISTICS, text_statistics
from tabloom.operators.joins import broadcast_if_small
from tabloom.runtime.workspace import materialize, workspace

CONTENT_COLUMNS = ("text", "lang")
ENTROPY_COLUMNS = ("entropy", "unigram_entropy")
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
MAD_SCALE = 1.4826
# Minimum per-document and per-token spreads, in nats: a language with only duplicates would have zero spread.
MIN_SPREAD = 0.1
MIN_TOKEN_SPREAD = 2.0
# Small-sample correction: a language with this many novel documents gets accepted ranges that are twice as wide.
FEW_DOCUMENTS = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality filter for rows with ``doc_id``, ``text`` and ``lang``.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of its words are in 8-grams that repeat within the document.

    The rest are scored by ``model``, or by default by a model fitted on all rows. Each language has one accepted range
    of log perplexity for the full model and one for the unigram model, from ``spreads_below`` robust standard deviations
    below the median to ``spreads_above`` above it. The spread is estimated from all the language's documents that pass
    the base rules, and grows as 1 / sqrt(length) for short ones. A document is rejected if it is above either range
    or below the unigram range, as word lists are. Duplicates have low perplexity regardless of quality, so they carry
    little weight in medians and spreads, and only the unigram model, which duplication cannot affect, sets a lower bound.

    A null language is treated as a separate language. A document that cannot be scored, because it has no words or its
    language is not in the model, has null perplexities and is checked against the base rules only. Each text is scored
    whole, using tens of times its size in memory.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    spreads_below: float = 3.0
    spreads_above: float = 3.0
    model: KneserNeyModel | None = None

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, counts, ``base_failed``, ``kept``, and both perplexities with their thresholds.

        The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
        ``n_dup_lines`` (lines with a word that duplicate an earlier line) and ``n_repeat_words``. ``copy_perplexity``
        is informational only: a text that scores below it probably has duplicates in the training data.
        """
        keyed = KeyedDocuments(documents, CONTENT_COLUMNS)
        return keyed.per_row(self._verdicts(keyed))

    def filter(self, documents: DataFrame) -> DataFrame:
        """Return the rows that pass the quality rules, with all their columns."""
        keyed = KeyedDocuments(documents, CONTENT_COLUMNS)
        return keyed.without(self._verdicts(keyed).where("NOT kept"))

    def _verdicts(self, keyed: KeyedDocuments) -> DataFrame:
        n_words = F.col("n_words")
        base_failed = (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        with workspace(keyed.rows.sparkSession, "quality") as tables:
            model = self.model or KneserNeyModel.fit(keyed.distinct, tables)
            scored = _compute_statistics(keyed.distinct).join(
                model.score(keyed.distinct, tables), KEY_COLUMNS
            )
            scored = tables.save(scored.withColumn("base_failed", base_failed))
            baselines = _compute_language_baselines(
                scored.where("NOT base_failed"), tables
            )

            (lower_bound, upper_bound), (unigram_lower_bound, unigram_upper_bound) = (
                map(self._band, ENTROPY_COLUMNS)
            )
            is_above_range = (F.col("entropy") > upper_bound) | (
                F.col("unigram_entropy") > unigram_upper_bound
            )
            is_below_range = F.col("unigram_entropy") < unigram_lower_bound
            results = scored.join(
                broadcast_if_small(baselines), "language", "left"
            ).select(
                *KEY_COLUMNS,
                *STATISTICS,
                "base_failed",
                (
                    ~F.col("base_failed")
                    & ~F.coalesce(is_above_range | is_below_range, F.lit(False))
                ).alias("kept"),
                F.exp("entropy").alias("perplexity"),
                F.exp("unigram_entropy").alias("unigram_perplexity"),
                F.exp(lower_bound).alias("copy_perplexity"),
                F.exp(upper_bound).alias("max_perplexity"),
                F.exp(unigram_lower_bound).alias("min_unigram_perplexity"),
                F.exp(unigram_upper_bound).alias("max_unigram_perplexity"),
            )
            return materialize(results, "quality-verdicts")

    def _band(self, entropy_col: str) -> tuple[Column, Column]:
        base_spread = F.greatest(f"{entropy_col}_spread", F.lit(MIN_SPREAD))
        length_spread = F.try_divide(
            F.greatest(f"{entropy_col}_token_spread", F.lit(MIN_TOKEN_SPREAD)),
            F.sqrt("n_tokens"),
        )
        spread = F.greatest(base_spread, length_spread) * (
            1 + FEW_DOCUMENTS / F.greatest("n_novel", F.lit(1.0))
        )
        median = F.col(f"{entropy_col}_median")
        return (
            median - self.spreads_below * spread,
            median + self.spreads_above * spread,
        )


def _compute_statistics(keyed: DataFrame) -> DataFrame:
    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {name: batch[name] for name in KEY_COLUMNS}
                | text_statistics(batch["text"].to_pylist())
            )

    return map_texts(
        keyed,
        compute_batch_statistics,
        ", ".join([KEY_SCHEMA, *(f"{name} bigint" for name in STATISTICS)]),
    )


def _compute_language_baselines(scored: DataFrame, tables: Workspace) -> DataFrame:
    """Compute each language's ``n_novel`` and the median, spread and per-token spread of each entropy column."""
    medians = scored.groupBy("language").agg(
        F.sum(_novelty()).alias("novelty"),
        *[_median(F.col(name)).alias(f"{name}_median") for name in ENTROPY_COLUMNS],
    )
    spreads = []
    for name in ENTROPY_COLUMNS:
        deviation = MAD_SCALE * F.abs(F.col(name) - F.col(f"{name}_median"))
        spreads.append(_median(deviation).alias(f"{name}_spread"))
        spreads.append(
            _median(deviation * F.sqrt("n_tokens"), digits=1).alias(
                f"{name}_token_spread"
            )
        )
    with_medians = scored.join(broadcast_if_small(tables.save(medians)), "language")
    baselines = with_medians.groupBy(*medians.columns).agg(*spreads)
    return tables.save(baselines.withColumn("n_novel", F.col("novelty") / 1000))


def _novelty() -> Column:
    """Return the fraction of a document's bigrams that are not in the model, in thousandths and always at least 1."""
    return (
        F.floor(
            1000 * F.coalesce(1 - F.try_divide("known_bigrams", "n_tokens"), F.lit(0.0))
        )
        + 1
    )


def _median(value: Column, digits: int = 2) -> Column:
    """Return the novelty-weighted median over all documents.

    Rounding leaves only a few thousand distinct values, which bounds the exact percentile's aggregation state.
    """
    return F.percentile(F.round(value, digits), 0.5, _novelty())
