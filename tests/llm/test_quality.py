"""Tests for Kneser-Ney scoring against a reference model, and for filtering clean, duplicate and junk documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.llm import jobs
from tabloom.llm.quality.kneser_ney import KneserNeyModel
from tabloom.llm.quality.rules import CONTENT_COLUMNS
from tabloom.llm.shuffle.documents import KeyedDocuments
from tabloom.runtime.workspace import workspace
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
    words_of,
    write_documents,
)
from tests.llm.test_text import plain_statistics
from tests.support import data_dir


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney with count pruning."""

    def __init__(self, texts: list[str | None], min_count: int):
        counts = Counter(bigram for text in texts for bigram in self.bigrams(text))
        continuations = Counter(word for _, word in counts)
        context_counts = Counter(context for context, _ in counts.elements())
        bigram_discounts = self.discounts(counts)
        unigram_discounts = self.discounts(continuations)
        self.own = defaultdict(dict)
        for (context, word), count in counts.items():
            if count >= min_count:
                self.own[context][word] = (
                    count - bigram_discounts[min(count, 3) - 1]
                ) / context_counts[context]
        retained = {
            word: count
            for word, count in continuations.items()
            if context_counts[word] >= min_count
        }
        self.unigrams = {
            word: (count - unigram_discounts[min(count, 3) - 1]) / len(counts)
            for word, count in retained.items()
        }
        self.vocabulary = [*continuations, "any other word"]
        self.floor = (1 - sum(self.unigrams.values())) / len(self.vocabulary)

    @staticmethod
    def bigrams(text: str | None) -> list[tuple]:
        words = words_of(text)
        return list(zip([None, *words], [*words, None])) if words else []

    @staticmethod
    def discounts(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        if all(n[count] for count in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return estimates
        return [0.5, 1.0, 1.5]

    def probability(self, context: str | None, word: str | None) -> float:
        bigram_probs = self.own[context]
        return bigram_probs.get(word, 0) + (1 - sum(bigram_probs.values())) * (
            self.unigrams.get(word, 0) + self.floor
        )

    def entropy(self, text: str | None) -> float | None:
        log_probs = [
            math.log(self.probability(*bigram)) for bigram in self.bigrams(text)
        ]
        return -sum(log_probs) / len(log_probs) if log_probs else None


@pytest.mark.parametrize("min_count", [1, 3])
def test_broadcast_and_sharded_scores_match_reference(spark, tmp_path, min_count):
    rng = random.Random(9)
    rows = [
        (doc_id, generate_text(rng, 10 + 2 * doc_id, 900), "en" if doc_id % 3 else None)
        for doc_id in range(60)
    ]
    rows += [(60, None, "en"), (61, "just one text", "xx")]
    ref_models = {
        lang: ReferenceKneserNeyModel(
            [row[1] for row in rows if row[2] == lang], min_count
        )
        for lang in ("en", None, "xx")
    }
    assert sum(
        ref_models["en"].probability("w0", word) for word in ref_models["en"].vocabulary
    ) == pytest.approx(1)
    unseen = [(70, generate_text(rng, 50, 5000), "en"), (71, "new language", "zz")]
    train_df, eval_df = (
        KeyedDocuments(
            documents(spark, tmp_path / name, split_rows), CONTENT_COLUMNS
        ).distinct
        for name, split_rows in (("train", rows), ("scored", rows + unseen))
    )
    with workspace(spark, "test") as tables:
        KneserNeyModel.fit(train_df, tables, min_count).write(str(tmp_path / "model"))
        model = KneserNeyModel.read(spark, str(tmp_path / "model"))
        broadcast_scores, sharded_scores = (
            dict(
                model.score(eval_df, tables, passes, limit)
                .select("doc", "entropy")
                .collect()
            )
            for passes, limit in ((1, 10**6), (2, 40))
        )
    assert broadcast_scores == sharded_scores
    expected = {
        doc_id: ref_models[lang].entropy(text) if lang in ref_models else None
        for doc_id, text, lang in rows + unseen
    }
    assert broadcast_scores == pytest.approx(expected, abs=1e-5)


def test_rejects_junk_and_keeps_clean_texts_in_heavily_duplicated_corpus(
    spark, tmp_path
):
    rng = random.Random(10)
    clean_texts = [generate_text(rng, rng.randrange(20, 400), 3000) for _ in range(150)]
    clean_texts += [
        apply_random_edits(rng, max(clean_texts, key=len), n % 2) for n in range(300)
    ]
    gibberish = " ".join(f"junk{rng.randrange(10**9)}" for _ in range(300))
    stop_words = " ".join(f"w{rng.randrange(6)}" for _ in range(300))
    rows = with_edge_case_rows([*clean_texts, gibberish, stop_words])
    results = jobs.quality_rules(spark, write_documents(tmp_path, rows)).collect()

    assert Counter(row[:6] for row in results) == Counter(
        (doc_id, *plain_statistics(text)) for doc_id, text in rows
    )
    for row in results:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.doc_id not in (450, 451))
    by_id = {row.doc_id: row for row in results}
    assert (
        by_id[450].perplexity > by_id[450].max_perplexity
        and by_id[451].perplexity < by_id[451].copy_perplexity
    )


def test_rejects_word_lists_and_keeps_clean_texts_duplicates_and_rare_languages(
    spark, tmp_path
):
    rng = random.Random(11)
    clean_texts = [
        generate_text(rng, rng.randrange(100, 400), 3000) for _ in range(150)
    ]
    # Synthetic junk: pipe-delimited lists of ordinary words.
    word_lists = [" | ".join(generate_text(rng, 150, 3000).split()) for _ in range(8)]
    rows = list(enumerate([*word_lists, *clean_texts, *[clean_texts[0]] * 200]))
    rows += [
        (1000 + n, generate_text(rng, 40 + 90 * n, 3000), lang)
        for n, lang in enumerate(["xx", "yy", "yy"])
    ]
    results = {
        row.doc_id: row
        for row in jobs.quality_rules(spark, write_documents(tmp_path, rows)).collect()
    }

    assert not any(row.base_failed for row in results.values())
    assert {doc_id for doc_id, row in results.items() if not row.kept} == set(range(8))
    assert all(
        results[doc_id].unigram_perplexity < results[doc_id].min_unigram_perplexity
        for doc_id in range(8)
    )
    assert results[8].perplexity < results[8].copy_perplexity
    for row in results.values():
        in_unigram_band = (
            row.min_unigram_perplexity
            <= row.unigram_perplexity
            <= row.max_unigram_perplexity
        )
        assert row.kept == (in_unigram_band and row.perplexity <= row.max_perplexity)


def plain_bands(texts: list[str]) -> np.ndarray:
    """Return the lower and upper log-perplexity bounds (bigram, then unigram) for each text of a single language."""
    model = ReferenceKneserNeyModel(texts, min_count=3)
    bigrams = list(map(ReferenceKneserNeyModel.bigrams, texts))
    sqrt_lengths = np.sqrt(list(map(len, bigrams)))
    novelty = [
        int(
            1000
            * (
                1
                - np.mean([word in model.own[context] for context, word in doc_bigrams])
            )
        )
        + 1
        for doc_bigrams in bigrams
    ]
    unigram_entropies = [
        -np.mean(
            [
                math.log(model.unigrams.get(word, 0) + model.floor)
                for _, word in doc_bigrams
            ]
        )
        for doc_bigrams in bigrams
    ]

    def weighted_median(values: np.ndarray, digits: int = 2) -> float:
        return np.median(np.repeat(values.round(digits), novelty))

    bounds = []
    for entropies in np.array([list(map(model.entropy, texts)), unigram_entropies]):
        deviations = 1.4826 * abs(entropies - weighted_median(entropies))
        spread = np.maximum(
            max(weighted_median(deviations), 0.1),
            max(weighted_median(deviations * sqrt_lengths, 1), 2) / sqrt_lengths,
        )
        bounds += [
            weighted_median(entropies)
            + sign * 3 * spread * (1 + 3000 / max(sum(novelty), 1000))
            for sign in (-1, 1)
        ]
    return np.transpose(bounds)


def test_per_language_perplexity_bands_match_reference(spark, tmp_path):
    rng = random.Random(12)
    sizes = {"en": (80, 3000), None: (25, 700), "xx": (1, 3000)}
    texts = {
        lang: [generate_text(rng, rng.randrange(25, 300), vocab_size) for _ in range(n)]
        for lang, (n, vocab_size) in sizes.items()
    }
    texts["en"] += texts["en"][:1] * 40
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            (text, lang) for lang in texts for text in texts[lang]
        )
    ]
    result_pdf = (
        jobs.quality_rules(spark, write_documents(tmp_path, rows))
        .orderBy("doc_id")
        .toPandas()
    )
    assert not result_pdf.base_failed.any()
    bounds = result_pdf[
        [
            "copy_perplexity",
            "max_perplexity",
            "min_unigram_perplexity",
            "max_unigram_perplexity",
        ]
    ]
    np.testing.assert_allclose(
        np.log(bounds), np.vstack(list(map(plain_bands, texts.values()))), atol=1e-3
    )


def test_quality_filter_agrees_with_held_out_labels(spark):
    input_dir = data_dir("sf0.01")
    labeled_df = jobs.quality_rules(spark, input_dir).join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        labeled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    # About half of the junk documents in this dataset are lists of ordinary words.
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.2
