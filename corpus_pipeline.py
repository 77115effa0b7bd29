"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the ``documents`` schema. ``sf_dir`` is the directory with ``documents.parquet`` and ``benchmark.parquet``.

Every stage accepts nulls in any column and treats null text as empty. Empty input produces an empty DataFrame with the
stage's output schema. Extra columns may have any name: the filter stages pass them through and packing drops them.
Documents are processed whole, so a task needs memory of tens of times the size of its longest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.decontamination import remove_contaminated
from tabloom.llm.jaccard.join import JaccardJoin
from tabloom.llm.jobs import read_corpus_table
from tabloom.llm.packing import split_and_pack
from tabloom.llm.quality.rules import QualityRules
from tabloom.llm.substring_dedup import remove_repeats
from tabloom.runtime.workspace import materialize, workspace


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or perplexity outliers for their language.

    Duplicate rows are kept or dropped together. A null language is treated as a separate language.
    """
    return QualityRules().filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Texts with no words never count as duplicates, and null ids sort last.
    """
    return JaccardJoin().drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, drop documents this empties, and update ``n_chars``.

    Rows with the same id do not precede each other, so duplicate rows get the same result. Null ids sort last.
    """
    deduped_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose remaining text contains a benchmark item. Duplicate rows get the same result."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` of each document chunk and its ``offset`` in a 2,048-token sequence.

    ``tabloom.llm.packing.assemble_sequences`` combines the chunks into one row per ``sequence_id``. Duplicate rows
    are packed once per occurrence, and empty text produces only the end token.
    """
    return split_and_pack(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus-stages") as staging:
        for _, stage in filter_stages:
            docs = staging.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "packed-corpus")
