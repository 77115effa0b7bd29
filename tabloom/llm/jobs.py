"""Predefined jobs that run each operator on a full table in a data directory and return row-level results.

Every job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import url_filters
from tabloom.llm.archives.reader import list_archives, read_index, read_records
from tabloom.llm.archives.writer import write_archives
from tabloom.llm.decontamination import find_contamination
from tabloom.llm.divergence import SourceAudit
from tabloom.llm.jaccard.join import JaccardJoin
from tabloom.llm.license_templates import BASE_PHRASES, NOTICES
from tabloom.llm.licenses import scan_licenses
from tabloom.llm.lines.dedup import LineDedup
from tabloom.llm.negatives.mining import NegativeMiner
from tabloom.llm.packing import split_into_pieces, pack_pieces
from tabloom.llm.quality.rules import QualityRules
from tabloom.llm.sharding import assign_shards, measure_documents, text_token_count
from tabloom.llm.shuffle.documents import text_bytes
from tabloom.llm.substring_dedup import deduplicate_substrings
from tabloom.llm.token_counts import count_tokens
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.storage import make_unique_path
from tabloom.runtime.workspace import materialize

TOKEN_LIMIT = 1024
SHARD_COUNT = 16
ANCHOR_STEP = 100
# Site allow/block rules for the crawl, as (verdict, host, path).
SITES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings`` or ``benchmark`` table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = split_into_pieces(documents)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 1,024-token context."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in earlier documents, and return word counts and a hash of the remaining words."""
    deduplicated = deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching site ``rule``, falling back to the pattern rules."""
    site_rules = url_filters.site_rules(
        create_local_dataframe(spark, SITES, "verdict string, host string, path string")
    )
    rules = site_rules.unionByName(url_filters.default_rules(spark))
    classified = url_filters.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        F.col("site_rule").alias("rule"),
        "verdict",
        "pattern_rule",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and perplexity, and whether it passes the quality filter."""
    return QualityRules().judge(read_corpus_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, read them back, and return each page's record metadata."""
    archive_dir = output_dir or make_unique_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    raw_records = read_records(read_index(list_archives(spark, archive_dir)))
    records = materialize(
        raw_records.withColumn("length", F.octet_length("payload")).drop(
            "payload", "url"
        ),
        "records",
    )
    responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("source")
    )
    responses = responses.agg(
        F.min("page_id").alias("source_page"), F.min("length").alias("payload_bytes")
    )
    resolved = records.withColumn("source", F.coalesce("refers_to", "record_id"))
    return resolved.join(materialize(responses, "responses"), "source", "left").select(
        "page_id",
        F.col("payload_bytes").cast("bigint"),
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("source_page")).alias(
            "refers_to"
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base licence phrase positions, licence labels and highest notice score."""
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), BASE_PHRASES + NOTICES
    )

    def format_labels(column_name: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{column_name}.label")), ",")

    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start_word").alias("first_word"),
        F.array_max("base.start_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes, tokens and rows, keeping identical texts in the same shard."""
    measured = measure_documents(
        read_corpus_table(spark, data_dir, "documents"), tokens=text_token_count(spark)
    )
    metadata = measured.select(
        "doc_id", "group", "size", "n_tokens", F.crc32(text_bytes()).alias("text_crc32")
    )
    return assign_shards(metadata, SHARD_COUNT).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 75% of the item's 5-word shingles."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine up to five hard negatives for each of the top five positives of every hundredth embedding."""
    return NegativeMiner().mine(
        read_corpus_table(spark, data_dir, "embeddings"),
        F.col("vec_id") % ANCHOR_STEP == 0,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents from all but the last, and return line counts and a text hash."""
    deduplicated = LineDedup().cut(read_corpus_table(spark, data_dir, "documents"))
    n_dropped = F.size("dropped").cast("bigint").alias("n_dropped")
    return deduplicated.select(
        "doc_id", "n_lines", n_dropped, F.sha2("text", 256).alias("kept_sha256")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language and its 200 most distinctive terms."""
    return SourceAudit().report(read_corpus_table(spark, data_dir, "documents"))


JOBS = (
    url_verdicts,
    warc_round_trip,
    quality_rules,
    license_scan,
    near_duplicates,
    line_dedup,
    substring_dedup,
    benchmark_leaks,
    source_divergence,
    token_counts,
    best_fit_packing,
    balanced_shards,
    hard_negatives,
)
