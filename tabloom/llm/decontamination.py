"""Detect short benchmark items inside long documents using only DataFrame operations.

The Jaccard similarity between an item and a document that quotes it is close to 0, so standard MinHash is a poor
fit. Containment MinHash (Koslicki and Zabeti, 2019) instead measures how much of the item's bottom-k signature
occurs in the document's shingles. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size and each
partition is tuned to its upper bound: signatures are longer than the maximum number of missing shingles, so there
are no false negatives. Candidates are then verified against the exact shingles.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import require_columns
from tabloom.llm.shuffle.documents import KEY_COLUMNS, KeyedDocuments
from tabloom.operators.joins import broadcast_if_small, estimate_size_bytes
from tabloom.runtime.session import broadcast_bytes
from tabloom.runtime.workspace import Workspace, materialize, workspace

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.75
# Partition p holds the items with up to SIZE_RATIO ** p shingles.
SIZE_RATIO = 1.5
# Signature values beyond the allowed misses, so that a few boilerplate phrases do not make a document a candidate.
EXTRA_SIGNATURE_VALUES = 3
# Number of 64-bit words in the bitmap that prefilters shingles before a shuffle (about 32 MB when broadcast).
SCREEN_WORDS = 1 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per document row and ``benchmark(item_id, text)`` item that it contains.

    Columns: ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and their ratio ``containment``, which
    is at least ``min_containment``. Words are lower-cased runs of letters and digits, so matching ignores case and
    punctuation. An item with fewer than ``shingle_words`` words is a single shingle and must match in full. Null
    texts and texts without words never match, duplicate items count once, and null ids are preserved.
    """
    keyed_docs = KeyedDocuments(documents)
    return keyed_docs.per_row(
        _matches(keyed_docs, benchmark, min_containment, shingle_words)
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, preserving all columns."""
    keyed_docs = KeyedDocuments(documents)
    return keyed_docs.without(
        _matches(keyed_docs, benchmark, min_containment, shingle_words)
    )


def _matches(
    keyed_docs: KeyedDocuments,
    benchmark: DataFrame,
    min_containment: float,
    shingle_words: int,
) -> DataFrame:
    require_columns(benchmark, ["item_id", "text"])
    if not 0 < min_containment <= 1 or shingle_words < 1:
        raise ValueError(
            "min_containment must lie in (0, 1] and shingle_words must be positive"
        )
    with workspace(benchmark.sparkSession, "decontamination") as tables:
        items = tables.save(
            _partitioned_items(benchmark, Fraction(str(min_containment)), shingle_words)
        )
        widths = sorted(
            width for (width,) in items.select("width").distinct().collect()
        ) or [shingle_words]
        candidates = tables.save(
            _candidates(keyed_docs.distinct, items, widths, tables)
        )
        return materialize(
            _verify_candidates(keyed_docs.distinct, items, candidates, widths, tables),
            "contamination",
        )


def _partitioned_items(
    benchmark: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return each distinct item with its shingles, maximum number of missing shingles and MinHash signature."""
    tokenized = (
        benchmark.select("item_id", _words().alias("words"))
        .where(F.size("words") > 0)
        .distinct()
    )
    width = F.least(F.size("words"), F.lit(shingle_words))
    shingled = tokenized.select(
        F.unhex(F.md5(F.to_json(F.struct("item_id", "words")))).alias("item"),
        "item_id",
        width.alias("width"),
        F.array_distinct(_shingles(F.col("words"), width)).alias("shingles"),
    )

    def max_missing(size: Column) -> Column:
        return F.floor(
            size.cast("bigint")
            * (threshold.denominator - threshold.numerator)
            / threshold.denominator
        )

    size = F.size("shingles")
    partition_bound = F.ceil(F.pow(SIZE_RATIO, F.ceil(F.log(SIZE_RATIO, size))))
    # Hashing an array is equivalent to hashing its elements as separate arguments, as the document side does.
    hashes = F.array_sort(
        F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    )
    signature = F.slice(
        hashes, 1, (max_missing(partition_bound) + EXTRA_SIGNATURE_VALUES).cast("int")
    )
    return shingled.withColumns({"may_lack": max_missing(size), "signature": signature})


def _candidates(
    documents: DataFrame, items: DataFrame, widths: list[int], tables: Workspace
) -> DataFrame:
    """Return the (document, item) pairs with at most ``may_lack`` signature hashes missing from the document."""
    index = items.select(
        "item",
        (F.size("signature") - F.col("may_lack")).alias("needed"),
        F.explode("signature").alias("hash"),
    )
    doc_hashes = _explode_word_windows(documents, widths, F.xxhash64, "hash")
    if index.agg(estimate_size_bytes(index)).first()[0] <= broadcast_bytes(
        items.sparkSession
    ):
        matches = doc_hashes.join(F.broadcast(index), "hash")
    else:
        matches = _screened(doc_hashes, index, tables).join(index.hint("merge"), "hash")
    match_counts = matches.groupBy(*KEY_COLUMNS, "item", "needed").agg(
        F.size(F.collect_set("hash")).alias("found")
    )
    return match_counts.where("found >= needed").select(*KEY_COLUMNS, "item")


def _screened(doc_hashes: DataFrame, index: DataFrame, tables: Workspace) -> DataFrame:
    """Prefilter with a fixed-size bitmap, dropping most rows whose ``hash`` is not in the index."""
    word = F.pmod(F.shiftright("hash", 6), F.lit(SCREEN_WORDS))
    bit = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap = tables.save(
        index.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    )
    return doc_hashes.join(
        F.broadcast(bitmap),
        (word == F.col("word")) & (bit.bitwiseAND(F.col("bits")) != 0),
        "left_semi",
    )


def _verify_candidates(
    documents: DataFrame,
    items: DataFrame,
    candidates: DataFrame,
    widths: list[int],
    tables: Workspace,
) -> DataFrame:
    """Return the candidates whose exact containment meets the threshold.

    Each candidate document is tokenized once, however many items it quotes, and most shingles that match no item are
    dropped before the shuffle. The cost is linear in document length, even for a page containing a whole benchmark.
    """
    candidate_docs = documents.join(
        broadcast_if_small(candidates.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_semi"
    )
    doc_shingles = _explode_word_windows(
        candidate_docs, widths, partial(F.concat_ws, " "), "shingle"
    ).withColumn("hash", F.xxhash64("shingle"))
    candidate_items = items.join(
        candidates.select("item").distinct(), "item", "left_semi"
    )
    item_hashes = candidate_items.select(F.explode("shingles").alias("shingle")).select(
        F.xxhash64("shingle").alias("hash")
    )
    filtered_shingles = _screened(doc_shingles, item_hashes, tables).drop("hash")

    pair_columns = [*KEY_COLUMNS, "item", "item_id", "may_lack", "item_shingles"]
    pairs = candidates.join(
        items.withColumn("item_shingles", F.size("shingles")), "item"
    )
    item_shingles = pairs.select(*pair_columns, F.explode("shingles").alias("shingle"))
    shared_shingles = item_shingles.join(
        filtered_shingles.hint("merge"), [*KEY_COLUMNS, "shingle"], "left_semi"
    )
    overlap_counts = shared_shingles.groupBy(*pair_columns).agg(
        F.count("*").cast("int").alias("shared_shingles")
    )
    verified = overlap_counts.where("item_shingles - shared_shingles <= may_lack").drop(
        "item", "may_lack"
    )
    return verified.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def _explode_word_windows(
    documents: DataFrame,
    widths: list[int],
    combine: Callable[..., Column],
    output_col: str,
) -> DataFrame:
    """Return the key and ``combine(*words)`` for every sliding window of each width, null-padded past the end."""
    # Unlike a higher-order function over the positions, exploding them stays within whole-stage codegen.
    positions = documents.select(*KEY_COLUMNS, _words().alias("words")).select(
        *KEY_COLUMNS, "words", F.posexplode_outer("words")
    )
    ngram_exprs = [
        combine(*[F.get("words", F.col("pos") + offset) for offset in range(width)])
        for width in widths
    ]
    return positions.select(
        *KEY_COLUMNS,
        (F.explode(F.array(*ngram_exprs)) if len(widths) > 1 else ngram_exprs[0]).alias(
            output_col
        ),
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _shingles(words: Column, width: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, width), " ")
    )
