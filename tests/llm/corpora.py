"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that operators use internally. Test tables include them all to expose name collisions.
CLASHING_NAMES = (
    "doc",
    "variant",
    "spans",
    "kept",
    "size",
    "shard",
    "offset",
    "n_words",
    "record",
    "host",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS ",
    "\x00 nul \x00\x00 \x1f",
    "no break   wide　 \u0085 spaces   x",
    "Ünïcödé İİ 日本語のテキスト 🙂🙂 é",
    "it's they'll 'tis <|endoftext|> a<|endoftext|><|endoftext|>b  <|endoftext",
    "x" * 5000,
    "again " * 300,
    "line\nline\n\n\nline \nline\r\n \n \n# * $ % & | < >",
)


def generate_text(
    rng: random.Random, n_words: int, vocab_size: int = 400, prefix: str = "w"
) -> str:
    """Generate words with Zipf-like frequencies, separated by spaces and occasional newlines."""
    ranks = rng.choices(
        range(vocab_size), [1 / (rank + 2) for rank in range(vocab_size)], k=n_words
    )
    return "".join(f"{prefix}{rank}" + rng.choice("     \n") for rank in ranks).rstrip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids to the texts and append edge-case texts, null and extreme ids, a duplicate id and duplicate rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (None, rows[0][1]),
        (None, "no id"),
        (-(2**63), "least id"),
        (1, rows[2][1]),
        rows[3],
        rows[3],
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def write_table(
    folder: Path,
    name: str,
    rows: Sequence[Sequence],
    columns: Sequence[str],
    n_files: int = 2,
) -> str:
    """Write rows of an integer id and strings as a Parquet table in ``folder``, adding ``CLASHING_NAMES`` columns."""
    types = [pa.int64(), *[pa.string()] * (len(columns) - 1)]
    arrays = {
        column: pa.array([row[i] for row in rows], types[i])
        for i, column in enumerate(columns)
    }
    table = pa.table(
        arrays
        | {
            column: pa.array(["extra"] * len(rows), pa.string())
            for column in CLASHING_NAMES
        }
    )
    (folder / f"{name}.parquet").mkdir(parents=True)
    for part in range(n_files):
        part_table = table.take(pa.array(range(part, len(rows), n_files), pa.int64()))
        pq.write_table(part_table, folder / f"{name}.parquet/{part}.parquet")
    return str(folder)


def write_documents(folder: Path, rows: Sequence[Sequence]) -> str:
    """Write rows of (doc_id, text) or (doc_id, text, lang) to the documents table in ``folder``."""
    return write_table(
        folder,
        "documents",
        [(*row, "en")[:3] for row in rows],
        ["doc_id", "text", "lang"],
    )


def documents(spark: SparkSession, folder: Path, rows: Sequence[Sequence]) -> DataFrame:
    return spark.read.parquet(f"{write_documents(folder, rows)}/documents.parquet")


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
