"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
VOCABULARY = [
    "".join(parts)
    for parts in product(
        ["ka", "lo", "mé", "tri", "su", "pan", "o", "ßi", "dre"], repeat=3
    )
]

# Names that collide with the operators' internal columns or duplicate an input column.
CONFLICTING_COLUMNS = (
    "kept key row row_hash size block node start copy position salt group serial chunks vector wanted order TEXT text"
).split()


def generate_text(seed: int, num_words: int, line_words: int = 40) -> str:
    """Generate random words, with a period after about one in ten and ``line_words`` words per line."""
    rng = random.Random(seed)
    words = [
        rng.choice(VOCABULARY) + "." * (rng.random() < 0.1) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def apply_word_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(2)
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with NULLs in each column, blank and very long texts, extreme and repeated ids, and duplicates."""
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 30_000, line_words=10_000)
    return [
        (1, base_text, "en", "web"),
        (1, base_text, "en", "web"),
        (1, generate_text(3, 90), "en", "books"),
        (2, None, "en", "web"),
        (3, "", None, "web"),
        (4, " \t\r\n\x0b\x0c\n", "en", None),
        (None, base_text, "en", "web"),
        (None, generate_text(4, 70), None, None),
        (None, None, None, None),
        (-(2**63), long_text, "en", "books"),
        (2**63 - 2, apply_word_edits(long_text, 5, 3), "en", "web"),
        (5, "a" * 5000, "en", "web"),
        (6, "\0" * 70 + " 😀 漢字 İ " + "a" * 60, "zh", "web"),
        (7, base_text.upper(), "en", "books"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of id, text and, optionally, language and source."""
    records = [dict(zip(SCHEMA.names, (*row, "en", "web"))) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def load_sample_documents(sample_dir: Path | str) -> list[tuple]:
    """Load a sample documents table as tuples accepted by :func:`create_documents_df`."""
    return list(
        zip(
            *pq.read_table(Path(sample_dir, "documents.parquet"), columns=SCHEMA.names)
            .to_pydict()
            .values()
        )
    )


def nulls_last_key(doc_id: int | None) -> int:
    return 2**63 - 1 if doc_id is None else doc_id


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Tuples sorted as ``tests.support.rows`` sorts a result."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
