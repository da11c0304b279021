"""Helpers to select columns from a document table and apply an operator's per-row decisions to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tidemark.llm.scratch import checkpoint_reliably

MAX_DOC_ID = 2**63 - 1

_COLUMN_TYPES = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
}


def _with_positional_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


def _resolve_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Resolve each name to its first matching column, for use on ``_with_positional_names(df)``."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"The table lacks the columns {missing}; it has {df.columns}.")
    columns = {name: col(f"c{df.columns.index(name)}") for name in names}
    return [
        (column.cast(_COLUMN_TYPES[name]) if name in _COLUMN_TYPES else column).alias(
            name
        )
        for name, column in columns.items()
    ]


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns, tolerating duplicate column names and names that differ only in case."""
    return _with_positional_names(df).select(*_resolve_columns(df, names))


def text_or_empty() -> Column:
    """Return ``text``, with NULL replaced by an empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, aliased to ``text``."""
    return text_or_empty().cast("binary").alias("text")


def doc_id_sort_key() -> Column:
    """Return a sort key for ``doc_id`` that orders NULLs last."""
    return coalesce("doc_id", lit(MAX_DOC_ID))


def row_hash(*names: str) -> Column:
    """Hash the named columns to distinguish, and break ties between, rows that share a ``doc_id``."""
    return xxhash64(*names, *map(isnull, names)).alias("row_hash")


def replicate_rows(
    docs: DataFrame, decisions: DataFrame, num_copies: Column, hash_cols: Sequence[str]
) -> DataFrame:
    """Repeat each row of ``docs`` ``num_copies`` times, preserving all columns.

    ``decisions`` has one row per row of ``docs``, with its ``doc_id`` and the ``row_hash`` of ``hash_cols``.
    Only keys whose row count changes are joined. If several rows share such a key, the row whose remaining
    columns sort first as JSON is used for every copy.
    """
    join_key = struct("doc_id", "row_hash").alias("key")
    counts = decisions.groupBy(join_key).agg(
        count("*").alias("present"), F.sum(num_copies.cast("int")).alias("wanted")
    )
    changes = checkpoint_reliably(counts.filter(col("wanted") != col("present")))

    positional_df = _with_positional_names(docs)
    hash_positions = {docs.columns.index(name) for name in hash_cols}
    other_cols = [
        f"row.{name}"
        for position, name in enumerate(positional_df.columns)
        if position not in hash_positions
    ]
    df = positional_df.select(
        struct("*").alias("row"), *_resolve_columns(docs, ["doc_id", *hash_cols])
    )
    df = df.select("row", "doc_id", row_hash(*hash_cols)).select("row", join_key)
    if not changes.filter(col("present") > 1).isEmpty():
        df = _merge_duplicate_keys(df, changes, to_json(struct(*other_cols)))

    repeat_count = coalesce("wanted", lit(1)).cast("int")
    replicated = df.join(changes, "key", "left").select(
        "row", explode(array_repeat(lit(0), repeat_count))
    )
    return replicated.select("row.*").toDF(*docs.columns)


def _merge_duplicate_keys(
    df: DataFrame, changes: DataFrame, sort_key: Column
) -> DataFrame:
    """Deduplicate the keys whose row count changes, and pass all other rows through."""
    duplicate_keys = changes.filter(col("present") > 1)
    deduplicated = (
        df.join(duplicate_keys, "key", "left_semi")
        .groupBy("key")
        .agg(min_by("row", sort_key).alias("row"))
    )
    return df.join(duplicate_keys, "key", "left_anti").unionByName(deduplicated)
