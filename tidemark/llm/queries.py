"""Predefined queries over the ``documents`` table. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, length, lit, sha2, size

from tidemark.llm import (
    exact_dedup,
    jaccard_join,
    line_dedup,
    lm_scoring,
    mixing,
    packing,
    quality,
    substring_dedup,
)
from tidemark.llm.documents import select_columns
from tidemark.operators.ranking import number_large_groups
from tidemark.sources.inputs import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
WEIGHT_CYCLE = (5.0, 2.0, 1.0)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct sources, sorted by code point with NULL last.

    Source cardinality can be as high as the number of hosts in a web crawl, so ranking uses range partitioning.
    """
    sources = select_columns(docs, "source").distinct().withColumn("corpus", lit(0))
    ranked = number_large_groups(sources, ["corpus"], [asc_nulls_last("source")])
    return ranked.select(
        "source", lit(list(weights))[col("position") % len(weights)].alias("weight")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of each remaining text."""
    return substring_dedup.remove_repeated_substrings(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on 5-word shingles."""
    return jaccard_join.near_duplicate_groups(read_documents(spark, data_dir)).drop(
        "row_hash"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return lm_scoring.backoff_scores(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents in order into 2,048-token sequences and return the position of each piece."""
    pieces = packing.pack_documents(
        read_documents(spark, data_dir), get_tokenizer_path(), END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mixture, capped at three epochs."""
    docs = read_documents(spark, data_dir)
    mixture_docs = mixing.mix_sources(docs, assign_cyclic_weights(docs)).documents
    return mixture_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the last in each group as the one to keep."""
    return exact_dedup.exact_duplicate_groups(read_documents(spark, data_dir)).drop(
        "recipe", "row_hash"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality.evaluate_quality(read_documents(spark, data_dir))
    return results.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line anywhere in the corpus."""
    deduplicated = line_dedup.remove_repeated_lines(read_documents(spark, data_dir))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "removed_lines", "text")
