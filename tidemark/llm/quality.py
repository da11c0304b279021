"""Quality filtering with two fixed thresholds and robust outlier detection per language and source.

Each text is mapped to a feature vector, transformed to be roughly normal. A minimum covariance determinant (MCD)
model captures a group's typical texts even under heavy contamination, and texts with a large Mahalanobis distance
from the model are rejected. Document length is not a feature, so long texts are not penalized.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    lit,
    log,
    rint,
    sqrt,
    try_divide,
    when,
)

from tidemark.llm import arrays
from tidemark.llm.blocks import split_batches
from tidemark.llm.documents import replicate_rows, select_columns, row_hash, text_bytes
from tidemark.llm.joins import broadcast_or_salted_join
from tidemark.llm.robust import fit_mcd, squared_distance
from tidemark.llm.scratch import checkpoint_reliably, scratch_space
from tidemark.llm.tasks import Columns, map_batches
from tidemark.llm.words import Words

# The characters that each statistic counts.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_marks": string.punctuation,
}

STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *CHARACTER_CLASSES,
)

# Ratio features as (numerator, denominator, minimum spread after the arcsine square root transform). Most texts have
# no symbols or repeats, so without this floor a single symbol would give an infinite distance.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_capitals", "word_chars", 0.05),
    ("n_marks", "word_chars", 0.04),
    ("n_dup_lines", "n_lines", 0.2),
    ("n_repeat_words", "n_words", 0.2),
)
_MIN_WORD_LENGTH_SPREAD = 0.08

_HASH_COLUMNS = ("lang", "source", "text")
_PASSTHROUGH_COLUMNS = ("doc_id", "row_hash", "own_group", "language_group")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and the minimum number of distinct texts required to fit a model."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 6.0
    support: float = 0.6
    min_group_texts: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute statistics for each ``text`` and evaluate it against its ``lang`` and ``source`` group.

    Returns one row per input row, with ``doc_id``, ``row_hash``, the :data:`CHARACTER_CLASSES` counts, and:

    ``n_words``, ``word_chars``   the number of words, and of code points in them
    ``n_lines``, ``n_dup_lines``  the number of non-blank lines, and of those that duplicate an earlier line
    ``n_repeat_words``            the number of words in repeated trigrams
    ``base_failed``               whether the text has too few words or too many repeated words
    ``distance``                  the Mahalanobis distance; NULL if the base checks failed or no model is available
    ``kept``                      whether the text passed the base checks and is not an outlier

    Models are fitted on all texts that pass the base checks. Texts are deduplicated for fitting so that a heavily
    duplicated one cannot dominate the model, and all duplicates get the same result. A source with too few texts falls
    back to its language's model, and a language with too few uses only the fixed thresholds. NULL is treated as a
    regular language or source. NULL or blank text has zero words. IDs may be NULL or non-unique. Other columns are
    ignored, and empty input produces empty output.
    """
    group_keys = row_hash("lang", "source").alias("own_group"), row_hash("lang").alias(
        "language_group"
    )
    input_df = select_columns(docs, "doc_id", *_HASH_COLUMNS).select(
        "doc_id", row_hash(*_HASH_COLUMNS), *group_keys, text_bytes()
    )
    schema = ", ".join(f"{name} LONG" for name in (*_PASSTHROUGH_COLUMNS, *STATISTICS))
    text_stats = map_batches(
        input_df,
        lambda batches: map(_compute_text_statistics, split_batches(batches)),
        schema,
    )
    n_words = col("n_words")
    vector = col("vector")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    min_spreads = [_MIN_WORD_LENGTH_SPREAD, *(spread for *_, spread in _RATIO_FEATURES)]

    with scratch_space(docs.sparkSession) as scratch:
        results = scratch.table(text_stats).withColumns(
            {
                "base_failed": base_failed,
                "vector": when(~base_failed, _build_feature_vector()),
            }
        )
        features = (
            results.filter("NOT base_failed AND word_chars > 0")
            .select(*_PASSTHROUGH_COLUMNS[1:], vector)
            .distinct()
        )
        features = scratch.table(
            features.select(
                explode(array("own_group", "language_group")).alias("group"), vector
            )
        )
        models = fit_mcd(
            features,
            min_spreads,
            scratch,
            rules.support,
            min_rows=rules.min_group_texts,
        )

        for group in ("own_group", "language_group"):
            results = broadcast_or_salted_join(
                results, models.toDF(group, f"{group}_model"), group, spread_by="doc_id"
            )
        results = results.withColumn(
            "model", coalesce("own_group_model", "language_group_model")
        )
        results = results.withColumn(
            "distance", sqrt(squared_distance(len(min_spreads)))
        )
        passed = ~col("base_failed") & coalesce(
            col("distance") <= rules.max_distance, lit(True)
        )
        return checkpoint_reliably(
            results.select(
                "doc_id",
                *STATISTICS,
                "base_failed",
                "distance",
                passed.alias("kept"),
                "row_hash",
            )
        )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    return replicate_rows(
        docs, evaluate_quality(docs, rules), col("kept"), _HASH_COLUMNS
    )


def _build_feature_vector() -> Column:
    """Build the vector of transformed statistics, quantized to multiples of 1/1024 so sums are exact in any order."""
    features = [log(try_divide("word_chars", "n_words"))]
    features += [
        asin(sqrt(try_divide(numerator, denominator)))
        for numerator, denominator, _ in _RATIO_FEATURES
    ]
    return array(*(rint(feature * 1024) / 1024 for feature in features))


def _compute_text_statistics(docs: pa.RecordBatch) -> Columns:
    words = Words(docs["text"])
    texts = docs["text"].to_pylist()
    starts, hashes = words.ngrams(3)
    repeat_starts = starts[
        arrays.count_occurrences_in_row(hashes, words.rows[starts]) > 1
    ]
    repeat_mask = np.zeros(len(words.starts), bool)
    repeat_mask[repeat_starts[:, None] + np.arange(3)] = True
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]

    def count_characters(characters: str) -> list[int]:
        excluded_bytes = bytes(range(256)).translate(None, characters.encode())
        return [len(text.translate(None, excluded_bytes)) for text in texts]

    return {
        **{name: docs[name] for name in _PASSTHROUGH_COLUMNS},
        "n_words": np.diff(words.bounds),
        "word_chars": arrays.row_sums(
            words.in_word & (words.data & 0xC0 != 0x80), words.text_bounds
        ),
        "n_lines": [len(doc_lines) for doc_lines in lines],
        "n_dup_lines": [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        "n_repeat_words": arrays.row_sums(repeat_mask, words.bounds),
        **{
            name: count_characters(characters)
            for name, characters in CHARACTER_CLASSES.items()
        },
    }
