"""Document scoring with a stupid-backoff n-gram language model.

See Brants et al., "Large Language Models in Machine Translation", 2007. The model is a table of n-gram counts over
the whole corpus, partitioned by n-gram hash and never pruned. Documents are exploded into n-grams, joined to that
table, and aggregated. ``sql/backoff_scores.sql`` is the row-based equivalent of this plan; here the data is shuffled
as compressed column chunks (see :mod:`tidemark.llm.tally`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from tidemark.llm import arrays
from tidemark.llm.blocks import BLOCK_BYTES, serialize_blocks
from tidemark.llm.documents import select_columns, text_bytes
from tidemark.llm.scratch import checkpoint_reliably
from tidemark.llm.tally import ShufflePlan, KeyCounter
from tidemark.llm.tasks import Columns
from tidemark.llm.words import Words

_SCORES_SCHEMA = (
    "doc_id LONG, n_words LONG, n_unseen LONG, n_backoffs LONG, log10_score DOUBLE"
)


def backoff_scores(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    hash_bits: int = 56,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document's ASCII-lowercased words given up to ``order - 1`` words of preceding context.

    A word's score is the count of its longest known n-gram divided by the count of that n-gram's context, multiplied
    by ``discount`` for each backoff step. Out-of-vocabulary words get a count of one. Counts come from the ``text``
    column of ``training_docs``. If it is omitted, scoring is leave-one-out over ``docs``, so that a document cannot
    inflate its own score.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_unseen`` (out-of-vocabulary words), ``n_backoffs``,
    ``log10_score`` (summed over all words) and ``perplexity``. Scores can rank texts but are not probabilities.

    NULL or blank text scores 0 and has NULL perplexity. IDs are only passed through, so they may be NULL or
    non-unique. Duplicate rows raise each other's scores, as any duplicate texts do. Other columns are ignored, and
    empty input produces empty output.

    N-grams are keyed by a hash of ``hash_bits`` bits, at most 64. With n distinct n-grams, a fraction of
    n / 2**hash_bits collide and have their counts merged.
    """
    if order < 1 or not 0 < discount <= 1 or not 32 <= hash_bits <= 64:
        raise ValueError("Need order >= 1, 0 < discount <= 1, and 32 to 64 hash bits.")

    def build_blocks(df: DataFrame, counted: bool, scored: bool) -> DataFrame:
        df = df.withColumns({"text": text_bytes(), "counted": lit(counted)})
        return serialize_blocks(df, block_bytes).withColumn("scored", lit(scored))

    blocks = build_blocks(
        select_columns(docs, "doc_id", "text"),
        counted=training_docs is None,
        scored=True,
    )
    if training_docs is not None:
        blocks = blocks.union(
            build_blocks(
                select_columns(training_docs, "text"), counted=True, scored=False
            )
        )
    blocks = checkpoint_reliably(blocks)

    counter = KeyCounter(
        partial(_Ngrams, order=order), ShufflePlan.of(blocks, hash_bits)
    )
    counts = checkpoint_reliably(counter.count(blocks.drop("scored")))
    scores = counter.join(
        blocks.filter("scored"),
        counts,
        partial(_score_block, discount=discount),
        _SCORES_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


class _Ngrams:
    """A block's n-grams in ascending order of length, preceded by one empty n-gram per text holding its word count."""

    def __init__(self, docs: pa.RecordBatch, order: int):
        words = Words(docs["text"], lower=True)
        self.word_bounds = words.bounds
        self.word_rows = words.rows
        self.firsts, hashes = zip(*(words.ngrams(n) for n in range(1, order + 1)))
        self.keys = np.concatenate([np.zeros(len(docs), np.uint64), *hashes])
        self.bounds = arrays.lengths_to_bounds([len(docs), *map(len, hashes)])
        self.weights = np.ones(len(self.keys), np.int32)
        self.weights[: len(docs)] = np.diff(words.bounds)
        self.counted = docs["counted"][0].as_py()
        self.weights *= self.counted


def _score_block(
    _: int, docs: pa.RecordBatch, ngrams: _Ngrams, totals: np.ndarray, discount: float
) -> Iterator[Columns]:
    bounds = ngrams.word_bounds
    rows = ngrams.word_rows

    def get_leave_one_out_counts(n: int) -> np.ndarray:
        """Return the count of the n-gram ending at each word, excluding its own document's contribution."""
        key_slice = slice(*ngrams.bounds[n : n + 2])
        starts = ngrams.firsts[n - 1]
        doc_counts = (
            arrays.count_occurrences_in_row(ngrams.keys[key_slice], rows[starts])
            if ngrams.counted
            else 0
        )
        counts = np.zeros(len(rows), np.int64)
        counts[starts + n - 1] = totals[key_slice] - doc_counts
        return counts

    counts, corpus_words = (
        get_leave_one_out_counts(1),
        (totals[: len(docs)] - ngrams.weights[: len(docs)])[rows],
    )
    ratios = counts.clip(min=1) / corpus_words.clip(min=1)
    backoffs = np.zeros_like(counts)
    is_unseen = counts == 0
    for n, starts in enumerate(ngrams.firsts[1:], 2):
        context_counts, counts = counts, get_leave_one_out_counts(n)
        seen_indices = np.flatnonzero(counts)
        ratios[seen_indices] = counts[seen_indices] / np.maximum(
            context_counts[seen_indices - 1], counts[seen_indices]
        )
        backoffs[starts + n - 1] += 1
        backoffs[seen_indices] = 0

    yield {
        "doc_id": docs["doc_id"],
        "n_words": np.diff(bounds),
        "n_unseen": arrays.row_sums(is_unseen, bounds),
        "n_backoffs": arrays.row_sums(backoffs, bounds),
        "log10_score": arrays.row_sums(
            np.log10(ratios) + backoffs * np.log10(discount), bounds, float
        ),
    }
