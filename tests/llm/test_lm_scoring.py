"""Test backoff scores against brute-force n-gram counts and hand-computed values."""

import math
import random
from collections import Counter

import pytest

from tests.llm import support
from tests.llm.support import (
    create_documents_df,
    apply_word_edits,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import assert_tables_equal, rows, run_sql
from tidemark.llm import queries, sql
from tidemark.llm.lm_scoring import backoff_scores


def ngrams(text: str | None, order: int) -> Counter:
    words = tuple(split_words(text, lower=True))
    return Counter(
        words[end - n : end]
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def reference_log10_score(text: str | None, counts: Counter, order: int) -> float:
    def score_ngram(ngram: tuple) -> float:
        if len(ngram) == 1:
            return max(counts[ngram], 1) / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tuple(split_words(text, lower=True))
    return sum(
        math.log10(score_ngram(words[max(0, end - order) : end]))
        for end in range(1, len(words) + 1)
    )


def assert_leave_one_out_scores(result_df, documents: list[tuple], order: int) -> None:
    per_doc_counts = [ngrams(row[1], order) for row in documents]
    totals = sum(per_doc_counts, Counter())
    expected = [
        (row[0], counts[()], reference_log10_score(row[1], totals - counts, order))
        for row, counts in zip(documents, per_doc_counts)
    ]
    assert rows(result_df, "doc_id", "n_words", "log10_score") == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_query_matches_reference_sql(spark, sample):
    assert_tables_equal(
        queries.backoff_scores(spark, sample),
        run_sql(sample, sql.load_statement("backoff_scores")),
    )


def test_scores_with_training_corpus_match_hand_computed_values(spark):
    training_df = create_documents_df(
        spark, [(1, "a b c"), (2, "a b d"), (3, "c a"), (4, None)]
    )
    (row,) = backoff_scores(
        create_documents_df(spark, [(9, "A b c a x")]), training_df
    ).collect()
    expected_score = 3 / 8 * (2 / 3) * (1 / 2) * (0.4 * 1 / 2) * (0.4**2 * 1 / 8)
    assert tuple(row) == pytest.approx(
        (9, 5, 1, 3, math.log10(expected_score), expected_score ** (-1 / 5))
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(0)
    sentences = [generate_text(seed, 8) for seed in range(40)]
    training_docs = [
        (doc_id, " ".join(rng.choices(sentences, k=10))) for doc_id in range(50)
    ]
    words = " ".join(rng.choices(sentences, k=10)).split()
    docs_df = create_documents_df(
        spark, [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    )
    (_, original_ppl), (_, shuffled_ppl) = rows(
        backoff_scores(docs_df, create_documents_df(spark, training_docs)),
        "doc_id",
        "perplexity",
    )
    assert 50 * original_ppl < shuffled_ppl


@pytest.mark.parametrize("order", [1, 5])
def test_non_default_ngram_orders_with_multi_hop_shuffle(spark, as_if_large, order):
    documents = [
        (doc_id, apply_word_edits(generate_text(doc_id % 7, 80), doc_id, 9))
        for doc_id in range(60)
    ]
    scores_df = backoff_scores(
        create_documents_df(spark, documents), order=order, block_bytes=6000
    )
    assert_leave_one_out_scores(scores_df, documents, order)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = support.make_edge_case_documents()
    assert_leave_one_out_scores(
        backoff_scores(
            support.with_conflicting_columns(create_documents_df(spark, documents))
        ),
        documents,
        3,
    )


def test_null_text_has_null_perplexity_and_empty_input_has_no_scores(spark):
    assert rows(backoff_scores(create_documents_df(spark, [(1, None)]))) == [
        (1, 0, 0, 0, 0.0, None)
    ]
    assert rows(backoff_scores(create_documents_df(spark, []))) == []
