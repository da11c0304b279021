"""Test exact deduplication against a pure Python reference that groups documents by full-text hash."""

import hashlib
from collections import Counter, defaultdict

import pytest

from tests.llm import support
from tests.llm.support import create_documents_df, sort_rows, generate_text
from tests.support import assert_tables_equal, rows, run_sql
from tidemark.llm import queries, sql
from tidemark.llm.exact_dedup import exact_duplicate_groups


def assert_groups(result_df, documents: list[tuple]) -> None:
    groups = defaultdict(list)
    for doc_id, text, *_ in documents:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    keep_ids = {
        digest: max(set(ids) - {None}, default=None) for digest, ids in groups.items()
    }
    actual = rows(result_df, "text_sha256", "doc_id", "keep_id", "group_size", "kept")
    expected = [
        (digest, doc_id, keep_ids[digest], len(ids))
        for digest, ids in groups.items()
        for doc_id in ids
    ]
    assert [row[:4] for row in actual] == sort_rows(expected)
    assert Counter(row[:2] for row in actual if row[4]) == Counter(keep_ids.items())


def test_query_matches_reference_sql(spark, sample):
    assert_tables_equal(
        queries.exact_duplicates(spark, sample),
        run_sql(sample, sql.load_statement("exact_duplicates")),
    )


@pytest.mark.parametrize("digest_bits", [1, 64])
def test_groups_only_identical_texts_despite_hash_collisions(spark, digest_bits):
    texts = [
        "a. b.",
        "b. a.",
        "a.  b.",
        "A. b.",
        "a. b.\n",
        "a.",
        "b.",
        "c.",
        "é",
        "é",
        "." * 600,
        "." * 601,
    ]
    texts += [generate_text(seed, 30) for seed in range(40)]
    documents = list(enumerate(texts * 2 + texts[:1] * 60))
    assert_groups(
        exact_duplicate_groups(
            create_documents_df(spark, documents),
            chunk_bytes=4,
            digest_bits=digest_bits,
        ),
        documents,
    )


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(1, 8000)
    result_df = exact_duplicate_groups(
        create_documents_df(spark, [(1, text), (2, "Shifted " + text)])
    )
    (_, original_digests), (_, shifted_digests) = rows(
        result_df, "doc_id", "recipe.digests"
    )
    assert (
        30 < len(original_digests) < 120
        and len(set(original_digests) - set(shifted_digests)) <= 2
    )


def test_distinguishes_invalid_utf8_texts(spark):
    docs = spark.sql(
        "SELECT col1 AS doc_id, string(unhex(col2)) AS text FROM VALUES (1, 'FF'), (2, 'FE'), (3, 'FF')"
    )
    assert rows(exact_duplicate_groups(docs), "doc_id", "keep_id") == [
        (1, 3),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize(
    "documents", [support.make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, documents):
    assert_groups(
        exact_duplicate_groups(
            support.with_conflicting_columns(create_documents_df(spark, documents))
        ),
        documents,
    )
