"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm import support
from tests.llm.support import (
    create_documents_df,
    apply_word_edits,
    sort_rows,
    nulls_last_key,
    generate_text,
    split_words,
)
from tests.support import assert_tables_equal, rows, run_sql
from tidemark.llm import linkage, queries, sql
from tidemark.llm.jaccard_join import near_duplicate_groups, find_similar_texts


def shingles(text: str | None, length: int) -> set:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def reference_similar_pairs(
    shingle_sets: list[set], threshold: str
) -> dict[tuple[int, int], Fraction]:
    non_empty = [
        (index, shingle_set)
        for index, shingle_set in enumerate(shingle_sets)
        if shingle_set
    ]
    pairs = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(non_empty, 2)
        if x & y
    }
    return {
        pair: similarity
        for pair, similarity in pairs.items()
        if similarity >= Fraction(threshold)
    }


def assert_groups(
    result_df, documents: list[tuple], threshold: str = "0.8", length: int = 5
) -> None:
    documents = sorted(documents, key=lambda row: nulls_last_key(row[0]))
    shingle_sets = [shingles(row[1], length) for row in documents]
    roots = support.reference_connected_components(
        len(shingle_sets), reference_similar_pairs(shingle_sets, threshold)
    )
    expected = [
        (row[0], len(shingle_set), documents[root][0])
        for row, shingle_set, root in zip(documents, shingle_sets, roots)
    ]
    assert rows(result_df, "doc_id", "n_shingles", "component_id") == sort_rows(
        expected
    )
    representatives = Counter(rows(result_df.filter("kept"), "doc_id", "component_id"))
    assert representatives == Counter((documents[root][0],) * 2 for root in set(roots))


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate near-duplicate clusters with varied text lengths, shuffled ids and similarities on both sides of any threshold."""
    rng = random.Random(seed)
    sizes = (1, 4, 5, 6, 9, 13, 20, 33, 48, 60, 75, 95, 120, 150, 300)
    texts = [
        apply_word_edits(generate_text(n, n), rng.random(), rng.randrange(n // 12 + 3))
        for n in sizes
        for _ in range(20)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_query_matches_reference_sql(spark, sample):
    assert_tables_equal(
        queries.near_duplicates(spark, sample),
        run_sql(sample, sql.load_statement("near_duplicates")),
    )


@pytest.mark.parametrize(("threshold", "length"), [("0.8", 5), ("0.9", 1), ("0.55", 3)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, threshold, length):
    documents = sorted(generate_near_duplicates(length))
    first_id_by_text = {}
    members = [
        (
            doc_id,
            first_id_by_text.setdefault(tuple(split_words(text)) or doc_id, doc_id),
        )
        for doc_id, text in documents
    ]
    distinct_docs = [row for row in documents if row[0] in first_id_by_text.values()]
    expected = reference_similar_pairs(
        [shingles(text, length) for _, text in distinct_docs], threshold
    )
    result = find_similar_texts(
        create_documents_df(spark, documents), float(threshold), length
    )
    assert rows(result.pairs) == sorted(
        (distinct_docs[a][0], distinct_docs[b][0], float(value))
        for (a, b), value in expected.items()
    )
    assert rows(result.members) == members


def test_threshold_is_inclusive_across_band_boundaries(spark):
    documents = []
    for size in range(1, 60):
        for base_id, n_dropped in ((1000 * size, size), (1000 * size + 500, size + 1)):
            words = [f"w{base_id + index}" for index in range(5 * size + 4)]
            documents += [
                (base_id, " ".join(words)),
                (base_id + 1, " ".join(words[:-n_dropped]).upper()),
            ]
    result_df = near_duplicate_groups(create_documents_df(spark, documents))
    assert rows(result_df.filter("NOT kept"), "doc_id") == [
        (1000 * size + 1,) for size in range(1, 60)
    ]


def test_groups_skewed_cluster_and_transitive_chain_with_small_tiles(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(linkage, "TILE_NODES", 16)
    chain_words = generate_text(7, 900).split()
    documents = generate_near_duplicates(0) + [
        (1000 + n, apply_word_edits(generate_text(8, 100), n, n % 9))
        for n in range(200)
    ]
    documents += [
        (2000 - step, " ".join(chain_words[9 * step : 9 * step + 100]))
        for step in range(30)
    ]
    assert_groups(
        near_duplicate_groups(
            create_documents_df(spark, documents), block_bytes=60_000
        ),
        documents,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = support.make_edge_case_documents()
    assert_groups(
        near_duplicate_groups(
            support.with_conflicting_columns(create_documents_df(spark, documents))
        ),
        documents,
    )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, " "), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, documents):
    assert_groups(
        near_duplicate_groups(create_documents_df(spark, documents)), documents
    )
