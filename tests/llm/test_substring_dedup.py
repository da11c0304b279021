"""Test substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    nulls_last_key,
    generate_text,
)
from tests.support import rows
from tidemark.llm import queries, substring_dedup
from tidemark.llm.substring_dedup import remove_repeated_substrings
from tidemark.llm.suffixes import SuffixArray
from tidemark.llm.tally import ShufflePlan


def reference_substring_dedup(documents: list[tuple], length: int = 50) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in documents]
    first_id_by_window = {}
    results = []
    for doc_id, text in sorted(texts, key=lambda row: nulls_last_key(row[0])):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                first_id_by_window.setdefault(text[start : start + length], doc_id)
                != doc_id
            ):
                removal_mask[start : start + length] = b"\1" * length
        spans = [
            (match.start(), len(match[0]))
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sort_rows(results)


def run_substring_dedup(docs_df, **options) -> list[tuple]:
    return rows(
        remove_repeated_substrings(docs_df, **options),
        "doc_id",
        "n_bytes",
        "removed",
        "kept",
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.text("ab\0", min_size=4, max_size=4), st.integers(0, 5))))
def test_longest_previous_factors_match_brute_force(suffixes):
    prefixes = np.frombuffer(
        "".join(text for text, _ in suffixes).encode(), np.uint8
    ).reshape(-1, 4)
    suffix_array = SuffixArray(
        prefixes,
        np.full(len(suffixes), 4),
        np.array([position for _, position in suffixes]),
    )
    assert suffix_array.longest_previous_factors().tolist() == [
        max(
            (
                len(commonprefix([text, other]))
                for other, other_position in suffixes
                if other_position < position
            ),
            default=0,
        )
        for text, position in suffixes
    ]


def test_query_matches_brute_force(spark, sample):
    assert rows(queries.repeated_substrings(spark, sample)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_substring_dedup(
            support.load_sample_documents(sample)
        )
    ]


def test_matches_require_fifty_bytes_and_do_not_span_document_boundaries(spark):
    passage, other = (hashlib.sha512(seed).hexdigest() for seed in (b"a", b"b"))
    texts = [
        passage + passage,
        f"<{passage[:49]}>",
        f"<{passage[3:53]}>",
        other[:30],
        other[30:60],
        other[:60],
    ]
    result_df = remove_repeated_substrings(
        create_documents_df(spark, enumerate(texts), partitions=1)
    )
    assert [text for _, text in rows(result_df, "doc_id", "text")] == [
        *texts[:2],
        "<>",
        *texts[3:],
    ]


@pytest.mark.parametrize("length", [16, 50])
def test_overlapping_periodic_and_skewed_repeats_with_multi_hop_shuffle(
    spark, as_if_large, length
):
    rng = random.Random(length)
    fragments = [generate_text(seed, 30) for seed in range(6)] + [
        "ab" * 80,
        "\0" * 90,
        "é" * 40,
    ]

    def join_random_fragments() -> str:
        parts = (
            fragment[rng.randrange(40) : rng.randrange(40, 220)]
            for fragment in rng.choices(fragments, k=4)
        )
        return generate_text(rng.random(), 2).join(parts)

    documents = [(rng.randrange(100), join_random_fragments()) for _ in range(150)] + [
        (-1, fragments[0])
    ] * 70
    options = {"min_length": length, "hot_segments": 40, "block_bytes": 12_000}
    assert run_substring_dedup(
        create_documents_df(spark, documents), **options
    ) == reference_substring_dedup(documents, length)


def make_record_batch(texts: list[str], first_id: int = 0) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": first_id + np.arange(len(texts)),
            "text": [text.encode() for text in texts],
        }
    )


def test_bucket_emits_one_response_per_block_across_sort_batches(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SEGMENTS_PER_SORT", 10)
    finder = substring_dedup._DuplicateFinder(50, 4096, ShufflePlan((1,), 40))
    chunks = []
    for block in range(3):
        batch = make_record_batch([generate_text(1, 400)], first_id=block)
        labels = substring_dedup._SegmentLabels(batch, 50)
        *_, message = finder.send(block, batch, labels, np.full(len(labels.keys), 3))
        chunks.append(message["segments"][0])
    _, *responses = finder.receive(pa.table({"segments": chunks}), hop=0)
    assert sorted(block for response in responses for block in response["block"]) == [
        1,
        2,
    ]


def test_duplicates_within_a_block_do_not_create_hot_keys():
    single, duplicated = (
        substring_dedup._SegmentLabels(
            make_record_batch([generate_text(1, 40)] * n_copies), 50
        )
        for n_copies in (1, 500)
    )
    assert duplicated.recurs.all() and np.array_equal(
        duplicated.keys[duplicated.weights], single.keys
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = support.make_edge_case_documents()
    assert run_substring_dedup(
        support.with_conflicting_columns(create_documents_df(spark, documents))
    ) == reference_substring_dedup(documents)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, documents):
    assert run_substring_dedup(
        create_documents_df(spark, documents)
    ) == reference_substring_dedup(documents)


def test_texts_are_shuffled_only_once(spark, capsys):
    result_df = remove_repeated_substrings(
        create_documents_df(
            spark, [(1, generate_text(1, 50)), (2, generate_text(1, 50))]
        )
    )
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    # Expect one exchange each for blocks, labels, label counts, segments and segment matches.
    assert (plan.count("- Exchange "), plan.count("ReusedExchange")) == (5, 1)
