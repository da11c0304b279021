"""Test that sequence packing round-trips token ids and matches the optimal cut cost found by exhaustive search."""

import os
import re
import struct
import zlib
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm import support
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    nulls_last_key,
    generate_text,
)
from tests.support import rows
from tidemark.llm import queries, tokens
from tidemark.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def any_tokenizer(request) -> tuple[Tokenizer, tokens.Encoder]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, tokens.Encoder(tokenizer.to_str())


def tokenize_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def collect_contiguous_pieces(pieces_df, length: int) -> list:
    """Collect pieces in packed order, asserting that they are contiguous from offset 0 in each sequence."""
    pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in sequence))
        assert (
            offsets == (0, *accumulate(lengths))[:-1]
            and min(lengths) > 0
            and sum(lengths) <= length
        )
    return pieces


def count_greedy_sequences(texts: list[str]) -> int:
    """Count the sequences needed to pack whole sentences greedily, splitting only those longer than a sequence."""
    sentences = [re.split(r"(?<=[.!?])\s+|\s*\n\s*", text.strip()) for text in texts]
    sizes = iter(
        len(ids) - 1
        for ids in tokenize_texts([sentence for text in sentences for sentence in text])
    )
    end = 0
    for size in (
        next(sizes) + (sentence_num == len(text))
        for text in sentences
        for sentence_num in range(1, len(text) + 1)
    ):
        remaining = -end % 2048
        end += size + remaining * (remaining < size <= 2048)
    return -(-end // 2048)


def assert_round_trip(pieces: list, documents: list[tuple]) -> None:
    actual = []
    for piece in pieces:
        if piece.start == 0:
            actual.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start, piece.length) == (
            actual[-1][0],
            len(actual[-1][2]),
            len(piece.ids),
        )
        actual[-1][2].extend(piece.ids)
    expected = zip(documents, tokenize_texts([row[1] for row in documents]))
    assert sort_rows(actual) == sort_rows(
        (row[0], len(ids), ids) for row, ids in expected
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 35), st.sampled_from([0, 3, 20]))),
    st.sampled_from([3, 4, 20, 1000]),
)
def test_optimal_cut_cost_matches_exhaustive_search(steps, inner_penalty):
    boundaries = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(min(penalty, inner_penalty) for _, penalty in steps)]
    penalty_by_boundary = dict(zip(boundaries, penalties))

    def cost(start: int, end: int) -> int:
        return 10 - (end - start) + penalty_by_boundary.get(end, inner_penalty)

    min_costs = [0]
    for end in range(1, boundaries[-1] + 1):
        min_costs.append(
            min(
                min_costs[start] + cost(start, end)
                for start in range(max(0, end - 10), end)
            )
        )
    cuts = find_optimal_cuts(boundaries, penalties, 10, inner_penalty)
    assert (cuts[0], cuts[-1]) == (0, boundaries[-1]) and all(
        0 < end - start <= 10 for start, end in pairwise(cuts)
    )
    assert sum(cost(*window) for window in pairwise(cuts)) == min_costs[-1]


def test_splits_sentence_only_when_savings_outweigh_penalty():
    boundaries = [0, 6, 12, 18]
    penalties = [0, 1, 1, 0]
    assert find_optimal_cuts(boundaries, penalties, 10, inner_penalty=11) == [0, 10, 18]
    assert find_optimal_cuts(boundaries, penalties, 10, inner_penalty=13) == boundaries
    with pytest.raises(ValueError, match="sentence_cut_penalty <= inner_cut_penalty"):
        PackingConfig(sentence_cut_penalty=65)


FRAGMENTS = [*"aZ7.~'\0 \t\n\x0b\x1c  ́İΣ😀漢", "'s", "ing", "<|endoftext|>"]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoder_ids_match_tokenizer(any_tokenizer, texts):
    tokenizer, encoder = any_tokenizer
    ids, offsets, _ = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_sentences_end_at_punctuation_and_newlines_after_cache_eviction(
    monkeypatch, any_tokenizer
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 2)
    for _ in range(2):
        assert any_tokenizer[1].encode(
            pa.array(["it is. we go\nup", "so! no"])
        ).sentence_ends.tolist()[:2] == [3, 5]


def test_query_packs_each_token_once_in_order_with_little_padding(spark, sample):
    documents = support.load_sample_documents(sample)
    ids_by_doc = dict(
        zip(
            (row[0] for row in documents), tokenize_texts([row[1] for row in documents])
        )
    )
    pieces = collect_contiguous_pieces(queries.packed_pieces(spark, sample), 2048)
    packed_positions = [
        (piece.doc_id, piece.start + index)
        for piece in pieces
        for index in range(piece.length)
    ]
    assert packed_positions == [
        (doc_id, index)
        for doc_id in sorted(ids_by_doc)
        for index in range(len(ids_by_doc[doc_id]))
    ]
    for piece in pieces:
        expected_bytes = struct.pack(
            f"<{piece.length}I",
            *ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_bytes),
            len(ids_by_doc[piece.doc_id]),
        )
    n_sequences = len({piece.sequence_id for piece in pieces})
    assert n_sequences <= count_greedy_sequences([row[1] for row in sorted(documents)])
    assert len(packed_positions) >= 0.99 * 2048 * n_sequences


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    texts = ["a b c. d e", "f g. h i", "a b c d e. f g h i j. k"]
    pieces_df = pack_documents(
        create_documents_df(spark, enumerate(texts)),
        queries.get_tokenizer_path(),
        EOS_TOKEN_ID,
        PackingConfig(length=10),
    )
    assert rows(pieces_df, "sequence_id", "doc_id", "length") == [
        (0, 0, 7),
        (1, 1, 6),
        (2, 2, 6),
        (3, 2, 8),
    ]
    sequences = rows(assemble_sequences(pieces_df, pad_id=0, length=10))
    assert sequences[0] == (0, [*tokenize_texts(texts)[0], 0, 0, 0], [7])
    assert [len(ids) for _, ids, _ in sequences] == [10, 10, 10, 8]


def test_parallel_packing_preserves_custom_order_regardless_of_partitioning(spark):
    documents = [
        (doc_id, generate_text(doc_id, 10 + doc_id % 90)) for doc_id in range(300)
    ]
    options = {
        "packing": PackingConfig(length=64, stretch_tokens=2000),
        "order_by": "rank",
        "max_lanes": 5,
    }
    input_dfs = (
        create_documents_df(spark, documents, partitions).withColumn(
            "rank", -col("doc_id")
        )
        for partitions in (2, 5)
    )
    pieces, repartitioned = (
        collect_contiguous_pieces(
            pack_documents(df, queries.get_tokenizer_path(), EOS_TOKEN_ID, **options),
            64,
        )
        for df in input_dfs
    )
    assert (
        pieces == repartitioned
        and len({piece.sequence_id >> 32 for piece in pieces}) == 5
    )
    assert [piece.doc_id for piece in pieces if piece.start == 0] == list(
        reversed(range(300))
    )
    assert_round_trip(pieces, documents)


@pytest.mark.parametrize("seed", [None, 3])
def test_handles_edge_case_rows_and_conflicting_columns(spark, seed):
    documents = support.make_edge_case_documents()
    docs_df = support.with_conflicting_columns(create_documents_df(spark, documents))
    pieces = collect_contiguous_pieces(
        pack_documents(
            docs_df, queries.get_tokenizer_path(), EOS_TOKEN_ID, shuffle_seed=seed
        ),
        2048,
    )
    assert_round_trip(pieces, documents)
    assert sorted(
        piece["copy"] for piece in pieces if (piece.doc_id, piece.start) == (1, 0)
    ) == [0, 0, 1]
    sort_keys = [nulls_last_key(piece.doc_id) for piece in pieces]
    assert (sort_keys == sorted(sort_keys)) == (seed is None)


def test_empty_input_returns_no_pieces(spark):
    assert (
        rows(
            pack_documents(
                create_documents_df(spark, []),
                queries.get_tokenizer_path(),
                EOS_TOKEN_ID,
            )
        )
        == []
    )
