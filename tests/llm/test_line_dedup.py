"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import random
import re
import string
from itertools import combinations, islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import create_documents_df, generate_text
from tests.support import rows
from tidemark.llm import arrays, edit_join, linkage, queries
from tidemark.llm.fuzzy import (
    edit_bound,
    edit_distance,
    gapped_hashes,
    derive_high_words,
    pigeonhole_masks,
    simhashes,
)
from tidemark.llm.line_dedup import LineMatchRules, remove_repeated_lines


def reference_simhash(data: bytes) -> int:
    hashes = arrays.splitmix64(
        np.array(
            [
                int.from_bytes(data[start : start + 7], "little")
                for start in range(len(data) - 6)
            ]
        )
    )
    bits = np.hstack(
        [
            word[:, None] >> np.arange(64, dtype=np.uint64) & 1
            for word in (hashes, derive_high_words(hashes))
        ]
    )
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def reference_gapped_keys(line: str) -> list[tuple]:
    bands = islice(
        (n for n in range(len(line), -1, -1) if len(f"{n:b}".rstrip("0")) <= 6), 2
    )
    return [
        (
            band,
            part,
            line[: band * part // 6] if band >= 10 else line,
            line[::-1][: band - band * (part + 1) // 6],
        )
        for band in bands
        for part in range(6)
    ]


def reference_line_dedup(
    documents: list[tuple], min_similarity: float = 0.8
) -> list[tuple]:
    def normalize(line: str) -> str:
        return re.sub(
            "[0-9]",
            "0",
            re.sub(
                f"[{re.escape(string.punctuation + string.whitespace)}]",
                "",
                line.lower(),
            ),
        )

    def is_similar(a: int, b: int) -> bool:
        min_len, max_len = sorted((len(normalized[a]), len(normalized[b])))
        if min_len / max_len < min_similarity:
            return False
        return (
            max_len - edit_distance(normalized[a], normalized[b])
        ) / max_len >= min_similarity

    doc_lines = [(doc_id, text.split("\n")) for doc_id, text, *_ in sorted(documents)]
    normalized = sorted(
        {line for _, lines in doc_lines for line in map(normalize, lines) if line}
    )
    edges = (
        pair for pair in combinations(range(len(normalized)), 2) if is_similar(*pair)
    )
    group_by_line = dict(
        zip(normalized, support.reference_connected_components(len(normalized), edges))
    )
    first_seen = {}
    results = []
    for doc_id, lines in doc_lines:
        groups = [
            group_by_line.get(normalize(line), (doc_id, n))
            for n, line in enumerate(lines)
        ]
        removed = [
            n
            for n, group in enumerate(groups)
            if first_seen.setdefault(group, (doc_id, n)) != (doc_id, n)
        ]
        results.append(
            (
                doc_id,
                len(lines),
                removed,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
            )
        )
    return results


def add_typos(line: str, seed: int, count: int) -> str:
    rng, characters = random.Random(seed), list(line)
    for _ in range(count):
        characters[rng.randrange(len(characters))] = rng.choice("qxyz")
    return "".join(characters)


@settings(deadline=None)
@given(
    st.lists(st.text("abé", max_size=3), min_size=6, max_size=6),
    st.sampled_from(["", "ab" * 40, generate_text(1, 15)]),
)
def test_edit_distance_matches_full_dp_matrix(parts, separator):
    left = separator.join(parts[:3])
    right = separator.join(parts[3:])
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (left_char != right_char),
                )
            )
    assert edit_distance(left, right) == row[-1] <= edit_bound(left, right)


@settings(deadline=None)
@given(
    st.lists(
        st.binary(min_size=7)
        | st.sampled_from([b"a" * 900, generate_text(1, 200).encode()])
    )
)
def test_simhashes_match_bitwise_majority_of_shingle_hashes(strings):
    assert [high << 64 | low for low, high in simhashes(strings).tolist()] == [
        reference_simhash(data) for data in strings
    ]


@given(st.sets(st.integers(0, 127), max_size=6))
def test_hashes_within_hamming_distance_six_share_a_blocking_key(bits):
    assert any(
        not mask & sum(1 << bit for bit in bits) for mask in LineMatchRules().masks
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("a😀", min_size=2, max_size=14).map(
            lambda text: text * (1 + 20 * text.startswith("aa"))
        )
    )
)
def test_gapped_hashes_match_iff_text_outside_gap_matches(strings):
    pairs = set(
        zip(
            (key for string in strings for key in reference_gapped_keys(string)),
            gapped_hashes(strings).ravel(),
        )
    )
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({(key[:2], hash_value) for key, hash_value in pairs})
    )


@pytest.mark.parametrize("length", [11, 12, 30, 63, 64, 65, 127, 128, 131, 600])
def test_any_single_edit_preserves_a_gapped_hash(length):
    line = generate_text(length, length)[:length]
    edits = [("漢", 0), ("漢", 1), ("", 1)]
    variants = [
        line[:pos] + inserted + line[pos + n_deleted :]
        for pos in range(length + 1)
        for inserted, n_deleted in edits
    ]
    original_hashes = set(gapped_hashes([line]).ravel())
    assert all(
        original_hashes & set(variant_hashes.ravel())
        for variant_hashes in gapped_hashes(variants)
    )


def test_removes_single_typo_duplicates_regardless_of_length(spark):
    lines = [generate_text(n, 3 + n % 30) for n in range(300)]
    variants = [
        line[: n % 12] + ("q", "", "ø")[n % 3] + line[n % 12 + (n % 3 < 2) :]
        for n, line in enumerate(lines)
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, enumerate(map("\n".join, (lines, variants))))
    )
    assert rows(result_df, "doc_id", "removed_lines") == [
        (0, []),
        (1, list(range(300))),
    ]


def test_scattered_typos_match_only_within_similarity_threshold(spark):
    # Synthetic corrupted lines: every fifth letter is replaced, plus one more per line in the last document.
    lines = [
        re.sub(r"\W", "", generate_text(length, length))[:length]
        for length in (5, 10, 15, 60, 120, 280, 600, 2000)
    ]
    at_threshold = [re.sub("(....).", r"\1x", line) for line in lines]
    below_threshold = ["z" + re.sub("(..).(..)", r"\1z\2", line)[1:] for line in lines]
    result_df = remove_repeated_lines(
        create_documents_df(
            spark, enumerate(map("\n".join, (lines, at_threshold, below_threshold)))
        )
    )
    assert rows(result_df, "doc_id", "removed_lines") == [
        (0, []),
        (1, list(range(len(lines)))),
        (2, []),
    ]


def test_query_matches_brute_force(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    actual = rows(
        queries.repeated_lines(spark, sample_dir),
        "doc_id",
        "n_lines",
        "removed_lines",
        "text",
    )
    assert actual == reference_line_dedup(support.load_sample_documents(sample_dir))


def test_normalizes_case_digits_and_punctuation_and_preserves_blank_lines(spark):
    texts = ["Yes.\nUpdated on 2024-01-31 by Émile\n\nupdated on 1999/12/01, by éMILE!"]
    texts.append("Yes.\n\nUpdated on 00000000 byémile")
    result_df = remove_repeated_lines(create_documents_df(spark, enumerate(texts)))
    assert rows(result_df) == [
        (0, 4, [3], "Yes.\nUpdated on 2024-01-31 by Émile\n"),
        (1, 3, [0, 2], ""),
    ]


def test_deduplicates_short_lines(spark):
    # Synthetic web page boilerplate.
    texts = ["Read more\nA\n漢\n---\nRead more", "read more!\n---\na.\nB\n漢"]
    result_df = remove_repeated_lines(create_documents_df(spark, enumerate(texts)))
    assert rows(result_df) == [
        (0, 5, [4], "Read more\nA\n漢\n---"),
        (1, 5, [0, 2, 4], "---\nB"),
    ]


def test_deduplicates_skewed_typo_cluster_with_small_tiles(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(linkage, "TILE_NODES", 16)
    monkeypatch.setattr(edit_join, "TILE_TEXTS", 16)
    documents = [
        (n, f"{add_typos(generate_text(0, 40), n, n % 7)}\n{generate_text(n + 1, 20)}")
        for n in range(210)
    ]
    actual = rows(
        remove_repeated_lines(
            create_documents_df(spark, documents),
            LineMatchRules(min_similarity=0.98),
            block_bytes=20_000,
        )
    )
    assert (
        actual
        == reference_line_dedup(documents, 0.98)
        != reference_line_dedup(documents, 0.8)
    )
    assert sum(removed == [0] for _, _, removed, _ in actual[1::7]) >= 27
    assert not any(1 in removed for _, _, removed, _ in actual)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result_df = remove_repeated_lines(
        support.with_conflicting_columns(
            create_documents_df(spark, support.make_edge_case_documents())
        )
    )
    assert rows(result_df, "doc_id", "n_lines", "removed_lines") == [
        (None, 1, []),
        (None, 2, []),
        (None, 3, [0, 1, 2]),
        (-(2**63), 3, []),
        (1, 3, []),
        (1, 3, []),
        (1, 3, [0, 1, 2]),
        *(
            (doc_id, n_lines, [])
            for doc_id, n_lines in {2: 1, 3: 1, 4: 3, 5: 1, 6: 1}.items()
        ),
        # Uppercasing turns ß into SS, but these lines still have similarity above 0.9 to those of the first document.
        (7, 3, [0, 1, 2]),
        (2**63 - 2, 3, [0, 1, 2]),
    ]


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, documents):
    assert rows(remove_repeated_lines(create_documents_df(spark, documents))) == [
        (1, 1, [], "")
    ] * len(documents)
