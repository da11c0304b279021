"""Test that the exact edit distance join's filters have no false negatives. All texts and typos are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tidemark.llm import edit_join, edit_screen
from tidemark.llm.edit_join import allowed_edits, candidate_pair_mask
from tidemark.llm.fuzzy import edit_distance, within_edits
from tidemark.llm.scratch import scratch_space

SIMILARITIES = [0.3, 0.5, 0.7, 0.8, 0.9, 0.98, 1.0]


@pytest.mark.parametrize("similarity", SIMILARITIES)
def test_allowed_edits_is_maximum_that_meets_similarity_threshold(similarity):
    expected = [
        max(edits for edits in range(n + 1) if (n - edits) / n >= similarity)
        for n in range(1, 500)
    ]
    assert allowed_edits(np.arange(1, 500), similarity).tolist() == expected


@settings(deadline=None, max_examples=500)
@given(st.text("abé", max_size=60), st.text("abé", max_size=60), st.integers(-2, 1))
def test_within_edits_agrees_with_edit_distance(left, right, delta):
    distance = edit_distance(left, right)
    max_edits = max(0, distance + delta)
    assert within_edits(left, right, max_edits) == (distance <= max_edits)


@pytest.mark.parametrize("similarity", SIMILARITIES)
@pytest.mark.parametrize("length", [1, 5, 12, 60, 280, 700])
def test_filter_accepts_allowed_edits_at_any_position(length, similarity):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("abcdefghijklmnopé😀", k=length + n % 7)) for n in range(35)
    ]
    max_edits = allowed_edits(np.array([len(text) for text in texts]), similarity)

    def mutate(text: str, num_edits: int, mode: int) -> str:
        chars, half = list(text), num_edits // 2
        for position in sorted(rng.sample(range(len(text)), num_edits), reverse=True):
            chars[position] = rng.choice(["", "x", "x" + text[position]])
        shifted = [text[half:] + "x" * half, "x" * half + text[: len(text) - half]]
        return [
            text[num_edits:],
            text[: len(text) - num_edits],
            *shifted,
            "".join(chars),
        ][mode]

    variants = [
        mutate(text, num_edits, n % 5)
        for n, (text, num_edits) in enumerate(zip(texts, max_edits.tolist()))
    ]
    mask = candidate_pair_mask(texts, variants, max_edits)
    assert mask.diagonal().all() and all(
        map(within_edits, texts, variants, max_edits.tolist())
    )
    if length >= 60 and similarity >= 0.8:
        assert mask.sum() == len(texts)


def get_allowed_edits(texts: list[str], similarity: float = 0.8) -> np.ndarray:
    return allowed_edits(np.array([len(text) for text in texts]), similarity)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply ``num_edits`` random insertions, deletions, substitutions or a mix, across all or part of ``text``."""
    chars = list(text)
    operations = rng.choice([[(0, 1)], [(1, 0)], [(1, 1)], [(0, 1), (1, 0), (1, 1)]])
    low, high = rng.choice(
        [(0, 1), (0, 0), (1, 1), (0, 0.3), (0.7, 1), (0, 0.8), (0.2, 1)]
    )
    for num_deleted, num_inserted in rng.choices(operations, k=num_edits):
        position = round(rng.uniform(low, high) * (len(chars) - num_deleted))
        chars[position : position + num_deleted] = (
            rng.choice(text + "x" * len(text)) * num_inserted
        )
    return "".join(chars)


def test_filter_rejects_unrelated_long_texts_with_shared_syllables():
    rng = random.Random(0)
    syllables = ["".join(rng.choices("etaoinshrdl", k=2 + n % 2)) for n in range(30)]
    texts = ["".join(rng.choices(syllables, k=300))[:500] for _ in range(200)]
    assert (
        candidate_pair_mask(
            texts[:100], texts[100:], get_allowed_edits(texts[:100])
        ).sum()
        <= 10
    )


def test_texts_with_different_alphabets_are_not_compared():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(("abcdefgh", "efghijkl")[n % 3 == 0], k=200))
        for n in range(4000)
    ]
    candidate_filter = edit_screen.CandidateFilter(texts, get_allowed_edits(texts))
    num_pairs = sum(
        len(rows) * len(panel)
        for rows, panel in candidate_filter.panels(candidate_filter.tile(texts))
    )
    assert num_pairs == 1334**2 + 2666**2


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9])
@pytest.mark.parametrize("length", [4, 20, 90, 300, 720, 1100])
def test_filters_have_no_false_negatives_across_clusters_and_panels(
    monkeypatch, length, similarity
):
    monkeypatch.setattr(edit_screen, "_KIND_TEXTS", 100)
    monkeypatch.setattr(edit_screen, "_PANEL", 70)
    rng = random.Random(length)
    alphabets = ["ab", "abcdefghijklmnop", "ijklmnopqré\0😀漢"]
    length_range = 1 + length // 10 * (similarity != 0.8)
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=length + n % length_range))
        for n in range(300)
    ]
    max_edits = get_allowed_edits(texts, similarity)
    indices = np.arange(len(texts))
    variants = [
        apply_random_edits(text, num_edits, rng)
        for text, num_edits in zip(texts, max_edits.tolist())
    ]
    assert candidate_pair_mask(texts, variants, max_edits).diagonal().all()
    assert all(
        candidate_pair_mask([texts[n]], [variants[n]], max_edits[n : n + 1]).all()
        for n in range(40)
    )
    candidate_filter = edit_screen.CandidateFilter(texts, max_edits)
    assert candidate_filter.by_prefixes(
        indices, candidate_filter.tile(variants), indices
    ).all()


@pytest.mark.parametrize("length", [3, 63, 64, 65, 200])
def test_prefix_filter_is_exact_when_prefix_covers_whole_text(length):
    rng = random.Random(length)
    indices = np.arange(100)
    texts = ["".join(rng.choices("abcdé", k=length)) for _ in indices]
    variants = [
        "x" * length,
        *(apply_random_edits(text, rng.randrange(length), rng) for text in texts[1:]),
    ]
    distances = np.array(list(map(edit_distance, texts, variants)))
    candidate_filter = edit_screen.CandidateFilter(texts, distances - indices % 2)
    assert (
        candidate_filter.by_prefixes(
            indices, candidate_filter.tile(variants), indices
        ).tolist()
        == [True, False] * 50
    )


@pytest.mark.parametrize("tile_texts", [40, edit_join.TILE_TEXTS])
def test_edges_produce_same_components_as_brute_force(spark, monkeypatch, tile_texts):
    monkeypatch.setattr(edit_join, "TILE_TEXTS", tile_texts)
    rng = random.Random(0)
    base_texts = [
        "".join(rng.choices("abcdé", k=rng.randrange(40, 60))) for _ in range(60)
    ]
    texts = sorted(
        {
            apply_random_edits(base, num_edits, rng)
            for base in base_texts
            for num_edits in (0, 6, 9, 11, 14)
        }
    )
    max_edits = get_allowed_edits(texts)
    pairs = combinations(range(len(texts)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if edit_distance(texts[a], texts[b]) <= max(max_edits[a], max_edits[b])
    ]
    rows = [(index, len(text), text) for index, text in enumerate(texts)]
    with scratch_space(spark) as scratch:
        texts_df = scratch.table(
            spark.createDataFrame(rows, "component LONG, length INT, text STRING")
        )
        actual = edit_join.find_edit_distance_edges(texts_df, 0.8, scratch).collect()
    assert support.reference_connected_components(
        len(texts), actual
    ) == support.reference_connected_components(len(texts), expected)
