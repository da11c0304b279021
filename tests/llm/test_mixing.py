"""Test that source mixing matches exact reference targets and keeps every schedule prefix balanced."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle, groupby

import pytest

from tests.llm import support
from tests.llm.support import create_documents_df, sort_rows, generate_text, split_words
from tests.support import rows
from tidemark.llm import queries
from tidemark.llm.mixing import mix_sources, resample_documents


def reference_target_sizes(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[source] for source in uncapped),
        )
        if not (
            over_cap := [
                source
                for source in uncapped
                if scale * weights[source] > 3 * sizes[source]
            ]
        ):
            return capped | {
                source: float(scale * weights[source]) for source in uncapped
            }
        capped |= {source: 3 * sizes[source] for source in over_cap}


def assert_balanced_epochs(result_df, documents: list[tuple]) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    epochs = defaultdict(list)
    for _, text, _, source in documents:
        sizes[source] += len(split_words(text))
    expected_targets = reference_target_sizes(
        sizes,
        dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle([5, 2, 1]),
            )
        ),
    )
    actual = rows(
        result_df, "doc_id", "source", "size", "source_size", "target", "taken"
    )
    assert [row[:3] for row in actual] == sort_rows(
        (row[0], row[3], len(split_words(row[1]))) for row in documents
    )
    for _, source, size, source_size, target, n_sampled in actual:
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(expected_targets[source]),
        ) and 0 <= n_sampled <= 3 * size
        sampled_sizes[source] += n_sampled
        epochs[source] += [n_sampled / size] if size else []
    assert all(
        abs(sampled_sizes[source] - expected_targets[source]) <= 0.5 for source in sizes
    )
    assert all(
        max(doc_epochs) - min(doc_epochs) <= 1
        for doc_epochs in epochs.values()
        if doc_epochs
    )


def test_query_meets_target_word_count_for_each_source(spark, sample):
    assert_balanced_epochs(
        queries.source_mix(spark, sample), support.load_sample_documents(sample)
    )


def test_cyclic_weights_follow_source_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    sources = [
        *sorted(
            f"{prefix}{n}"
            for prefix in ("", "Z", "é", "\uffee", "😀")
            for n in range(100)
        ),
        None,
    ]
    weights_df = queries.assign_cyclic_weights(
        create_documents_df(
            session, [(0, "text", "en", source) for source in sources[::-1] * 2]
        )
    )
    assert rows(weights_df) == sort_rows(zip(sources, cycle([5, 2, 1])))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, as_if_large):
    counts = {"A": 1, "B": 5, "a": 80, "é": 10, "😀": 20, None: 3}
    documents = [
        (n, generate_text(n, 30), "en", source)
        for source, count in counts.items()
        for n in range(count)
    ]
    docs_df = create_documents_df(spark, documents)
    result_df = mix_sources(
        docs_df, queries.assign_cyclic_weights(docs_df), block_words=16
    ).documents
    assert_balanced_epochs(result_df, documents)
    assert {
        row.source for row in result_df.filter("target = 3 * source_size").collect()
    } == {"A", "B", "é", None}


def test_schedule_has_fixed_size_blocks_and_balanced_prefixes(spark):
    documents = [
        (n, generate_text(n, 5 + n % 60), "en", "abc"[n % 3]) for n in range(300)
    ]
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    mixes = [
        mix_sources(
            create_documents_df(spark, documents, partitions),
            weights,
            block_words=20,
            seed=seed,
        )
        for partitions, seed in ((2, 0), (5, 0), (2, 1))
    ]
    schedule, repartitioned, reseeded = (rows(mixture.schedule) for mixture in mixes)
    assert schedule == repartitioned != reseeded

    blocks_per_source, n_partial_blocks = Counter(), 0
    for n_blocks, (_, block) in enumerate(groupby(schedule, lambda row: row[0]), 1):
        _, offsets, sources, *_, lengths = zip(*block)
        assert (
            len(set(sources)) == 1
            and offsets == (0, *accumulate(lengths))[:-1]
            and sum(lengths) <= 20
        )
        n_partial_blocks += sum(lengths) < 20
        blocks_per_source[sources[0]] += 1
        assert all(
            abs(blocks_per_source[source] - n_blocks * weight) < 4
            for source, weight in weights.items()
        )
    assert n_partial_blocks <= len(weights)
    word_keys = [
        (doc_id, epoch, start + n)
        for *_, doc_id, epoch, start, length in schedule
        for n in range(length)
    ]
    assert len(word_keys) == len(set(word_keys))


def test_resampling_repeats_whole_rows_and_drops_unweighted_sources(spark):
    docs_df = create_documents_df(
        spark,
        [(n, generate_text(n, 10), "en", "ab"[n > 1]) for n in range(10)]
        + [(10, "no source", "en", None)],
    )
    weights = {"a": 1, "b": float("nan")}
    assert (
        rows(resample_documents(docs_df, mix_sources(docs_df, weights)), "doc_id")
        == [(0,)] * 3 + [(1,)] * 3
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = support.make_edge_case_documents()
    docs_df = support.with_conflicting_columns(create_documents_df(spark, documents))
    assert_balanced_epochs(
        mix_sources(docs_df, queries.assign_cyclic_weights(docs_df)).documents,
        documents,
    )


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_input_without_words_returns_empty_schedule(spark, documents):
    mixture = mix_sources(create_documents_df(spark, documents), {"web": 1})
    assert rows(mixture.schedule) == []
    assert rows(mixture.documents, "target", "taken") == [(0, 0)] * len(documents)
