"""Test the utilities shared by the corpus operators against pure Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.llm.support import (
    reference_connected_components,
    create_documents_df,
    split_words,
)
from tests.support import rows
from tidemark.llm import arrays, graph, joins, tally
from tidemark.llm.blocks import serialize_blocks
from tidemark.llm.documents import select_columns
from tidemark.llm.scratch import checkpoint_reliably, scratch_space
from tidemark.llm.words import Words
from tidemark.sources.inputs import create_local_dataframe
from tidemark.sources.paths import exists

HASHES = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1))


@settings(deadline=None)
@given(HASHES)
def test_hash_sort_is_stable_and_group_counts_match(values):
    hashes = np.array(values, np.uint64)
    assert arrays.argsort_hashes(hashes).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    groups = arrays.HashGroups(hashes)
    assert groups.spread(groups.totals()).tolist() == [
        values.count(value) for value in values
    ]


@settings(deadline=None)
@given(st.lists(HASHES.filter(bool), max_size=6), st.sampled_from([29, 56, 64]))
def test_packed_rows_round_trip_when_reordered(hash_lists, key_bits):
    def flatten(lists: list[list[int]]) -> np.ndarray:
        return np.array([value for values in lists for value in values], np.uint64)

    bounds = arrays.lengths_to_bounds(list(map(len, hash_lists)))
    plan = tally.ShufflePlan((1,), key_bits)
    for hashes in (flatten(hash_lists), flatten(hash_lists).view(np.int64)):
        actual, actual_bounds = arrays.decompress_rows(
            arrays.compress_rows(hashes, bounds)[::-1]
        )
        assert [
            actual[start:end].tolist() for start, end in pairwise(actual_bounds)
        ] == hash_lists[::-1]
    packed = plan.pack(plan.shorten(flatten(hash_lists)), bounds)
    assert (
        plan.unpack(packed[::-1]).tolist()
        == plan.shorten(flatten(hash_lists[::-1])).tolist()
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aZ@[é \t\n\x0b\x0e\x08\0", max_size=12), min_size=1),
    st.booleans(),
)
def test_words_split_on_ascii_whitespace_and_document_boundaries(texts, lower):
    words = Words(pa.array(["left out", *texts])[1:], lower)
    expected = [
        (row, word)
        for row, text in enumerate(texts)
        for word in split_words(text, lower)
    ]
    assert list(zip(words.rows, words.coded.to_pylist())) == expected
    assert len(words.ngrams(2)[1]) == sum(
        max(0, len(split_words(text)) - 1) for text in texts
    )


def test_shuffle_plan_minimizes_hops_and_balances_fan_out():
    assert [tally.plan_shuffle_hops(bits) for bits in (1, 13, 14, 25, 27)] == [
        (1,),
        (13,),
        (7, 14),
        (12, 25),
        (9, 18, 27),
    ]


@pytest.mark.parametrize(("fan_out_bits", "hops"), [(10, 1), (1, 3)])
def test_key_counts_are_independent_of_hop_count(
    spark, monkeypatch, fan_out_bits, hops
):
    monkeypatch.setattr(tally, "FAN_OUT_BITS", fan_out_bits)
    blocks = checkpoint_reliably(
        serialize_blocks(
            spark.range(0, 3000, 1, 12).selectExpr(
                "IF(id % 3 = 0, 0, id * id % 701) AS value"
            )
        )
    )

    def extract_keys(batch):
        return SimpleNamespace(
            keys=arrays.splitmix64(batch["value"].to_numpy()), weights=None
        )

    def emit_totals(_, batch, extracted, totals):
        yield {"value": batch["value"], "total": totals}

    counter = tally.KeyCounter(extract_keys, tally.ShufflePlan.of(blocks))
    actual = rows(
        counter.join(
            blocks, counter.count(blocks), emit_totals, "value LONG, total LONG"
        )
    )
    assert len(counter.route.hops) == hops and len(actual) == 3000
    assert set(actual) == set(Counter(value for value, _ in actual).items())


@pytest.mark.parametrize("share", [20, 1000])
def test_connected_components_on_path_star_and_random_graphs(spark, monkeypatch, share):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", share)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(150)] + [
        (200, node) for node in range(200, 400)
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    with scratch_space(spark) as scratch:
        actual = dict(
            rows(
                graph.connected_components(
                    create_local_dataframe(spark, edges, "a LONG, b LONG"), scratch
                )
            )
        )
    expected = reference_connected_components(600, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    label_pairs = {(component, expected[node]) for node, component in actual.items()}
    assert (
        len(label_pairs)
        == len(set(actual.values()))
        == len({expected[node] for node in actual})
    )


def test_salted_join_matches_left_join_and_distributes_skewed_key(spark):
    session = spark.newSession()
    for setting in (
        "spark.sql.autoBroadcastJoinThreshold=-1",
        "spark.sql.adaptive.enabled=false",
    ):
        session.conf.set(*setting.split("="))
    skewed_df = session.range(4000).selectExpr("id", "IF(id % 10 = 0, id, 1) AS key")
    joined_df = joins.salted_left_join(
        skewed_df,
        session.range(11).selectExpr("id AS key", "-id AS value"),
        "key",
        "id",
    )
    assert Counter(value for (value,) in rows(joined_df, "value")) == {
        -1: 3600,
        0: 1,
        -10: 1,
        None: 398,
    }
    assert (
        max(
            Counter(
                row[0] for row in rows(joined_df.select(spark_partition_id(), "value"))
            ).values()
        )
        < 2000
    )


def test_prefix_sum_accumulates_across_buckets(spark):
    df = spark.range(50).selectExpr("id", "id % 2 AS parity")
    result_df = joins.with_exclusive_prefix_sum(
        df, "before", col("id"), ["parity"], expr("id DIV 7"), ["id"]
    )
    assert rows(result_df, "id", "before") == [
        (n, sum(range(n % 2, n, 2))) for n in range(50)
    ]


def test_scratch_tables_are_deleted_on_exit_and_checkpoints_persist(spark):
    with scratch_space(spark) as scratch:
        scratch_df = scratch.table(spark.range(5).repartition(2))
        files = scratch_df.inputFiles()
        checkpointed_df = checkpoint_reliably(scratch_df)
    assert files and not any(exists(spark, file) for file in files)
    assert checkpointed_df.count() == 5


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="lacks the columns .'html'."):
        select_columns(create_documents_df(spark, []), "doc_id", "html")
