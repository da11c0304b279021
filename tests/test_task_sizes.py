"""Tests that task count, not task size, grows with the input and results are unchanged. All quotes and logs are synthetic."""

import pytest

from tests.support import (
    assert_tables_equal,
    make_market_responses,
    day,
    write_landing_tables,
    make_backfill_logs,
    generate_market_measures,
    make_quote_row,
    run_reference_query,
)
from tidemark.operators import skew
from tidemark.plans import all_queries
from tidemark.sources.inputs import read_logs
from tidemark.sources.store import SnapshotStore

PARTITIONS = 20

QUERIES = [
    ("snapshot_conflicts", "logs"),
    ("chain_linked_index", "quotes"),
    ("source_row_counts", "logs"),
    ("constituent_changes", "quotes"),
    ("coin_rolling_volatility", "quotes"),
    ("price_outliers", "quotes"),
    ("cap_index_volatility", "quotes"),
    ("cap_weighted_index", "quotes"),
]


@pytest.fixture
def logs(spark, tmp_path, monkeypatch) -> str:
    """Write two conflicting backfills for many small markets, sized to fill ``PARTITIONS`` partitions."""
    for run in range(2):
        landing_dir = write_landing_tables(
            tmp_path,
            **make_backfill_logs(
                {
                    market: generate_market_measures(market + run, 45)
                    for market in range(40)
                },
                run,
            ),
        )
    write_landing_tables(
        tmp_path,
        markets=[(market, f"market-{market}", "spot", day(0)) for market in range(40)],
    )
    monkeypatch.setattr(
        skew,
        "ROWS_PER_PARTITION",
        read_logs(spark, landing_dir).count() // PARTITIONS,
        raising=False,
    )
    return landing_dir


@pytest.fixture
def quotes(tmp_path, monkeypatch) -> str:
    """Write quotes to fill ``PARTITIONS`` partitions. One coin's price spikes on the last day; two others alternate daily."""
    market_runs = [(market, run) for market in range(40) for run in range(35)]
    quote_rows = [
        make_quote_row(
            "a", 5, market + run % 3 + 1 + 99 * (run == 34), run, market=market
        )
        for market, run in market_runs
    ]
    quote_rows += [
        make_quote_row("bc"[run % 2], 2, run + 1, run, market=market)
        for market, run in market_runs
    ]
    monkeypatch.setattr(
        skew, "ROWS_PER_PARTITION", len(quote_rows) // PARTITIONS, raising=False
    )
    return write_landing_tables(tmp_path, coin_quotes=quote_rows)


@pytest.mark.parametrize(("name", "tables"), QUERIES)
def test_row_count_determines_partition_count(spark, request, name, tables):
    landing_dir = request.getfixturevalue(tables)
    result_df = all_queries()[name](spark, landing_dir)
    assert result_df.rdd.getNumPartitions() == PARTITIONS
    assert_tables_equal(result_df, run_reference_query(landing_dir, name))


def test_logs_are_copied_to_store_in_small_partitions(
    spark, logs, tmp_path, monkeypatch
):
    original_replace_all = SnapshotStore.replace_all
    partition_counts = []

    def replace_all_spy(store, lines_df):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        original_replace_all(store, lines_df)

    write_landing_tables(
        tmp_path,
        feed_payloads=make_market_responses(5),
        history_payloads=[],
        chart_pages=[],
        search_exports=[],
    )
    monkeypatch.setattr(SnapshotStore, "replace_all", replace_all_spy)
    assert_tables_equal(
        all_queries()["upsert_snapshots"](spark, logs),
        run_reference_query(logs, "upsert_snapshots"),
    )
    assert partition_counts == [PARTITIONS]
