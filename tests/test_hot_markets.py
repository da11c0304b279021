"""Tests for data skew: hot markets are split across partitions without changing results. All data is synthetic."""

import pytest

from tests.support import (
    assert_tables_equal,
    write_landing_tables,
    make_backfill_logs,
    generate_market_measures,
    make_quote_row,
    run_reference_query,
)
from tests.test_splits import largest_task
from tidemark.operators import audit, coins, skew
from tidemark.plans import all_queries
from tidemark.sources.inputs import read_logs

PARTITION_ROWS = 200
TASK_ROWS = 1_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", PARTITION_ROWS)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", TASK_ROWS)


@pytest.fixture
def logs(tmp_path) -> str:
    """Write two conflicting backfills for a hot market and a small market."""
    write_landing_tables(
        tmp_path,
        **make_backfill_logs(
            {1: generate_market_measures(1, 300), 2: generate_market_measures(2, 10)}
        ),
    )
    return write_landing_tables(
        tmp_path,
        **make_backfill_logs(
            {1: generate_market_measures(3, 300), 2: generate_market_measures(4, 10)},
            run=1,
        ),
    )


@pytest.fixture
def quotes(tmp_path) -> str:
    """Write quotes for a hot market whose 110 coins change rank and a small market. All prices jump on the last day."""
    listings = [(1, coin) for coin in range(110)] + [(2, 0)]
    quote_rows = [
        make_quote_row(
            f"coin-{coin}",
            (coin + run) % 110 + 1,
            coin + run % 3 + 1 + 99 * (run == 34),
            run,
            market=market,
        )
        for market, coin in listings
        for run in range(35)
    ]
    return write_landing_tables(tmp_path, coin_quotes=quote_rows)


@pytest.fixture
def most_rows_into(spark, monkeypatch):
    """Return a helper that checks a query against its reference SQL and returns the largest partition's row count.

    Partitions are measured on the input to the given operator, both before and after ``distinct()``.
    """

    def measure_max_partition_rows(
        module, operator_name: str, query_name: str, folder: str
    ) -> int:
        original = getattr(module, operator_name)
        max_row_counts = []

        def operator_spy(df):
            max_row_counts.extend(map(largest_task, (df, df.distinct())))
            return original(df)

        monkeypatch.setattr(module, operator_name, operator_spy)
        expected = run_reference_query(folder, query_name)
        assert expected.num_rows
        assert_tables_equal(all_queries()[query_name](spark, folder), expected)
        return max(max_row_counts)

    return measure_max_partition_rows


@pytest.mark.parametrize("name", ["source_row_counts", "snapshot_conflicts"])
def test_hot_market_log_aggregation_keeps_partitions_small(logs, most_rows_into, name):
    assert most_rows_into(audit, name, name, logs) <= 2 * PARTITION_ROWS


def test_heavily_duplicated_line_is_counted_without_repartitioning(
    spark, logs, tmp_path
):
    first_lines = make_backfill_logs({1: generate_market_measures(1, 300)[:1]})
    write_landing_tables(
        tmp_path, **{log: lines * TASK_ROWS for log, lines in first_lines.items()}
    )
    lines_df = read_logs(spark, logs)
    assert skew.repartition_by_key_range(lines_df, ["obs_date"]) is lines_df
    assert_tables_equal(
        all_queries()["source_row_counts"](spark, logs),
        run_reference_query(logs, "source_row_counts"),
    )


@pytest.mark.parametrize("name", ["constituent_changes", "top_n_by_cap"])
def test_hot_market_coin_ranking_keeps_partitions_small(quotes, most_rows_into, name):
    operator_name = "constituents" if name == "top_n_by_cap" else name
    assert most_rows_into(coins, operator_name, name, quotes) <= 2 * PARTITION_ROWS


def test_partitions_stay_small_with_many_corrections_and_duplicates(
    quotes, tmp_path, most_rows_into
):
    write_landing_tables(
        tmp_path,
        coin_quotes=[
            make_quote_row("coin-0", n, n, 3, hour=2 + n / 100)
            for n in range(TASK_ROWS)
        ]
        * 2,
    )
    assert (
        most_rows_into(coins, "day_quotes", "constituent_changes", quotes)
        <= 2 * PARTITION_ROWS
    )


@pytest.mark.parametrize("name", ["coin_rolling_volatility", "chain_linked_index"])
def test_hot_market_coin_time_series_keep_partitions_small(
    quotes, most_rows_into, name
):
    assert most_rows_into(coins, "day_quotes", name, quotes) <= 2 * PARTITION_ROWS


def test_outlier_detection_keeps_partitions_small_with_frequent_intraday_quotes(
    quotes, tmp_path, most_rows_into
):
    ticks = [
        make_quote_row("busy", 1, n + 99 * (run == 33), run, hour=n / 4)
        for run in range(35)
        for n in range(60)
    ]
    write_landing_tables(tmp_path, coin_quotes=ticks)
    assert (
        most_rows_into(coins, "day_quotes", "price_outliers", quotes)
        <= 2 * PARTITION_ROWS
    )


def test_hot_market_price_proxies_keep_input_partitions_small(quotes, most_rows_into):
    assert (
        most_rows_into(coins, "day_quotes", "cap_index_volatility", quotes)
        <= 2 * PARTITION_ROWS
    )


def test_hot_market_does_not_skew_price_proxy_partitions_of_other_markets(
    spark, quotes, tmp_path
):
    write_landing_tables(
        tmp_path,
        coin_quotes=[
            make_quote_row("a", 1, run + 1, run, market=n)
            for n in range(3, 303)
            for run in range(35)
        ],
    )
    proxies_df = all_queries()["cap_index_volatility"](spark, quotes)
    assert_tables_equal(proxies_df, run_reference_query(quotes, "cap_index_volatility"))
    assert largest_task(proxies_df) <= PARTITION_ROWS


def test_cap_weighting_keeps_partitions_small_when_one_day_exceeds_task_limit(
    quotes, tmp_path, most_rows_into
):
    write_landing_tables(
        tmp_path,
        coin_quotes=[
            make_quote_row(f"new-{n}", n % 500, n, 7) for n in range(2 * TASK_ROWS)
        ],
    )
    assert (
        most_rows_into(coins, "day_quotes", "cap_weighted_index", quotes)
        <= 2 * PARTITION_ROWS
    )
