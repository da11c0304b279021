"""Tests for cross-sectional coin operators, using synthetic quotes small enough to verify by hand."""

import math

import pytest

from tests.support import (
    assert_tables_equal,
    day,
    create_table_df,
    make_quote_row,
    rows,
)
from tidemark.operators import coins, skew
from tidemark.operators.ranking import number_large_groups, number_rows
from tidemark.operators.skew import find_hot_markets


def create_quotes_df(spark, *quote_rows):
    return create_table_df(spark, "coin_quotes", quote_rows)


def test_correction_replaces_entire_quote_and_changes_constituents(spark):
    quotes_df = create_quotes_df(
        spark,
        make_quote_row("a", 9, 1),
        make_quote_row("a", math.nan, 1, hour=50),
        *(make_quote_row(coin, 2, 1) for coin in "écBB"),
    )
    assert rows(
        coins.constituents(quotes_df, n=2), "cap_rank", "coin_id", "cap_weight"
    ) == [(1, "B", 0.5), (2, "c", 0.5)]


def test_cap_weighted_index_is_zero_without_prices_and_null_for_zero_cap(spark):
    quotes_df = create_quotes_df(
        spark,
        make_quote_row("a", 5, None, volume=None),
        make_quote_row("a", 0, 7, run=1),
        make_quote_row("a", None, 7, run=2),
    )
    assert rows(
        coins.cap_weighted_index(quotes_df), "run_date", "dollar_volume", "price_index"
    ) == [
        (day(0), 0, 0),
        (day(1), 1, None),
    ]


def test_global_index_deduplicates_coins_by_highest_volume(spark):
    volumes = {1: None, 2: 5, 3: 5, 4: 1}
    listings = [
        make_quote_row("a", 1, price=market, market=market, volume=volume)
        for market, volume in volumes.items()
    ]
    quotes_df = create_quotes_df(spark, *listings, make_quote_row("b", 0.5, 9))
    assert rows(coins.global_cap_index(quotes_df, n=1)) == [(day(0), 2, 1, 2)]


def test_constituent_change_is_reported_and_does_not_affect_chain_linked_index(spark):
    quotes_before = [make_quote_row("a", 9, 10), make_quote_row("b", 1, 500)]
    quotes_after = [
        make_quote_row("a", 1, 11, run=3),
        make_quote_row("b", 9, 500, run=3),
        make_quote_row("b", 9, 250, run=4),
    ]
    quotes_df = create_quotes_df(spark, *quotes_before, *quotes_after)
    assert rows(
        coins.constituent_changes(quotes_df, n=1),
        "run_date",
        "previous_date",
        "coin_id",
        "movement",
    ) == [
        (day(3), day(0), "a", "exit"),
        (day(3), day(0), "b", "enter"),
    ]
    assert rows(
        coins.chain_linked_index(quotes_df, n=1),
        "run_date",
        "linked_coins",
        "index_level",
    ) == [
        (day(0), 0, 100),
        (day(3), 1, pytest.approx(110)),
        (day(4), 1, pytest.approx(55)),
    ]


def test_chain_linked_index_skips_dates_without_market_caps(spark):
    quotes_df = create_quotes_df(
        spark,
        make_quote_row("a", 1, 10),
        make_quote_row("a", None, 99, 1),
        make_quote_row("a", None, 20, 2),
        make_quote_row("b", 1, 5, 2),
    )
    assert rows(coins.chain_linked_index(quotes_df), "run_date", "index_level") == [
        (day(0), 100),
        (day(2), 200),
    ]


def test_flags_only_deviation_from_constant_price_as_outlier(spark):
    quotes_df = create_quotes_df(
        spark,
        *(make_quote_row("a", 1, 0.1, run_day) for run_day in range(40)),
        make_quote_row("a", 1, 0.1001, run=40),
    )
    assert rows(
        coins.price_outliers(quotes_df),
        "run_date",
        "trailing_mean",
        "trailing_std",
        "z_score",
    ) == [(day(40), 0.1, 0, None)]


def test_detects_hot_market_by_row_share_regardless_of_size(spark):
    skewed_df = spark.range(900).selectExpr("IF(id % 3 = 0, -1, id % 50) AS market_id")
    assert rows(find_hot_markets(skewed_df)) == [(-1, 3)]
    assert rows(find_hot_markets(skewed_df, rows_per_task=30)) == [(-1, 10)]


@pytest.mark.parametrize("broadcast_markets", [2, 100_000])
def test_splits_off_all_hot_markets_regardless_of_broadcast_threshold(
    spark, monkeypatch, broadcast_markets
):
    monkeypatch.setattr(skew, "BROADCAST_MARKETS", broadcast_markets)
    skewed_df = spark.range(50_010).selectExpr(
        "IF(id < 50000, id DIV 2, -id) AS market_id"
    )
    assert [
        split_df.count()
        for split_df in skew.split_off_hot_markets(skewed_df, rows_per_task=1)
    ] == [10, 50_000]


def test_distributed_row_numbering_matches_number_rows(spark):
    skewed_df = spark.range(6_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 50) AS key", "id % 4 AS tied", "id"
    )
    assert_tables_equal(
        number_large_groups(skewed_df, ["key"], ["tied", "id"]),
        number_rows(skewed_df, ["key"], ["tied", "id"]),
    )
