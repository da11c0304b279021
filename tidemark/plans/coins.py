"""Queries over the coin quotes.

Few quotes are duplicates or corrections, so deduplicating before a shuffle only pays off for skewed markets.
Most of these queries therefore use :func:`~tidemark.operators.skew.apply_per_market`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import coins, sketches
from tidemark.operators.skew import Operator, apply_per_market
from tidemark.plans.common import read_quotes
from tidemark.sources.inputs import read_table


def _apply_per_day(quotes: DataFrame, operator: Operator) -> DataFrame:
    """Apply an operator that ranks coins per day. A skewed market's tasks cover few days, so they emit few coins."""
    return apply_per_market(
        quotes, operator, split_by=("run_date", "coin_id"), thin=coins.latest_quotes
    )


def _apply_per_coin(quotes: DataFrame, operator: Operator) -> DataFrame:
    """Apply a per-coin time series operator. Each coin stays in one partition, so its windows need no shuffle."""
    return apply_per_market(
        quotes, operator, split_by=("coin_id",), thin=coins.latest_quotes
    )


def top_n_by_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's top 100 coins by market cap per day, with their index weights."""
    return _apply_per_day(read_quotes(spark, folder), coins.constituents)


def cap_weighted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's daily cap-weighted price, total cap and volume over its top 100 coins."""
    return _apply_per_day(read_quotes(spark, folder), coins.cap_weighted_index)


def market_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's daily total cap, volume and concentration over all its coins."""
    return coins.compute_market_totals(read_quotes(spark, folder))


def cap_index_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the two price proxies directly from the quotes: the cap-weighted price and its volatility."""
    return _apply_per_day(
        read_quotes(spark, folder),
        lambda quotes: coins.compute_price_proxies(coins.cap_weighted_index(quotes)),
    )


def global_cap_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the global daily cap-weighted price, counting each coin once."""
    return coins.global_cap_index(read_quotes(spark, folder))


def constituent_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coins that enter or leave each market's top 100."""
    return _apply_per_day(read_quotes(spark, folder), coins.constituent_changes)


def chain_linked_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chain-linked cap-weighted index that stays continuous when its constituents change."""
    return _apply_per_coin(read_quotes(spark, folder), coins.chain_linked_index)


def coin_rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's 30-row rolling volatility, 7-row lag and first difference."""
    return _apply_per_coin(read_quotes(spark, folder), coins.coin_series)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices that fall far outside their coin's trailing range and would distort the index."""
    return _apply_per_coin(read_quotes(spark, folder), coins.price_outliers)


def approx_cap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily market cap quantiles over all listed coins."""
    return sketches.compute_cap_quantiles(read_quotes(spark, folder))


def approx_distinct_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct coins per segment and week."""
    return sketches.count_distinct_coins(
        read_quotes(spark, folder), read_table(spark, folder, "markets")
    )
