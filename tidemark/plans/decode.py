"""Queries that flatten one type of raw response into a typed table, across all fetch attempts.

Snapshots keep one attempt per day. These tables include every attempt, so a value can be traced to its response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import ATTEMPT_KEYS, DEFAULT_SETTINGS
from tidemark.jobs.loaders import read_pages
from tidemark.operators import decode, feeds
from tidemark.operators.snapshots import search_interest
from tidemark.plans.common import create_empty_store
from tidemark.session import checkpoint_to_shared_dir
from tidemark.sources.inputs import on_all_cores, read_table, union_all


def _read_validated_responses(
    spark: SparkSession, folder: str, table: str, feed: feeds.Feed
) -> DataFrame:
    return feeds.validate_responses(
        on_all_cores(read_table(spark, folder, table).filter(feeds.is_from(feed))),
        [feed],
    )


def decode_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the coins from every valid coin list, in response order. Invalid lists are quarantined."""
    responses = checkpoint_to_shared_dir(
        _read_validated_responses(
            spark, folder, "feed_payloads", feeds.MARKETS_WITH_IDS
        )
    )
    create_empty_store(spark).quarantine.responses.upsert(
        feeds.rejected_responses(responses)
    )
    return decode.extract_coin_records(responses)


def decode_global_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the global 24-hour volume reported in each attempt."""
    responses = _read_validated_responses(spark, folder, "feed_payloads", feeds.GLOBAL)
    return decode.get_decoded_responses(responses, feeds.GLOBAL).select(
        *ATTEMPT_KEYS, "totals.dollar_volume"
    )


def decode_latest_point(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the last data point from each attempt's address chart."""
    return decode.get_decoded_responses(
        _read_validated_responses(spark, folder, "feed_payloads", feeds.ADDRESSES),
        feeds.ADDRESSES,
    )


def decode_chain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the transaction value from each attempt's chain statistics, defaulting to 0 if absent."""
    return decode.get_decoded_responses(
        _read_validated_responses(spark, folder, "feed_payloads", feeds.CHAIN_STATS),
        feeds.CHAIN_STATS,
    )


def decode_fear_greed(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all scores from the daily fear-and-greed responses."""
    scores = decode.extract_dated_points(
        _read_validated_responses(spark, folder, "feed_payloads", feeds.FEAR_GREED),
        feeds.FEAR_GREED,
    )
    return scores.drop("feed").withColumnRenamed("value", "social_score")


def decode_market_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Extract prices and volumes from every history chart, matched on their millisecond timestamp."""
    return decode.extract_price_points(
        _read_validated_responses(spark, folder, "history_payloads", feeds.MARKET_CHART)
    )


def decode_xy_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all data points from the two on-chain history charts."""
    chart_feeds = (feeds.ADDRESS_CHART, feeds.USD_CHART)
    return union_all(
        decode.extract_dated_points(
            _read_validated_responses(spark, folder, "history_payloads", feed), feed
        )
        for feed in chart_feeds
    )


def extract_html_series(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the post counts from every parseable chart page."""
    return decode.extract_post_counts(read_pages(spark, folder))


def shape_search_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Extract search interest for the index keyword from every daily export, within the requested date range."""
    daily_exports = read_table(spark, folder, "search_exports").filter(
        "NOT is_backfill"
    )
    return search_interest(
        daily_exports, DEFAULT_SETTINGS.keyword, DEFAULT_SETTINGS.search_days
    ).distinct()
