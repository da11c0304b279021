"""Queries that plan and run historical backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import (
    RUN_KEYS,
    DEFAULT_SETTINGS,
    MARKET,
    MEASURES,
    ONCHAIN,
    SEARCH,
    SOCIAL,
    Settings,
    Source,
)
from tidemark.jobs.backfill import backfill, backfill_source
from tidemark.operators import histories
from tidemark.operators.reconcile import distinct_lines
from tidemark.plans.common import create_empty_store, create_store_from_logs
from tidemark.session import checkpoint_to_shared_dir
from tidemark.sources.inputs import to_snapshot_lines, read_table


def _backfill_source(
    spark: SparkSession,
    folder: str,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    saved_lines = backfill_source(
        spark, folder, create_empty_store(spark).path, source, settings
    )
    return saved_lines.select(*RUN_KEYS, "obs_date", *source.measures)


def market_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the last year of daily price and volume for each market."""
    return _backfill_source(spark, folder, MARKET).drop("total_market_cap")


def onchain_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the last two years of active addresses and transaction value for each market."""
    return _backfill_source(spark, folder, ONCHAIN)


def social_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the latest 730 fear-and-greed scores for each market, one per day."""
    return _backfill_source(spark, folder, SOCIAL)


def post_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the social source with all post counts from each market's latest parseable chart page."""
    return _backfill_source(spark, folder, SOCIAL, Settings(use_post_counts=True))


def search_history(spark: SparkSession, folder: str) -> DataFrame:
    """Save each market's chunked search exports as one backfill, and return it with each date's source chunk."""
    history = checkpoint_to_shared_dir(
        histories.search_history(read_table(spark, folder, "search_exports"))
    )
    create_empty_store(spark).save(to_snapshot_lines(history, SEARCH, is_backfill=True))
    return history.drop("line_no")


def backfill_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full backfill on a store seeded from the logs, and return all backfill lines, reloaded or unchanged."""
    store = create_store_from_logs(spark, folder)
    backfill(spark, folder, store.path)
    lines = distinct_lines(store.lines_with_origin().filter("is_backfill"))
    return lines.selectExpr(
        "source_name",
        *RUN_KEYS,
        "line_no",
        "obs_date",
        "is_saved AS reloaded",
        *MEASURES,
    )


def split_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Split each backfill request into labelled date ranges of at most 270 days, newest first."""
    return histories.split_date_ranges(read_table(spark, folder, "backfill_requests"))
