"""Queries that run the daily ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import (
    RESPONSE_KEYS,
    RUN_KEYS,
    DEFAULT_SETTINGS,
    MARKET,
    ONCHAIN,
    SEARCH,
    SOCIAL,
    Settings,
    Source,
)
from tidemark.jobs import daily
from tidemark.jobs.loaders import get_daily_loaders, read_responses
from tidemark.operators import feeds, outcomes
from tidemark.operators.reconcile import LINE_POSITION, distinct_lines
from tidemark.operators.skew import apply_per_market
from tidemark.plans.common import (
    empty_if_refused,
    create_empty_store,
    raise_failures,
    create_store_from_logs,
)
from tidemark.session import checkpoint_to_shared_dir, new_scratch_path
from tidemark.sources.inputs import read_logs, read_table, union_all
from tidemark.sources.store import OutputStore


def _ingest_daily_snapshots(
    spark: SparkSession,
    folder: str,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    store = create_empty_store(spark)
    raise_failures(daily.ingest(spark, folder, store.path, settings, [source]))
    return store.lines().select(*RUN_KEYS, "line_no", "obs_date", *source.measures)


def market_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each run date's cap-weighted price and total cap of the top 100 coins, with the global volume."""
    return _ingest_daily_snapshots(spark, folder, MARKET).drop("line_no")


def onchain_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each run date's active addresses and transaction value."""
    return _ingest_daily_snapshots(spark, folder, ONCHAIN).drop("line_no")


def search_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each run date's trailing 30 days of search interest."""
    return _ingest_daily_snapshots(spark, folder, SEARCH)


def social_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each run date's seven latest fear-and-greed scores."""
    return _ingest_daily_snapshots(spark, folder, SOCIAL)


def post_count_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each run date's last 30 post counts, with the social source configured to use chart pages."""
    return _ingest_daily_snapshots(
        spark, folder, SOCIAL, Settings(use_post_counts=True)
    )


def quarantine_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid daily and history responses, and return their keys with the rejection reason."""
    validated_responses = (
        read_responses(spark, folder, table)
        for table in ("feed_payloads", "history_payloads")
    )
    quarantine = create_empty_store(spark).quarantine.responses
    return quarantine.upsert(
        union_all(map(feeds.rejected_responses, validated_responses))
    ).select(*RESPONSE_KEYS, "reason")


def upsert_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the new daily snapshots of all sources into a copy of the logs, and return all its lines."""
    store = create_empty_store(spark)
    # Co-locate each market's lines so that the copy compresses as well as the original logs.
    store.replace_all(
        apply_per_market(
            read_logs(spark, folder),
            distinct_lines,
            split_by=LINE_POSITION,
            thin=distinct_lines,
        )
    )
    raise_failures(daily.ingest(spark, folder, store.path))
    return store.lines()


def daily_update(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline on a store seeded from the logs, and return the published index."""
    output_path = new_scratch_path(spark, "output")
    with empty_if_refused():
        raise_failures(
            daily.daily_update(
                spark, folder, create_store_from_logs(spark, folder).path, output_path
            )
        )
    return OutputStore(spark, output_path).index.read()


def cold_start_index(spark: SparkSession, folder: str) -> DataFrame:
    """Populate an empty store from the raw responses only, and return the index built from it."""
    output_path = new_scratch_path(spark, "output")
    with empty_if_refused():
        raise_failures(
            daily.cold_start(spark, folder, create_empty_store(spark).path, output_path)
        )
    return OutputStore(spark, output_path).index.read()


def daily_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ingestion status per market, run date and source: saved, no data, failed or not run."""
    responses = checkpoint_to_shared_dir(
        read_responses(spark, folder, "feed_payloads").drop("body_text", "reason")
    )
    exports = read_table(spark, folder, "search_exports")
    inputs_by_table = {"feed_payloads": responses, "search_exports": exports}
    saved_lines = union_all(
        loader.lines(inputs_by_table[loader.table])
        for loader in get_daily_loaders(DEFAULT_SETTINGS)
    )
    return outcomes.daily_run_report(responses, exports, saved_lines)
