"""Queries that run a streaming job over the available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.common import create_store_from_logs
from tidemark.session import new_scratch_path
from tidemark.sources.store import OutputStore
from tidemark.streaming import ingest, logs, monitors


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the daily snapshots of all four sources from streams of responses and exports."""
    return (
        ingest.ingest(spark, folder, new_scratch_path(spark, "store"))
        .result()
        .drop("is_backfill")
    )


def stream_daily_update(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline as a stream on a store seeded from the logs, and return the final index."""
    store = create_store_from_logs(spark, folder)
    output_path = new_scratch_path(spark, "output")
    return ingest.daily_update(spark, folder, store.path, output_path).result()


def stream_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-precedence CSV line per market, source and date from a stream of file writes."""
    return ingest.snapshot_files(
        spark, folder, new_scratch_path(spark, "output")
    ).result()


def stream_cap_weighted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's daily cap-weighted price from a stream of quotes and corrections."""
    return ingest.cap_weighted(
        spark, folder, new_scratch_path(spark, "output")
    ).result()


def stream_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the logs and return the highest-precedence line per source, market and date."""
    return logs.reconcile(spark, folder, new_scratch_path(spark, "output")).result()


def stream_rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's 30-row rolling price volatility from market lines that may arrive out of order."""
    return logs.rolling_volatility(
        spark, folder, new_scratch_path(spark, "output")
    ).result()


def stream_refresh_index(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the index after every micro-batch of new lines, and return the final version."""
    return logs.refresh_index(spark, folder, new_scratch_path(spark, "output")).result()


def stream_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's model as published with the streaming index, or the reason it has none."""
    output_path = new_scratch_path(spark, "output")
    logs.refresh_index(spark, folder, output_path).query.awaitTermination()
    return OutputStore(spark, output_path).model_report.read().drop("missing_sources")


def stream_incomplete_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attempts that have received only one of their two responses."""
    return monitors.incomplete_attempts(
        spark, folder, new_scratch_path(spark, "output")
    ).result()


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report responses, failures and throttling per feed and hour."""
    return monitors.feed_health(
        spark, folder, new_scratch_path(spark, "output")
    ).result()
