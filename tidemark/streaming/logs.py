"""Streams that compute reconciled lines, rolling volatility and the index from the snapshot logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import MARKET_KEYS, DEFAULT_SETTINGS, MARKET, Settings
from tidemark.jobs.build import refit_and_publish
from tidemark.operators.panel import recompute_volatility
from tidemark.operators.reconcile import find_lines_to_upsert, winning_lines
from tidemark.sources.store import OutputStore
from tidemark.streaming.journal import Journal
from tidemark.streaming.runner import (
    AVAILABLE_NOW,
    MaterializedView,
    TriggerConfig,
    start_materialized_view,
    read_log_streams,
)


def reconcile(
    spark: SparkSession, logs: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> MaterializedView:
    """Maintain the highest-priority line per source, market and date.

    The output table is the only state needed: each batch upserts only lines that are new or outrank the stored ones.
    """
    table = OutputStore(spark, output).reconciled_lines

    def process_batch(lines_df: DataFrame) -> None:
        updates_df = winning_lines(lines_df)
        if table.exists():
            updates_df = find_lines_to_upsert(updates_df, table.read(near=lines_df))
        table.upsert(updates_df)

    return start_materialized_view(
        table,
        read_log_streams(spark, logs, pace),
        process_batch,
        pace,
        for_lookups=True,
    )


def rolling_volatility(
    spark: SparkSession,
    logs: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULT_SETTINGS,
) -> MaterializedView:
    """Maintain each market's price and rolling volatility, writing only dates whose window contains a new line."""
    table = OutputStore(spark, output).volatility
    journal = Journal(spark, table.path, MARKET_KEYS, reduce=winning_lines)

    def process_batch(lines_df: DataFrame) -> None:
        batch = journal.record(lines_df)
        table.upsert(
            recompute_volatility(
                batch.earlier_rows, batch.new_rows, settings.volatility_rows
            )
        )

    return start_materialized_view(
        table, read_log_streams(spark, logs, pace, [MARKET]), process_batch, pace
    )


def refresh_index(
    spark: SparkSession,
    logs: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULT_SETTINGS,
) -> MaterializedView:
    """Refit each market that receives new lines, using its full history, and republish its index and models."""
    output_store = OutputStore(spark, output)
    table = output_store.index
    journal = Journal(spark, table.path, MARKET_KEYS, reduce=winning_lines)

    def process_batch(lines_df: DataFrame) -> None:
        batch = journal.record(lines_df)
        refit_and_publish(batch.history, batch.touched, output_store, settings)

    return start_materialized_view(
        table, read_log_streams(spark, logs, pace), process_batch, pace
    )
