"""Streams that monitor the collectors. They inspect only response statuses, never response bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.collectors import get_attempt_states, compute_hourly_health
from tidemark.session import cached
from tidemark.sources.store import OutputStore
from tidemark.streaming.runner import (
    AVAILABLE_NOW,
    MaterializedView,
    TriggerConfig,
    start_materialized_view,
    read_stream,
)


def incomplete_attempts(
    spark: SparkSession, landing: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> MaterializedView:
    """Track attempts missing one of their two responses. The row is deleted when it arrives, however late."""
    table = OutputStore(spark, output).waiting_attempts

    def process_batch(updates_df: DataFrame) -> None:
        with cached(updates_df):
            table.upsert(
                updates_df.filter("is_waiting").drop("is_waiting"),
                cleared=updates_df.filter("NOT is_waiting"),
            )

    return start_materialized_view(
        table,
        get_attempt_states(read_stream(spark, landing, "feed_payloads", pace)),
        process_batch,
        pace,
    )


def feed_health(
    spark: SparkSession, landing: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> MaterializedView:
    """Maintain hourly response and failure counts per feed. Late responses count toward their event-time hour."""
    table = OutputStore(spark, output).feed_health
    return start_materialized_view(
        table,
        compute_hourly_health(read_stream(spark, landing, "feed_payloads", pace)),
        table.upsert,
        pace,
    )
