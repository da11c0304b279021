"""Collector health metrics based on HTTP statuses. These aggregations support both batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tidemark.catalog import ATTEMPT_KEYS, MARKET, ONCHAIN
from tidemark.functions.columns import lookup
from tidemark.functions.dates import hour_start
from tidemark.operators.feeds import DAILY_FEEDS_OF, is_from, source_of_feed, succeeded

TOO_MANY_REQUESTS = 429

# The two feeds required to build each source's snapshot.
_FEED_PAIRS = {source.name: DAILY_FEEDS_OF[source] for source in (MARKET, ONCHAIN)}


def get_attempt_states(payloads: DataFrame) -> DataFrame:
    """Report, per attempt and source, whether it ``is_waiting`` for one of its two responses, and which one."""
    first_feeds, second_feeds = zip(*_FEED_PAIRS.values())
    status = col("http_status")
    has_first = succeeded("first_status")
    has_second = succeeded("second_status")

    def get_feed_name(index: int) -> Column:
        return lookup(
            "source_name",
            {source: pair[index].name for source, pair in _FEED_PAIRS.items()},
        )

    return (
        payloads.filter((col("page_no") == 1) & is_from(*first_feeds, *second_feeds))
        .groupBy(*ATTEMPT_KEYS, source_of_feed().alias("source_name"))
        .agg(
            F.max(when(is_from(*first_feeds), status)).alias("first_status"),
            F.max(when(is_from(*second_feeds), status)).alias("second_status"),
        )
        .select(
            *ATTEMPT_KEYS,
            "source_name",
            when(has_first, get_feed_name(1))
            .otherwise(get_feed_name(0))
            .alias("missing_feed"),
            when(has_first, col("second_status"))
            .otherwise(col("first_status"))
            .alias("missing_status"),
            (has_first != has_second).alias("is_waiting"),
        )
    )


def compute_hourly_health(payloads: DataFrame) -> DataFrame:
    """Count responses, failures and affected markets per feed and hour.

    Streaming queries do not support distinct counts, so each failure also emits a marker row with a null
    ``response``. Deduplication then leaves one marker per feed, hour and market.
    """
    response = struct("run_date", "fetched_at", "page_no", "http_status")
    with_failure_marker = when(succeeded(), array(response)).otherwise(
        array(response, lit(None))
    )
    response_count = count("response")
    status = col("response.http_status")
    return (
        payloads.withColumn("hour_start", hour_start("fetched_at"))
        .select(
            "feed",
            "hour_start",
            "market_id",
            explode(with_failure_marker).alias("response"),
        )
        .dropDuplicates()
        .groupBy("feed", "hour_start")
        .agg(
            response_count.alias("responses"),
            (response_count - count_if(succeeded("response.http_status"))).alias(
                "failed"
            ),
            count_if(status == TOO_MANY_REQUESTS).alias("throttled"),
            (response_count - count(status)).alias("timed_out"),
            count_if(isnull("response")).alias("markets_failed"),
        )
    )
