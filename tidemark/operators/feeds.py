"""Validate and decode raw API responses.

A response is valid if its status is 200 and its body is a single JSON value matching the feed's schema. One
invalid element invalidates the whole response. Decoding requires no shuffle and drops successfully parsed bodies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, exists, isnotnull, isnull, lit, size, when

from tidemark.catalog import ATTEMPT_KEYS, RESPONSE_KEYS, MARKET, ONCHAIN, SOCIAL
from tidemark.functions import bodies
from tidemark.functions.chart_html import parse_chart_points
from tidemark.functions.columns import all_of, lookup, with_columns_evaluated_once
from tidemark.functions.json_text import decode_json, is_one_json_value


@dataclass(frozen=True)
class Feed:
    """A response type, defined by the ``schema`` of its body and the value extracted from it.

    ``extract`` maps the parsed body to the value of ``column``, or to null if its structure is invalid.
    Only a ``paged`` feed may have page numbers other than 1.
    """

    name: str
    column: str
    schema: str
    extract: Callable[[Column], Column]
    paged: bool = False


MARKETS = Feed(
    "markets", "coins", bodies.COIN_LIST_SCHEMA, bodies.coin_numbers, paged=True
)
MARKETS_WITH_IDS = Feed(
    "markets", "coins", bodies.COIN_LIST_SCHEMA, bodies.coins, paged=True
)
GLOBAL = Feed("global", "totals", bodies.GLOBAL_TOTALS_SCHEMA, bodies.global_volume)
ADDRESSES = Feed(
    "addresses", "active_addresses", bodies.SHORT_CHART_SCHEMA, bodies.last_value
)
CHAIN_STATS = Feed(
    "chain_stats", "onchain_usd", bodies.CHAIN_STATS_SCHEMA, bodies.transaction_value
)
FEAR_GREED = Feed("fear_greed", "scores", bodies.SCORE_LIST_SCHEMA, bodies.scores)
MARKET_CHART = Feed(
    "market_chart", "chart", bodies.MARKET_CHART_SCHEMA, bodies.prices_and_volumes
)
ADDRESS_CHART = Feed(
    "address_chart", "address_points", bodies.XY_CHART_SCHEMA, bodies.xy_points
)
USD_CHART = Feed("usd_chart", "usd_points", bodies.XY_CHART_SCHEMA, bodies.xy_points)

DAILY_FEEDS_OF = {
    MARKET: (MARKETS, GLOBAL),
    ONCHAIN: (ADDRESSES, CHAIN_STATS),
    SOCIAL: (FEAR_GREED,),
}
HISTORY_FEEDS_OF = {
    MARKET: (MARKET_CHART,),
    ONCHAIN: (ADDRESS_CHART, USD_CHART),
    SOCIAL: (FEAR_GREED,),
}
DAILY_FEEDS = tuple(feed for feeds in DAILY_FEEDS_OF.values() for feed in feeds)
HISTORY_FEEDS = tuple(feed for feeds in HISTORY_FEEDS_OF.values() for feed in feeds)


@cache
def is_from(*feeds: Feed) -> Column:
    """Return whether a response belongs to one of ``feeds``."""
    return col("feed").isin([feed.name for feed in feeds])


@cache
def succeeded(status: str = "http_status") -> Column:
    """Return whether the HTTP status is 200. False for timeouts, which have a null status."""
    return col(status).eqNullSafe(200)


@cache
def source_of_feed() -> Column:
    """Return the source name for a daily response's feed, or null for an unknown feed."""
    return lookup(
        "feed",
        {
            feed.name: source.name
            for source, feeds in DAILY_FEEDS_OF.items()
            for feed in feeds
        },
    )


def validate_responses(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate and decode each response in ``payloads``. Responses from feeds not in ``feeds`` are invalid.

    A valid response populates its feed's column. Only invalid responses keep their ``body_text`` and
    get a ``reason``: 'http', 'empty', 'syntax' or 'shape'. Payloads without a ``page_no`` column are
    treated as backfills. Duplicates are left for downstream aggregations to remove.
    """
    is_backfill = "page_no" not in payloads.columns
    responses = payloads.withColumn("is_backfill", lit(is_backfill))
    if is_backfill:
        responses = responses.withColumn("page_no", lit(1))
    is_invalid = all_of(isnull(feed.column) for feed in feeds)
    return with_columns_evaluated_once(
        responses, {feed.column: _decode_body(feed) for feed in feeds}
    ).select(
        *RESPONSE_KEYS,
        "http_status",
        *(feed.column for feed in feeds),
        when(is_invalid, col("body_text")).alias("body_text"),
        when(is_invalid, _rejection_reason()).alias("reason"),
    )


@cache
def _decode_body(feed: Feed) -> Column:
    should_decode = is_from(feed) & succeeded()
    if not feed.paged:
        should_decode &= col("page_no") == 1
    return when(should_decode, decode_json(col("body_text"), feed.schema, feed.extract))


@cache
def _rejection_reason() -> Column:
    body = col("body_text")
    return (
        when(~succeeded(), "http")
        .when(body.isNull() | (btrim(body, lit(" \t\r\n")) == ""), "empty")
        .when(~is_one_json_value(body), "syntax")
        .otherwise("shape")
    )


def filter_valid_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Keep the ``responses`` from ``feed`` that passed validation, including duplicates."""
    return responses.filter(is_from(feed) & isnotnull(feed.column))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct ``responses`` that failed validation, with their raw bodies."""
    return (
        responses.filter("reason IS NOT NULL")
        .select(*RESPONSE_KEYS, "reason", "http_status", "body_text")
        .distinct()
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Validate each chart page and extract its dated ``counts``.

    An invalid page has null counts, keeps its ``html`` and gets a ``reason``: 'http', 'no_chart',
    'date' or 'number'.
    """
    counts = col("counts")
    reason = (
        when(~succeeded(), "http")
        .when(counts.isNull() | (size(counts) == 0), "no_chart")
        .when(exists("counts.obs_date", isnull), "date")
        .when(exists("counts.social_score", isnull), "number")
    )
    return (
        with_columns_evaluated_once(
            pages, {"counts": when(succeeded(), parse_chart_points("html"))}
        )
        .withColumn("reason", reason)
        .select(
            *ATTEMPT_KEYS,
            "http_status",
            when(isnull("reason"), counts).alias("counts"),
            when(isnotnull("reason"), col("html")).alias("html"),
            "reason",
        )
    )


def get_rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the distinct ``pages`` that failed validation, with their raw HTML."""
    return (
        pages.filter("reason IS NOT NULL")
        .select(*ATTEMPT_KEYS, "reason", "http_status", "html")
        .distinct()
    )
