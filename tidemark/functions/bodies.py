"""Schemas and extractors for the feeds' JSON response bodies.

Each schema has a matching function that extracts the value from a parsed body, or returns null
if the body fails a validation rule that the schema cannot express.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    forall,
    get,
    is_variant_null,
    isnotnull,
    lit,
    size,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from tidemark.functions.columns import all_of, evaluate_once, record
from tidemark.functions.dates import MILLISECONDS, whole_epoch
from tidemark.functions.json_text import is_string_or_missing, json_number, json_string
from tidemark.functions.numbers import is_finite, parse_decimal

_COIN_NUMBERS = "market_cap: DOUBLE, current_price: DOUBLE, total_volume: DOUBLE"

COIN_LIST_SCHEMA = f"ARRAY<STRUCT<id: VARIANT, symbol: VARIANT, {_COIN_NUMBERS}>>"
GLOBAL_TOTALS_SCHEMA = "STRUCT<data: STRUCT<total_volume: STRUCT<usd: VARIANT>>>"
SHORT_CHART_SCHEMA = "STRUCT<values: ARRAY<VARIANT>>"
CHAIN_STATS_SCHEMA = "STRUCT<estimated_transaction_volume_usd: VARIANT>"
SCORE_LIST_SCHEMA = "STRUCT<data: ARRAY<STRUCT<timestamp: VARIANT, value: VARIANT>>>"
MARKET_CHART_SCHEMA = (
    "STRUCT<prices: ARRAY<ARRAY<DOUBLE>>, total_volumes: ARRAY<ARRAY<DOUBLE>>>"
)
XY_CHART_SCHEMA = "STRUCT<values: ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>"


def coins(body: Column) -> Column:
    """Extract one :data:`COIN_LIST_SCHEMA` page, listed by descending market cap. Any field may be null or missing."""
    typed_coins = body.cast(
        f"ARRAY<STRUCT<coin_id: STRING, symbol: STRING, {_COIN_NUMBERS}>>"
    )
    return when(forall(body, _is_valid_coin), typed_coins)


def coin_numbers(body: Column) -> Column:
    """Like :func:`coins`, but drop ids and symbols, whose conversion takes a third of the run time."""
    return when(
        forall(body, _is_valid_coin),
        transform(body, lambda coin: coin.dropFields("id", "symbol")),
    )


def _is_valid_coin(coin: Column) -> Column:
    string_checks = (is_string_or_missing(coin[name]) for name in ("id", "symbol"))
    numeric_checks = (
        _is_finite_or_missing(coin[name])
        for name in ("market_cap", "current_price", "total_volume")
    )
    return all_of([coin.isNotNull(), *string_checks, *numeric_checks])


def global_volume(body: Column) -> Column:
    """Extract ``dollar_volume`` from :data:`GLOBAL_TOTALS_SCHEMA` as a struct. The field is required but nullable."""
    usd = body["data"]["total_volume"]["usd"]
    volume = json_number(usd)
    return when(volume.isNotNull() | is_variant_null(usd), record(dollar_volume=volume))


def last_value(body: Column) -> Column:
    """Extract the value of the last point in a :data:`SHORT_CHART_SCHEMA` body, regardless of its timestamp."""
    last_point = try_element_at(body["values"], lit(-1))
    return json_number(try_variant_get(last_point, "$.y", "variant"))


def transaction_value(body: Column) -> Column:
    """Extract the daily transaction value from :data:`CHAIN_STATS_SCHEMA`. A missing key is 0; JSON null is invalid."""
    usd = body["estimated_transaction_volume_usd"]
    return when(usd.isNull(), 0.0).otherwise(json_number(usd))


def scores(body: Column) -> Column:
    """Extract the points of a :data:`SCORE_LIST_SCHEMA` body, which encodes epoch seconds and scores as strings."""

    def parse_epoch_seconds(text: Column) -> Column:
        return when(text.rlike(r"\A[0-9]+\z"), whole_epoch(text.try_cast("long")))

    def parse_point(entry: Column) -> Column:
        timestamp = json_string(entry["timestamp"])
        value = json_string(entry["value"])
        return record(
            epoch=evaluate_once(timestamp, parse_epoch_seconds),
            value=evaluate_once(value, parse_decimal),
        )

    return _valid_points_or_null(
        transform(body["data"], parse_point), allow_missing_values=False
    )


def prices_and_volumes(body: Column) -> Column:
    """Extract both point arrays of :data:`MARKET_CHART_SCHEMA`, in epoch milliseconds. Their timestamps may differ."""

    def parse_point(pair: Column) -> Column:
        return record(
            epoch=when(size(pair) == 2, whole_epoch(get(pair, 0), MILLISECONDS)),
            value=get(pair, 1),
        )

    prices, volumes = (
        _valid_points_or_null(transform(body[name], parse_point))
        for name in ("prices", "total_volumes")
    )
    return evaluate_once(
        record(prices=prices, volumes=volumes),
        lambda chart: when(chart.prices.isNotNull() & chart.volumes.isNotNull(), chart),
    )


def xy_points(body: Column) -> Column:
    """Extract the points of an :data:`XY_CHART_SCHEMA` body, in epoch seconds. At least one point is required."""
    points = transform(
        body["values"], lambda entry: record(epoch=whole_epoch(entry.x), value=entry.y)
    )
    return when(size(body["values"]) > 0, _valid_points_or_null(points))


def _valid_points_or_null(points: Column, allow_missing_values: bool = True) -> Column:
    """Return the array of ``(epoch, value)`` points, or null if any has a null epoch or an invalid value."""
    is_valid_value = _is_finite_or_missing if allow_missing_values else isnotnull

    def is_valid_point(point: Column) -> Column:
        return point.epoch.isNotNull() & is_valid_value(point.value)

    return evaluate_once(
        points, lambda evaluated: when(forall(evaluated, is_valid_point), evaluated)
    )


def _is_finite_or_missing(number: Column) -> Column:
    return number.isNull() | is_finite(number)
