"""Flatten all valid responses into typed tables, whether or not their attempt was selected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, min_by, posexplode, size, when

from tidemark.catalog import ATTEMPT_KEYS
from tidemark.functions.dates import MILLISECONDS, epoch_to_date
from tidemark.functions.numbers import finite_doubles
from tidemark.operators.feeds import MARKET_CHART, MARKETS, Feed, filter_valid_responses


def explode_entries(
    df: DataFrame, array_column: str, number: str = "entry_no"
) -> DataFrame:
    """Explode an array of structs into rows with the other columns, a 1-based ``number`` and the struct's fields."""
    other_columns = [name for name in df.columns if name != array_column]
    exploded = df.select(*other_columns, posexplode(array_column).alias("pos", "entry"))
    return exploded.select(*other_columns, (col("pos") + 1).alias(number), "entry.*")


def get_decoded_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid responses, deduplicated, with its decoded column."""
    dedup_keys = [*ATTEMPT_KEYS, "page_no"] if feed.paged else list(ATTEMPT_KEYS)
    return (
        filter_valid_responses(responses, feed)
        .select(*dedup_keys, feed.column)
        .dropDuplicates(dedup_keys)
    )


def extract_coin_records(responses: DataFrame) -> DataFrame:
    """Return one row per coin in each coin list, numbered in response order."""
    return explode_entries(get_decoded_responses(responses, MARKETS), "coins")


def extract_dated_points(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per point, with its UTC date and ``value``, for a feed timestamped in epoch seconds."""
    return explode_entries(get_decoded_responses(responses, feed), feed.column).select(
        *ATTEMPT_KEYS,
        lit(feed.name).alias("feed"),
        "entry_no",
        epoch_to_date("epoch").alias("obs_date"),
        "value",
    )


def extract_price_points(responses: DataFrame) -> DataFrame:
    """Return one row per market chart and millisecond timestamp that has both a price and a volume."""
    charts = get_decoded_responses(responses, MARKET_CHART).select(
        *ATTEMPT_KEYS, "chart.*"
    )
    return join_point_arrays(
        charts, ATTEMPT_KEYS, "epoch", prices="price_index", volumes="dollar_volume"
    ).select(
        *ATTEMPT_KEYS,
        col("epoch").alias("epoch_millis"),
        epoch_to_date("epoch", MILLISECONDS).alias("obs_date"),
        "price_index",
        "dollar_volume",
    )


def join_point_arrays(
    df: DataFrame, keys: Sequence[str], join_key: str, **measures: str
) -> DataFrame:
    """Inner-join two arrays of points on the ``join_key`` field. Expects one row per ``keys``.

    ``measures`` maps each array to the output column for its values. Grouping instead of joining avoids
    fan-out on duplicate points, of which the first is kept. ``pos`` is the index in the first array.
    """
    (left, left_measure), (right, right_measure) = measures.items()
    pos = col("pos")
    left_pos = when(pos < col("border"), pos)
    right_pos = when(pos >= col("border"), pos)
    return (
        df.withColumn("border", size(left))
        .select(*keys, "border", posexplode(concat(left, right)).alias("pos", "point"))
        .groupBy(*keys, f"point.{join_key}")
        .agg(
            F.min(left_pos).alias("pos"),
            F.min(right_pos).alias("right_pos"),
            min_by("point.value", left_pos).alias(left_measure),
            min_by("point.value", right_pos).alias(right_measure),
        )
        .dropna(subset=["pos", "right_pos"])
        .drop("right_pos")
    )


def extract_post_counts(pages: DataFrame) -> DataFrame:
    """Return one row per dated count in the ``pages`` that passed validation, numbered in page order."""
    valid_pages = (
        pages.filter("counts IS NOT NULL")
        .select(*ATTEMPT_KEYS, "counts")
        .dropDuplicates(list(ATTEMPT_KEYS))
    )
    return finite_doubles(explode_entries(valid_pages, "counts"))
