"""Approximate cross-market aggregates computed with mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    xxhash64,
)

from tidemark.functions.series import SeriesWindow
from tidemark.operators.coins import day_quotes
from tidemark.operators.research import with_segment

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14


def compute_sentiment_bands(
    index: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate daily percentiles of sentiment across markets."""
    return _compute_percentiles(
        index, "obs_date", "sentiment", "market_count", percentiles
    )


def compute_cap_quantiles(
    quotes: DataFrame, percentiles: Sequence[int] = (20, 50, 80, 99)
) -> DataFrame:
    """Compute approximate daily percentiles of positive market caps. A coin counts once per market that lists it."""
    return _compute_percentiles(
        day_quotes(quotes).filter("market_cap > 0"),
        "run_date",
        "market_cap",
        "listing_count",
        percentiles,
    )


def _compute_percentiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    count_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    quantiles = percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    columns = (
        get("cuts", i).alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return (
        df.groupBy(key_col)
        .agg(count("*").alias(count_col), quantiles.alias("cuts"))
        .select(key_col, count_col, *columns)
    )


def count_distinct_coins(quotes: DataFrame, markets: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct coin counts per segment, shuffling sketches rather than raw quotes."""
    # Hash first so that empty ids are counted; the sketch would otherwise skip them.
    sketch = hll_sketch_agg(xxhash64("coin_id"), DISTINCT_PRECISION)
    weekly_sketches = quotes.groupBy(
        "market_id", trunc("run_date", "week").alias("week_start")
    ).agg(sketch.alias("coins"))
    cumulative_sketch = hll_union_agg("coins").over(
        SeriesWindow(["segment_name"], ["week_start"]).so_far
    )
    return (
        with_segment(weekly_sketches, markets)
        .groupBy("segment_name", "week_start")
        .agg(hll_union_agg("coins").alias("coins"))
        .select(
            "segment_name",
            "week_start",
            hll_sketch_estimate("coins").alias("coins_in_week"),
            hll_sketch_estimate(cumulative_sketch).alias("coins_to_date"),
        )
    )
