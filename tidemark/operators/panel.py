"""Build the proxy panel: seven cleaned, normalized daily series per market.

The order of the steps affects the result. Volatility is computed on raw prices, rows without it
are dropped, and only the remaining rows are used for scaling and filling. All steps share one
shuffle and one sort by market.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    concat_ws,
    count,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    negative,
    struct,
    when,
)

from tidemark.catalog import (
    ALL_SOURCES,
    MARKET_KEYS,
    PROXIES,
    SOURCES,
    STORED_PROXIES,
    VOLATILITY_ROWS,
)
from tidemark.functions.columns import record
from tidemark.functions.numbers import finite, is_finite, zero_if_null, percent_of_max
from tidemark.functions.series import SeriesWindow
from tidemark.operators.reconcile import (
    has_source,
    line_precedence,
    filter_to_market_dates,
)

MARKET_DATES = SeriesWindow(MARKET_KEYS)

# Search interest is often weekly, so it is forward-filled. Other missing values are filled with 0.
FORWARD_FILLED_PROXY = "search_interest"

# Maps a proxy's (value, maximum) to its scaled value.
ScaleFunction = Callable[[Column, Column], Column]


def proxy_panel(aligned: DataFrame, window_rows: int = VOLATILITY_ROWS) -> DataFrame:
    """Build the scaled and filled panel for markets that have all four sources."""
    return scale_and_fill(build_raw_panel(aligned, window_rows))


def filter_complete_markets(aligned: DataFrame) -> DataFrame:
    """Keep the market-source dates of markets that have all four sources, not necessarily on the same dates."""
    has_all_sources = bit_or("sources").over(MARKET_DATES.whole) == ALL_SOURCES
    return filter_to_market_dates(
        aligned.withColumn("is_complete", has_all_sources).filter("is_complete")
    )


def build_raw_panel(
    aligned: DataFrame, window_rows: int = VOLATILITY_ROWS
) -> DataFrame:
    """Build the panel before scaling and filling, keeping only rows with a finite price-level volatility."""
    volatility = MARKET_DATES.rolling_std("price_index", window_rows)
    return (
        filter_complete_markets(aligned)
        .withColumn("volatility", volatility)
        .filter(is_finite("volatility"))
    )


def scale_and_fill(
    raw_panel: DataFrame,
    keys: Sequence[str] = MARKET_KEYS,
    scale: ScaleFunction = percent_of_max,
) -> DataFrame:
    """Scale each proxy by its maximum, forward-fill search interest and fill the remaining nulls with 0."""
    with_peaks = raw_panel.withColumns(_peak_and_forward_fill_columns(tuple(keys)))
    return with_peaks.select(
        *keys, "obs_date", *(_scale_proxy(proxy, scale) for proxy in PROXIES)
    )


@cache
def _peak_and_forward_fill_columns(keys: tuple[str, ...]) -> dict[str, Column]:
    series_window = SeriesWindow(keys)
    peaks = {
        f"peak_{proxy}": F.max(proxy).over(series_window.whole) for proxy in PROXIES
    }
    return {
        **peaks,
        FORWARD_FILLED_PROXY: series_window.forward_fill(FORWARD_FILLED_PROXY),
    }


@cache
def _scale_proxy(proxy: str, scale: ScaleFunction) -> Column:
    return zero_if_null(scale(col(proxy), col(f"peak_{proxy}"))).alias(proxy)


def compute_source_coverage(aligned: DataFrame) -> DataFrame:
    """Return each market's ``sources`` bitmask, ``missing_sources`` names and ``stored_values`` counts.

    The counts read the same columns as the panel, so the two can share their scan and shuffles in one query plan.
    """
    non_null_counts = array(
        *(count(name) for name in ("obs_date", *STORED_PROXIES))
    ).alias("stored_values")
    coverage = aligned.groupBy("market_id").agg(
        bit_or("sources").alias("sources"), non_null_counts
    )
    return coverage.select("*", missing_sources())


@cache
def missing_sources() -> Column:
    """Return the comma-separated names of the sources missing from the ``sources`` bitmask."""
    return concat_ws(
        ",", *(when(~has_source(source), source.name) for source in SOURCES)
    ).alias("missing_sources")


def compute_proxy_peaks(raw_panel: DataFrame) -> DataFrame:
    """Return the maximum used to scale each proxy, in its original unit, and the first date it occurs."""

    def build_peak_struct(proxy: str) -> Column:
        sort_key = when(isnotnull(proxy), struct(negative(proxy), "obs_date"))
        return record(
            proxy=lit(proxy),
            peak_value=F.max(proxy),
            peak_date=min_by("obs_date", sort_key),
        )

    peaks = raw_panel.groupBy("market_id").agg(
        array(*map(build_peak_struct, PROXIES)).alias("peaks")
    )
    return peaks.select("market_id", inline_outer("peaks"))


def recompute_volatility(
    existing_lines: DataFrame, new_lines: DataFrame, window_rows: int = VOLATILITY_ROWS
) -> DataFrame:
    """Return the price and its unscaled rolling standard deviation for dates whose window includes a new market line."""
    lines = existing_lines.withColumn("is_new", lit(False)).unionByName(
        new_lines.withColumn("is_new", lit(True))
    )
    return (
        lines.groupBy("market_id", "obs_date")
        .agg(
            min_by("price_index", line_precedence()).alias("price_index"),
            bool_or("is_new").alias("is_new"),
        )
        .withColumns(
            {
                "volatility": MARKET_DATES.rolling_std("price_index", window_rows),
                "is_revised": bool_or("is_new").over(MARKET_DATES.last(window_rows)),
            }
        )
        .filter("is_revised")
        .select(
            "market_id",
            "obs_date",
            "price_index",
            finite("volatility").alias("volatility"),
        )
    )
