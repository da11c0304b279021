"""Model sensitivity to parameters, time period and sampling variation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    struct,
    trunc,
    when,
)

from tidemark.catalog import FEATURES, LAG_ROWS, MIN_FIT_ROWS, PROXIES
from tidemark.functions.columns import record
from tidemark.functions.components import (
    BOOTSTRAP_TYPE,
    MODEL_TYPE,
    bootstrap_intervals,
    fit_models_at_lags,
)
from tidemark.functions.matrices import matrix_udf
from tidemark.functions.numbers import is_finite, floor_divide
from tidemark.functions.statistics import correlation
from tidemark.operators import model
from tidemark.operators.panel import (
    MARKET_DATES,
    filter_complete_markets,
    scale_and_fill,
)

MIN_CORRELATION_PAIRS = 3


def compute_proxy_lag_profile(
    index: DataFrame, max_lag: int = 2 * LAG_ROWS
) -> DataFrame:
    """Compute the correlation between sentiment and each proxy at lags of 0 to ``max_lag`` rows."""
    lagged_proxies = array(
        "proxies", *(MARKET_DATES.lag("proxies", lag) for lag in range(1, max_lag + 1))
    )
    has_enough_pairs = count("score") >= MIN_CORRELATION_PAIRS
    correlations = (
        record(
            proxy=lit(proxy),
            correlation=when(has_enough_pairs, correlation(proxy, "score")),
        )
        for proxy in PROXIES
    )
    return (
        index.withColumn("proxies", struct(*PROXIES))
        .withColumn("earlier", lagged_proxies)
        .select(
            "market_id",
            "sentiment",
            posexplode_outer("earlier").alias("lag_rows", "past"),
        )
        .select(
            "market_id",
            "lag_rows",
            when(isnotnull("past"), col("sentiment")).alias("score"),
            "past.*",
        )
        .groupBy("market_id", "lag_rows")
        .agg(
            count("score").alias("pair_count"),
            array(*correlations).alias("correlations"),
        )
        .select("*", inline_outer("correlations"))
        .select("market_id", "proxy", "lag_rows", "pair_count", "correlation")
    )


def run_parameter_sweep(
    aligned: DataFrame,
    windows: Sequence[int] = (14, 30, 60),
    lags: Sequence[int] = (1, 7, 14),
) -> DataFrame:
    """Fit and summarize each market's model for every combination of volatility window and lag.

    The combinations share all shuffles, and each window's panel is serialized to Python once for all lags.
    """
    window_keys = ("market_id", "window_rows")
    volatilities = (
        record(
            window_rows=lit(size),
            volatility=MARKET_DATES.rolling_std("price_index", size),
        )
        for size in windows
    )
    raw_panels = (
        filter_complete_markets(aligned)
        .withColumn("variants", array(*volatilities))
        .select("*", inline_outer("variants"))
        .filter(is_finite("volatility"))
    )
    fit_udf = matrix_udf(
        partial(fit_models_at_lags, lags=list(lags)),
        len(PROXIES),
        f"ARRAY<STRUCT<{MODEL_TYPE}>>",
    )
    return (
        model.pack_days(scale_and_fill(raw_panels, window_keys), window_keys, PROXIES)
        .filter(F.size("days") >= MIN_FIT_ROWS)
        .withColumns(
            {
                "panel_rows": F.size("days").cast("long"),
                "models": fit_udf(model.day_matrix()),
            }
        )
        .select(
            "*",
            inline(arrays_zip(lit(list(lags)), "models")).alias("lag_rows", "model"),
        )
        .withColumn(
            "lagged_proxies",
            F.size(
                F.filter(
                    "model.chosen", lambda feature_idx: feature_idx >= len(PROXIES)
                )
            ),
        )
        .select(
            *window_keys,
            "lag_rows",
            "panel_rows",
            "lagged_proxies",
            model.explained_variance_ratio(),
        )
    )


def fit_quarterly_loadings(panel: DataFrame, lag_rows: int = LAG_ROWS) -> DataFrame:
    """Refit both model stages for each calendar quarter. Lagged values may come from the previous quarter."""
    quarter_keys = ("market_id", "quarter_start")
    features = model.add_lags(panel, lag_rows).withColumn(
        "quarter_start", trunc("obs_date", "quarter")
    )
    quarters = model.pack_days(features, quarter_keys).filter(
        F.size("days") >= MIN_FIT_ROWS
    )
    fitted = model.fit(quarters.withColumn("quarter_rows", F.size("days").cast("long")))
    return model.explode_by_proxy(fitted).select(
        *quarter_keys,
        "proxy",
        "quarter_rows",
        "selected",
        "loading",
        model.explained_variance_ratio(),
    )


def bootstrap_loading_intervals(
    fitted: DataFrame, block_rows: int = 14, resamples: int = 200, level: float = 0.95
) -> DataFrame:
    """Compute block-bootstrap confidence intervals for the loadings and the explained variance.

    Consecutive days are resampled in blocks because they are not independent. For a short series, the block size
    is a quarter of its length, as reported in the ``block_rows`` column. Every refit repeats the lag selection,
    and ``lag_share`` is the fraction of refits that chose the lagged proxy. Sampling is seeded with the market id,
    so the intervals are reproducible.
    """
    bootstrap_udf = matrix_udf(
        partial(bootstrap_intervals, resamples=resamples, level=level),
        len(FEATURES),
        BOOTSTRAP_TYPE,
    )
    block_size = greatest(
        least(floor_divide(F.size("days"), 4), lit(block_rows)), lit(1)
    )
    return model.explode_by_proxy(
        fitted.withColumn(
            "bounds", bootstrap_udf(model.day_matrix(), "market_id", block_size)
        )
    ).select(
        "market_id",
        "proxy",
        "selected",
        get("bounds.lag_share", "number").alias("lag_share"),
        "loading",
        get("bounds.low", "number").alias("loading_low"),
        get("bounds.high", "number").alias("loading_high"),
        model.explained_variance_ratio(),
        col("bounds.ratio_low").alias("explained_variance_low"),
        col("bounds.ratio_high").alias("explained_variance_high"),
        block_size.alias("block_rows"),
    )
