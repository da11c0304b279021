"""Fit the two-stage PCA model to each market's panel and compute sentiment scores.

Each market's feature rows are collected into one array, ``days``, reusing the panel's partitioning.
The array has one entry per date, so its size is bounded by the date range. An Arrow UDF adds the
small ``model`` struct and the daily ``scores``, and the array is then exploded in the JVM. The panel
is thus computed once, and neither fitting nor scoring needs an extra shuffle, join or broadcast.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tidemark.catalog import (
    MARKET_KEYS,
    DEFAULT_SETTINGS,
    FEATURES,
    LAG_ROWS,
    PROXIES,
    Settings,
)
from tidemark.functions.components import (
    FITTED_TYPE,
    MOMENTS_TYPE,
    describe,
    fit_and_score,
)
from tidemark.functions.matrices import matrix_udf
from tidemark.functions.numbers import finite, zero_if_null
from tidemark.operators.panel import MARKET_DATES, proxy_panel, compute_source_coverage
from tidemark.operators.reconcile import align_sources
from tidemark.operators.skew import repartition_by_market


def build_index_from_lines(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each market's sentiment index end to end from snapshot lines."""
    return build_sentiment_index(
        proxy_panel(align_sources(lines), settings.volatility_rows), settings.lag_rows
    )


def fit_lines(
    lines: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    precedence: Column | None = None,
) -> DataFrame:
    """Align snapshot lines and run :func:`fit_markets`, using the line count to size each step's partitions."""
    line_count = lines.count()
    return fit_markets(
        align_sources(lines, precedence, line_count), settings, line_count
    )


def fit_markets(
    aligned: DataFrame, settings: Settings = DEFAULT_SETTINGS, line_count: int = 0
) -> DataFrame:
    """Return one row per market with its source coverage and :func:`fit` result, computed in a single pass.

    For a market without a panel, ``days`` is null and the model is fitted to a single row of zeros.
    ``line_count`` is the number of lines ``aligned`` was built from; if omitted, the session determines partitioning.
    """
    # Filter explicitly: the join would infer this predicate on one side only, preventing shuffle reuse.
    aligned = repartition_by_market(aligned.filter("market_id IS NOT NULL"), line_count)
    packed = pack_days(
        add_lags(proxy_panel(aligned, settings.volatility_rows), settings.lag_rows)
    )
    return fit(
        compute_source_coverage(aligned).join(packed.hint("merge"), "market_id", "left")
    )


def build_sentiment_index(panel: DataFrame, lag_rows: int = LAG_ROWS) -> DataFrame:
    """Fit and score each market in ``panel`` on its full history."""
    return score(fit(build_market_features(panel, lag_rows)))


def build_market_features(panel: DataFrame, lag_rows: int = LAG_ROWS) -> DataFrame:
    """Return packed features for markets with enough history to fit a model."""
    return pack_days(add_lags(panel, lag_rows)).filter(has_enough_history(lag_rows))


def add_lags(panel: DataFrame, lag_rows: int = LAG_ROWS) -> DataFrame:
    """Add ``PROXY_lag`` for each proxy. Leading rows are zero-padded, and the padding is included in every fit."""
    return panel.withColumns(
        {f"{proxy}_lag": _lag_proxy(proxy, lag_rows) for proxy in PROXIES}
    )


@cache
def _lag_proxy(proxy: str, rows: int) -> Column:
    return lag(proxy, rows, 0.0).over(MARKET_DATES.window)


def has_enough_history(lag_rows: int = LAG_ROWS) -> Column:
    """Check whether a packed series has at least one lagged value beyond the zero padding."""
    return size("days") > lag_rows


def pack_days(
    rows: DataFrame,
    keys: Sequence[str] = MARKET_KEYS,
    columns: Sequence[str] = FEATURES,
) -> DataFrame:
    """Collect each series into a sorted ``days`` array of structs: ``obs_date`` and ``columns`` as the array ``x``."""
    day = struct("obs_date", array(*columns).alias("x"))
    return rows.groupBy(*keys).agg(sort_array(collect_list(day)).alias("days"))


def day_matrix() -> Column:
    """Flatten a packed series in row-major order, as :func:`~tidemark.functions.matrices.matrix_udf` expects."""
    return flatten("days.x")


def unpack_days(packed: DataFrame) -> DataFrame:
    """Explode ``days`` into rows with ``obs_date``, ``x``, a zero-based ``day_no`` and the series' other columns."""
    return packed.select("*", posexplode("days").alias("day_no", "day")).selectExpr(
        "* EXCEPT (days, day)", "day.*"
    )


def with_moments(packed: DataFrame) -> DataFrame:
    """Add ``moments`` to each packed series: the feature means, standard deviations and correlations."""
    return packed.withColumn(
        "moments", matrix_udf(describe, len(FEATURES), MOMENTS_TYPE)(day_matrix())
    )


def fit(packed: DataFrame, lagged: Collection[str] | None = None) -> DataFrame:
    """Fit each packed series, adding its ``model`` and the daily ``first_scores`` and final ``scores``.

    Stage one selects which proxies use their lagged value, unless ``lagged`` specifies them.
    """
    if unknown_proxies := set(lagged or ()).difference(PROXIES):
        raise ValueError(
            f"Not among the proxies: {', '.join(sorted(unknown_proxies))}."
        )
    lag_mask = None if lagged is None else [proxy in lagged for proxy in PROXIES]
    fit_udf = matrix_udf(
        partial(fit_and_score, takes_lag=lag_mask), len(FEATURES), FITTED_TYPE
    )
    matrix = coalesce(day_matrix(), array_repeat(lit(0.0), len(FEATURES)))
    return packed.withColumn("fit", fit_udf(matrix)).select(*packed.columns, "fit.*")


def score(fitted: DataFrame) -> DataFrame:
    """Return the current proxies, the sentiment and its change from the previous row, per market and date."""
    # Both expressions tolerate null scores. Otherwise Spark would infer a filter on ``scores`` from one on them and fit twice.
    sentiment = zero_if_null(get("scores", "day_no"))
    previous_sentiment = expr("IF(day_no > 0, scores[day_no - 1], NULL)")
    return unpack_days(fitted).select(
        "market_id",
        "obs_date",
        *map(current_value, PROXIES),
        sentiment.alias("sentiment"),
        (sentiment - previous_sentiment).alias("sentiment_delta"),
    )


@cache
def current_value(proxy: str) -> Column:
    """Return the unlagged value of ``proxy`` for an unpacked row, aliased to the proxy name."""
    return get("x", FEATURES.index(proxy)).alias(proxy)


def standard_score(feature_index: Column | int, moments_col: str = "model") -> Column:
    """Return an unpacked row's z-score for the feature at ``feature_index``, or 0 if the feature is constant."""
    value, mean, std = (
        get(array_col, feature_index)
        for array_col in ("x", f"{moments_col}.mean", f"{moments_col}.std")
    )
    return zero_if_null(try_divide(value - mean, std))


@cache
def contribution(proxy: str) -> Column:
    """Return a proxy's contribution to an unpacked row's sentiment under its ``model``."""
    proxy_index = PROXIES.index(proxy)
    return get("model.loading", proxy_index) * standard_score(
        get("model.chosen", proxy_index)
    )


def explained_variance_ratio() -> Column:
    """Return the share of the selected features' variance explained by ``model``, or null if all are constant."""
    return try_divide(get("model.eigenvalue", 0), "model.varying").alias(
        "explained_variance_ratio"
    )


def explode_by_proxy(fitted: DataFrame) -> DataFrame:
    """Explode each model into one row per ``proxy``, with ``number``, ``feature``, ``selected`` and ``loading``."""
    feature_index = get("model.chosen", "number")
    selected = when(feature_index < len(PROXIES), "current").otherwise("lag")
    exploded = fitted.select(
        "*", posexplode(lit(list(PROXIES))).alias("number", "proxy")
    )
    return exploded.withColumns(
        {
            "feature": feature_index,
            "selected": selected,
            "loading": get("model.loading", "number"),
        }
    )


def get_lead_lag_choices(fitted: DataFrame) -> DataFrame:
    """Return each proxy's current and lagged correlation with the stage-one score, and which was selected."""
    return explode_by_proxy(fitted).select(
        "market_id",
        "proxy",
        get("model.strength", "number").alias("corr_current"),
        get("model.strength", col("number") + len(PROXIES)).alias("corr_lag"),
        "selected",
    )


def loadings(fitted: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each selected feature's mean, standard deviation and stage-two loading, with the explained variance ratio."""
    return explode_by_proxy(fitted).select(
        "market_id",
        "proxy",
        *extra_cols,
        "selected",
        finite(get("model.mean", "feature")).alias("feature_mean"),
        finite(get("model.std", "feature")).alias("feature_std"),
        "loading",
        explained_variance_ratio(),
    )
