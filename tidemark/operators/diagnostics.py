"""Diagnostics for fitted models: input feature statistics and index decomposition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    col,
    count,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    size,
    sqrt,
    stddev_pop,
    transform,
    try_divide,
    when,
    zip_with,
)

from tidemark.catalog import FEATURES, LAG_ROWS, PROXIES
from tidemark.functions.components import TIE_TOLERANCE
from tidemark.functions.numbers import finite_doubles, zero_if_null, floor_divide
from tidemark.operators import model
from tidemark.operators.panel import MARKET_DATES


def standardize_features(panel: DataFrame, lag_rows: int = LAG_ROWS) -> DataFrame:
    """Convert the proxies and their lags to z-scores within each market; a constant column becomes 0."""
    market_window = MARKET_DATES.whole

    def z_score(name: str) -> Column:
        deviation = col(name) - avg(name).over(market_window)
        return zero_if_null(
            try_divide(deviation, stddev_pop(name).over(market_window))
        ).alias(f"{name}_z")

    return (
        model.add_lags(panel, lag_rows)
        .select(
            "market_id",
            "obs_date",
            count("*").over(market_window).alias("panel_rows"),
            *map(z_score, FEATURES),
        )
        .filter(col("panel_rows") > lag_rows)
        .drop("panel_rows")
    )


def compute_feature_moments(packed: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation used to standardize each market's features."""
    features = arrays_zip(lit(list(FEATURES)), "moments.mean", "moments.std")
    moments = model.with_moments(packed).select(
        "market_id",
        size("days").cast("long").alias("panel_rows"),
        inline(features).alias("feature", "feature_mean", "feature_std"),
    )
    return finite_doubles(moments)


def compute_feature_correlations(packed: DataFrame) -> DataFrame:
    """Compute pairwise feature correlations per market; null if either feature is constant."""
    feature_names = lit(list(FEATURES))
    cell_no = col("cell_no")
    both_have_variance = (get("std", "a") > 0) & (get("std", "b") > 0)
    return (
        model.with_moments(packed)
        .select(
            "market_id",
            "moments.std",
            posexplode_outer("moments.correlation").alias("cell_no", "value"),
        )
        .withColumns(
            {"a": floor_divide(cell_no, len(FEATURES)), "b": cell_no % len(FEATURES)}
        )
        .filter("a < b")
        .select(
            "market_id",
            get(feature_names, "a").alias("feature_a"),
            get(feature_names, "b").alias("feature_b"),
            when(both_have_variance, col("value")).alias("correlation"),
        )
    )


def compute_stage_one_scores(fitted: DataFrame) -> DataFrame:
    """Return the stage-one score over all features, the sentiment score, and their absolute correlation.

    The stage-one loadings are an eigenvector of the correlation matrix, so the covariance of the two
    scores can be derived from the model without scanning the daily rows.
    """
    products = zip_with(
        "model.chosen",
        "model.loading",
        lambda feature, loading: get("model.first_loading", feature) * loading,
    )
    std_ratio = sqrt(try_divide("model.first_eigenvalue", get("model.eigenvalue", 0)))
    correlation = when(
        col("model.varying") > 0,
        least(F.abs(_array_sum(products)) * std_ratio, lit(1.0)),
    )
    return model.unpack_days(
        fitted.withColumn("stage_correlation", correlation)
    ).select(
        "market_id",
        "obs_date",
        get("first_scores", "day_no").alias("stage_one_score"),
        get("scores", "day_no").alias("sentiment"),
        "stage_correlation",
    )


def compute_explained_variance(fitted: DataFrame) -> DataFrame:
    """Compute the variance explained by each principal component of the selected features, largest first."""
    eigenvalues = transform(
        "model.eigenvalue",
        lambda value: when(value < TIE_TOLERANCE, 0.0).otherwise(value),
    )
    component_no = col("pos") + 1
    return (
        fitted.select("market_id", "model.varying", eigenvalues.alias("spectrum"))
        .select("*", posexplode_outer("spectrum").alias("pos", "eigenvalue"))
        .select(
            "market_id",
            component_no.alias("component_no"),
            "eigenvalue",
            try_divide("eigenvalue", "varying").alias("variance_ratio"),
            try_divide(
                _array_sum(F.slice("spectrum", 1, component_no)), "varying"
            ).alias("cumulative_ratio"),
        )
    )


def compute_sentiment_contributions(fitted: DataFrame) -> DataFrame:
    """Decompose each sentiment value into one additive contribution per proxy."""
    contributions = (
        model.contribution(proxy).alias(f"{proxy}_part") for proxy in PROXIES
    )
    sentiment = get("scores", "day_no").alias("sentiment")
    return model.unpack_days(fitted).select(
        "market_id", "obs_date", *contributions, sentiment
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
