"""Scoring without look-ahead bias. The published index is fitted on its full history, so backtests cannot use it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    expr,
    get,
    posexplode,
    regr_slope,
    size,
    when,
)

from tidemark.catalog import FEATURES, LAG_ROWS, MIN_FIT_ROWS, PROXIES, VOLATILITY_ROWS
from tidemark.functions.components import EXPANDING_TYPE, expanding_scores
from tidemark.functions.matrices import matrix_udf
from tidemark.functions.numbers import finite_doubles, growth_rate
from tidemark.operators import model
from tidemark.operators.panel import MARKET_DATES, build_raw_panel, scale_and_fill


def point_in_time_index(features: DataFrame, min_rows: int = MIN_FIT_ROWS) -> DataFrame:
    """Compute each day's sentiment with a model fitted on an expanding window that ends on that day."""
    expanding_udf = matrix_udf(
        partial(expanding_scores, min_rows=min_rows), len(FEATURES), EXPANDING_TYPE
    )
    scored_dates = F.slice("days.obs_date", min_rows, size("days"))
    return (
        features.filter(size("days") >= min_rows)
        .withColumn("fits", expanding_udf(model.day_matrix()))
        .select(
            "market_id", "fits", posexplode(scored_dates).alias("fit_no", "obs_date")
        )
        .select(
            "market_id",
            "obs_date",
            (col("fit_no") + min_rows).cast("long").alias("fit_rows"),
            get("fits.lagged_proxies", "fit_no").alias("lagged_proxies"),
            get("fits.sentiment", "fit_no").alias("sentiment"),
        )
    )


def build_unscaled_features(
    aligned: DataFrame, window_rows: int = VOLATILITY_ROWS, lag_rows: int = LAG_ROWS
) -> DataFrame:
    """Build packed features in the proxies' original units, for use with persisted models.

    Z-scores are scale-invariant, so these features give the same sentiment as the scaled panel.
    However, a new maximum rescales the whole panel, which would invalidate a model saved on the old scale.
    Only the sign of the scaling factor is applied.
    """
    return model.build_market_features(
        scale_and_fill(build_raw_panel(aligned, window_rows), scale=_apply_peak_sign),
        lag_rows,
    )


def _apply_peak_sign(value: Column, peak: Column) -> Column:
    return when(peak < 0, -value).otherwise(value)


def train_models(
    features: DataFrame, held_out_rows: int = 30, min_rows: int = MIN_FIT_ROWS
) -> DataFrame:
    """Fit one model per market on all but its last ``held_out_rows``. ``trained_through`` is the last training date."""
    training_rows = size("days") - held_out_rows
    training_set = features.filter(training_rows >= min_rows).withColumn(
        "days", F.slice("days", 1, training_rows)
    )
    return model.fit(training_set).select(
        "market_id", array_max("days.obs_date").alias("trained_through"), "model"
    )


def _apply_models(features: DataFrame, models: DataFrame) -> DataFrame:
    """Return each day's price and its sentiment under the given models. Both inputs have one row per market."""
    sentiment = sum(map(model.contribution, PROXIES))
    return model.unpack_days(features.join(models, "market_id")).select(
        "market_id",
        "obs_date",
        "trained_through",
        model.current_value("price_index"),
        sentiment.alias("sentiment"),
    )


def score_new_days(features: DataFrame, models: DataFrame) -> DataFrame:
    """Compute sentiment for the days after each model's training period, without refitting."""
    scores = _apply_models(features, models).withColumn(
        "sentiment_delta", MARKET_DATES.difference("sentiment")
    )
    return scores.filter("obs_date > trained_through").drop("price_index")


def forecast_next_return(features: DataFrame, models: DataFrame) -> DataFrame:
    """Forecast each out-of-sample day's next return from its sentiment, with the mean return as a baseline.

    The linear regression is fitted only on training days whose next row is also in the training period.
    """
    is_training_row = expr("obs_date < trained_through AND actual_return IS NOT NULL")
    x = when(is_training_row, col("sentiment"))
    y = when(is_training_row, col("actual_return"))
    market_window = MARKET_DATES.whole
    regression_columns = {
        "has_line": F.min(x).over(market_window) < F.max(x).over(market_window),
        "slope": regr_slope(y, x).over(market_window),
        "mean_sentiment": avg(x).over(market_window),
        "baseline_return": avg(y).over(market_window),
    }
    return (
        _apply_models(features, models)
        .withColumn("next_price", MARKET_DATES.lead("price_index"))
        .withColumn("actual_return", growth_rate("price_index", "next_price"))
        .withColumns(regression_columns)
        .filter("obs_date > trained_through AND has_line")
        .withColumn(
            "predicted_return",
            expr("baseline_return + slope * (sentiment - mean_sentiment)"),
        )
        .select(
            "market_id",
            "obs_date",
            "sentiment",
            "predicted_return",
            "baseline_return",
            "actual_return",
        )
        .transform(finite_doubles)
    )
