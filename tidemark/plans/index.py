"""Queries that build the index and report model diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import build
from tidemark.operators import backtest, diagnostics, model, panel, stability
from tidemark.operators.breaks import remove_scale_breaks
from tidemark.plans.common import (
    load_aligned_sources,
    empty_if_refused,
    load_features,
    load_index,
    load_fitted_markets,
    load_panel,
)
from tidemark.session import checkpoint_to_shared_dir, new_scratch_path
from tidemark.sources.inputs import read_logs
from tidemark.sources.store import OutputStore


def sentiment_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish every market's daily sentiment index from the four logs."""
    output_path = new_scratch_path(spark, "output")
    with empty_if_refused():
        build.build_index(spark, folder, output_path)
    return OutputStore(spark, output_path).index.read()


def sentiment_index_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index from raw CSV snapshots and publish it as CSV."""
    output_path = new_scratch_path(spark, "output")
    with empty_if_refused():
        build.build_index_from_files(spark, folder, output_path)
    return OutputStore(spark, output_path).index_csv.read()


def proxy_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seven scaled, gap-filled proxies per market and date. Markets missing a source are reported."""
    return build.build_panel(spark, folder, new_scratch_path(spark, "output"))


def rescaled_sentiment_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index after removing scale breaks from all stored proxies, so they are not mistaken for sentiment."""
    return model.build_sentiment_index(
        panel.proxy_panel(remove_scale_breaks(read_logs(spark, folder)))
    )


def stage_two_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index from a fixed selection of unlagged features, so that no input is a week old."""
    return model.score(model.fit(load_features(spark, folder), lagged=()))


def volatility_proxy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unscaled price and its 30-row volatility, in price units, for each panel date."""
    return panel.build_raw_panel(load_aligned_sources(spark, folder)).select(
        "market_id", "obs_date", "price_index", "volatility"
    )


def lag_proxies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel with its 7-row lags: the 14 model features, for reuse in other models."""
    return model.add_lags(load_panel(spark, folder))


def column_max(spark: SparkSession, folder: str) -> DataFrame:
    """Return each proxy's peak value, which the panel scales to 100, and the date it was reached."""
    return panel.compute_proxy_peaks(
        panel.build_raw_panel(load_aligned_sources(spark, folder))
    )


def column_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of each market's 14 features."""
    return diagnostics.compute_feature_moments(load_features(spark, folder))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the proxies and their lags to z-scores within each market."""
    return diagnostics.standardize_features(load_panel(spark, folder))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's pairwise correlations between all current and lagged proxies."""
    return diagnostics.compute_feature_correlations(load_features(spark, folder))


def select_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the current or lagged value tracks the common component better, per market and proxy."""
    return model.get_lead_lag_choices(load_fitted_markets(spark, folder))


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's selected features with their scaling, PCA loadings and explained variance."""
    return model.loadings(load_fitted_markets(spark, folder))


def stage_one_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first-stage index over all 14 features alongside the final index."""
    return diagnostics.compute_stage_one_scores(load_fitted_markets(spark, folder))


def explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the variance explained by each of a market's seven components, to show whether one is enough."""
    return diagnostics.compute_explained_variance(load_fitted_markets(spark, folder))


def sentiment_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each index value into per-proxy contributions."""
    return diagnostics.compute_sentiment_contributions(
        load_fitted_markets(spark, folder)
    )


def proxy_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the index with each proxy at lags of 0 to 14 rows, as a check on the fixed lag."""
    return stability.compute_proxy_lag_profile(load_index(spark, folder))


def index_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each market's model over a grid of three volatility windows and three lags."""
    return stability.run_parameter_sweep(load_aligned_sources(spark, folder))


def quarterly_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each market's loadings separately for each calendar quarter, to show their drift."""
    return stability.fit_quarterly_loadings(load_panel(spark, folder))


def loading_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% block-bootstrap confidence intervals for each market's loadings and explained variance."""
    return stability.bootstrap_loading_intervals(load_fitted_markets(spark, folder))


def pooled_sentiment_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build every market's index from a single model fitted on the pooled data of all markets."""
    return build.build_pooled_index(spark, folder, new_scratch_path(spark, "output"))


def point_in_time_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's sentiment from a model fitted only on data up to that day."""
    return backtest.point_in_time_index(load_features(spark, folder))


def _features_and_saved_models(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    features = checkpoint_to_shared_dir(
        backtest.build_unscaled_features(load_aligned_sources(spark, folder))
    )
    saved_models = OutputStore(spark, new_scratch_path(spark, "output")).saved_models
    saved_models.replace(backtest.train_models(features))
    return features, saved_models.read()


def score_with_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save models with each market's last 30 rows held out, then reload them and score the holdout."""
    return backtest.score_new_days(*_features_and_saved_models(spark, folder))


def forecast_next_return(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next return from sentiment out of sample, alongside a naive baseline and the actual return."""
    return backtest.forecast_next_return(*_features_and_saved_models(spark, folder))
