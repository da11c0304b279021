"""Freeze each market's model and use it to score later days, so that published values are never revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.catalog import DEFAULT_SETTINGS, Settings
from tidemark.operators import backtest
from tidemark.operators.reconcile import align_sources
from tidemark.sources.store import OutputStore, SnapshotStore

# Settings that define a model's features, so they must match between training and scoring.
_FEATURE_SETTINGS = ("volatility_rows", "lag_rows")


def _load_features(spark: SparkSession, store: str, settings: Settings) -> DataFrame:
    aligned_df = align_sources(SnapshotStore(spark, store).lines())
    return backtest.build_unscaled_features(
        aligned_df, settings.volatility_rows, settings.lag_rows
    )


def train(
    spark: SparkSession, store: str, output: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a model per market on all stored data, and save the models with their window and lag settings."""
    models = backtest.train_models(
        _load_features(spark, store, settings), held_out_rows=0
    )
    setting_columns = {name: lit(getattr(settings, name)) for name in _FEATURE_SETTINGS}
    return OutputStore(spark, output).saved_models.replace(
        models.withColumns(setting_columns)
    )


def score(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Publish sentiment scores for the days since training, using the saved models and their window and lag settings."""
    output_store = OutputStore(spark, output)
    models = output_store.saved_models.read()
    saved_settings = models.select(*_FEATURE_SETTINGS).first()
    features = _load_features(
        spark,
        store,
        Settings(**saved_settings.asDict()) if saved_settings else DEFAULT_SETTINGS,
    )
    return output_store.frozen_scores.replace(backtest.score_new_days(features, models))
