"""Research queries built on the sentiment index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import clustering, model, research, similarity, sketches
from tidemark.operators.panel import proxy_panel
from tidemark.operators.reconcile import align_editions
from tidemark.plans.common import load_index, load_fitted_markets, read_quotes
from tidemark.sources.inputs import read_logs, read_table


def sentiment_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how the latest run date revises each market's historical index values."""
    return research.compute_revisions(
        model.build_sentiment_index(
            proxy_panel(align_editions(read_logs(spark, folder)))
        )
    )


def sentiment_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each market's high and low sentiment episodes, with their duration and extreme value."""
    return research.find_regime_episodes(load_index(spark, folder))


def segment_monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment by market segment and month, weighting markets equally."""
    return research.compute_monthly_segment_sentiment(
        load_index(spark, folder), read_table(spark, folder, "markets")
    )


def sentiment_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the one-week forward return per market and sentiment quintile."""
    return research.compute_forward_returns(load_index(spark, folder))


def size_returns_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute next-day returns of small-cap and large-cap coins after days of high and low sentiment."""
    return research.compute_size_quintile_returns(
        read_quotes(spark, folder), load_index(spark, folder)
    )


def coin_sentiment_betas(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the beta of each coin's return to changes in its market's sentiment."""
    return research.estimate_coin_betas(
        read_quotes(spark, folder), load_index(spark, folder)
    )


def sentiment_risk_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each market's sentiment risk premium: the daily return per unit of its coins' trailing exposure."""
    return research.estimate_risk_premium(
        read_quotes(spark, folder), load_index(spark, folder)
    )


def approx_sentiment_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily percentile bands of sentiment across all markets."""
    return sketches.compute_sentiment_bands(load_index(spark, folder))


def similar_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Find each market's five nearest neighbors by sentiment history."""
    return similarity.find_similar_markets(load_index(spark, folder))


def cluster_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster markets into six groups by their proxy loadings."""
    return clustering.cluster_markets(
        load_fitted_markets(spark, folder).selectExpr(
            "market_id", "model.loading AS point"
        )
    )
