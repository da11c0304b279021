"""Fit one pooled model across all markets so that their indices share lags and weights.

Within a market, z-scores have mean 0 and their covariance matrix equals the market's correlation
matrix. The pooled covariance is therefore the mean of those matrices, weighted by row count. The
result of this aggregation has a fixed size regardless of the number of markets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode, size

from tidemark.catalog import FEATURES, PROXIES
from tidemark.functions.components import model_from_moments, to_correlation
from tidemark.operators import model
from tidemark.operators.panel import MARKET_DATES

POOL_REPORT_SCHEMA = (
    "proxy STRING, selected STRING, loading DOUBLE, explained_variance_ratio DOUBLE"
)


def fit_pool(markets_with_moments: DataFrame) -> dict:
    """Fit both stages to the pooled z-scores of packed markets that have a ``moments`` column."""
    num_features = len(FEATURES)
    covariance_entries = (
        markets_with_moments.withColumn("weight", size("days"))
        .select("weight", posexplode("moments.correlation").alias("cell_no", "value"))
        .groupBy("cell_no")
        .agg(expr("sum(weight * value) / sum(weight)"))
    )
    covariance = np.zeros((num_features, num_features))
    for flat_index, value in covariance_entries.collect():
        covariance.flat[flat_index] = value
    return model_from_moments(
        np.zeros(num_features), *to_correlation(covariance, covariance.diagonal() > 0)
    )


def score_pool(markets_with_moments: DataFrame, pooled_model: dict) -> DataFrame:
    """Compute each market's sentiment and its change from the previous row using the model from :func:`fit_pool`."""
    terms = (
        model.standard_score(int(feature_index), "moments")
        * float(loading / pooled_model["std"][feature_index])
        for feature_index, loading in zip(
            pooled_model["chosen"], pooled_model["loading"]
        )
        if loading
    )
    scores = model.unpack_days(markets_with_moments).select(
        "market_id", "obs_date", sum(terms, lit(0.0)).alias("sentiment")
    )
    return scores.withColumn("sentiment_delta", MARKET_DATES.difference("sentiment"))


def build_pool_report(pooled_model: dict) -> list[tuple]:
    """Return the shared lag choices, loadings and explained variance as rows of :data:`POOL_REPORT_SCHEMA`."""
    variance_ratio = (
        float(pooled_model["eigenvalue"][0] / pooled_model["varying"])
        if pooled_model["varying"]
        else None
    )
    return [
        (
            proxy,
            "current" if feature_index < len(PROXIES) else "lag",
            float(loading),
            variance_ratio,
        )
        for proxy, feature_index, loading in zip(
            PROXIES, pooled_model["chosen"], pooled_model["loading"]
        )
    ]
