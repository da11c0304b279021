"""Tests for the snapshot-to-index pipeline: panel construction, and the model against a reference implementation."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_tables_equal,
    column,
    day,
    lines_of,
    make_backfill_logs,
    generate_market_measures,
    rows,
)
from tidemark.catalog import FEATURES, MEASURES, PROXIES
from tidemark.functions import components
from tidemark.operators import backtest, model
from tidemark.operators.diagnostics import compute_feature_moments
from tidemark.operators.panel import proxy_panel
from tidemark.operators.reconcile import align_sources, winning_lines
from tidemark.operators.stability import compute_proxy_lag_profile

SEARCH_INTEREST, SOCIAL_SCORE = map(MEASURES.index, ("search_interest", "social_score"))


def create_aligned_df(spark, measures_by_market):
    return align_sources(lines_of(spark, **make_backfill_logs(measures_by_market)))


def reference_two_stage_fit(features: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Return the selected column indices and scores of a two-stage PCA, using SVD and explicit correlations."""

    def compute_pc1_scores(matrix):
        loading = np.linalg.svd(matrix, full_matrices=False)[2][0]
        return matrix @ loading * np.sign(max(loading, key=abs))

    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    abs_corr = np.abs(
        np.corrcoef(compute_pc1_scores(standardized), standardized.T)[0, 1:]
    )
    selected = [
        max(proxy, proxy + len(PROXIES), key=abs_corr.__getitem__)
        for proxy in range(len(PROXIES))
    ]
    return selected, compute_pc1_scores(standardized[:, selected])


def generate_random_features(seed: int, days: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    scales = 10.0 ** rng.integers(-3, 9, len(FEATURES))
    return rng.normal(size=(days, len(FEATURES))).cumsum(axis=0) * scales


@settings(deadline=None, derandomize=True)
@given(st.integers(0, 2**32), st.integers(8, 120))
def test_correlation_based_fit_matches_reference(seed, days):
    features = generate_random_features(seed, days)
    fitted = components.fit_and_score(features)
    selected, scores = reference_two_stage_fit(features)
    assert list(fitted["model"]["chosen"]) == selected
    assert fitted["scores"] == pytest.approx(scores, abs=1e-8)
    assert fitted["scores"].var() == pytest.approx(fitted["model"]["eigenvalue"][0])


@settings(deadline=None, derandomize=True, max_examples=20)
@given(st.integers(0, 2**32), st.integers(30, 60))
def test_expanding_scores_match_daily_refit(seed, days):
    features = generate_random_features(seed, days)
    refit_scores = [
        reference_two_stage_fit(features[:count])[1][-1]
        for count in range(30, days + 1)
    ]
    assert components.expanding_scores(features, 30)["sentiment"] == pytest.approx(
        refit_scores, abs=1e-7
    )


def test_fit_matches_worked_example_and_selects_current_column_on_ties():
    proxies = np.array([[1.0, 1], [2, 3], [3, 2], [4, 4]])
    fitted = components.fit_and_score(np.hstack([proxies, proxies]))
    assert list(fitted["model"]["chosen"]) == [0, 1]
    assert fitted["model"]["loading"] == pytest.approx([0.707107, 0.707107])
    assert fitted["model"]["eigenvalue"] == pytest.approx([1.8, 0.2])
    assert fitted["scores"] == pytest.approx([-1.897367, 0, 0, 1.897367])


def test_lag_is_selected_when_either_column_is_constant():
    increasing = np.arange(9.0)
    constant = np.full(9, 0.1)
    fitted = components.fit_and_score(
        np.column_stack([increasing, constant, constant, increasing])
    )["model"]
    assert (list(fitted["chosen"]), list(fitted["loading"]), fitted["varying"]) == (
        [2, 3],
        [0, 1],
        1,
    )


def test_first_loading_is_positive_when_magnitudes_tie():
    increasing = np.arange(9.0)
    fitted = components.fit_and_score(
        np.column_stack([-increasing, increasing, -increasing, increasing])
    )
    assert fitted["model"]["loading"] == pytest.approx(
        [math.sqrt(0.5), -math.sqrt(0.5)]
    )


def test_all_constant_columns_score_zero():
    assert not components.fit_and_score(np.full((9, 4), 0.1))["scores"].any()


def test_deduplication_keeps_earliest_daily_line_even_if_null(spark):
    log = [
        (1, True, day(0), 1, day(0), 3),
        (1, False, day(2), 1, day(0), 2),
        (1, False, day(1), 2, day(0), 1),
    ]
    lines_df = lines_of(
        spark, social_log=[*log, (1, False, day(1), 1, day(0), math.nan)]
    )
    deduplicated_df = winning_lines(lines_df)
    assert rows(
        deduplicated_df, "is_backfill", "run_date", "line_no", "social_score"
    ) == [(False, day(1), 1, None)]
    assert rows(align_sources(lines_df), "social_score") == [(None,)]


def test_scaling_and_filling_use_only_panel_rows(spark):
    measures = np.ones((35, len(MEASURES)))
    measures[:, SEARCH_INTEREST] = [*[900] * 29, math.nan, 5, 9, math.nan, 10, math.nan]
    measures[:, SOCIAL_SCORE] = [*[900] * 29, 2, math.nan, 8, 4, math.nan, 1]
    logs = make_backfill_logs({1: measures})
    del logs["market_log"][31]
    panel_df = proxy_panel(align_sources(lines_of(spark, **logs)))
    assert rows(
        panel_df,
        "obs_date",
        "price_index",
        "volatility",
        "search_interest",
        "social_score",
    ) == [
        (day(29), 100, 0, 0, 50),
        (day(30), 100, 0, 50, 0),
        (day(32), 100, 0, 50, 100),
        (day(33), 100, 0, 100, 0),
        (day(34), 100, 0, 100, 25),
    ]


def test_index_requires_at_least_37_dates_per_market(spark):
    index_df = model.build_sentiment_index(
        proxy_panel(
            create_aligned_df(
                spark,
                {
                    1: generate_market_measures(1, 36),
                    2: generate_market_measures(2, 37),
                },
            )
        )
    )
    assert column(index_df, "market_id") == [2] * 8


def test_market_scores_are_independent_of_other_markets_and_partitioning(spark):
    measures_by_market = {
        market: generate_market_measures(market, 90) for market in range(4)
    }
    aligned_df = align_sources(
        lines_of(spark, **make_backfill_logs(measures_by_market)).repartition(13)
    )
    index_df = model.build_sentiment_index(proxy_panel(aligned_df)).filter(
        "market_id = 2"
    )
    market_features_df = model.add_lags(
        proxy_panel(create_aligned_df(spark, {2: measures_by_market[2]}))
    )
    _, scores = reference_two_stage_fit(
        np.array([row[1:] for row in rows(market_features_df, "obs_date", *FEATURES)])
    )
    _, sentiment, delta = zip(
        *rows(index_df, "obs_date", "sentiment", "sentiment_delta")
    )
    assert sentiment == pytest.approx(scores)
    assert delta[0] is None and delta[1:] == pytest.approx(np.diff(scores))


def test_variance_overflow_yields_nulls_instead_of_infinities(spark):
    measures = generate_market_measures(1, 60)
    measures[40, SOCIAL_SCORE] = -1e300
    features_df = model.build_market_features(
        proxy_panel(create_aligned_df(spark, {1: measures}))
    )
    fitted_df = model.fit(features_df)
    for result_df in (
        model.loadings(fitted_df),
        compute_feature_moments(features_df),
        compute_proxy_lag_profile(model.score(fitted_df)),
    ):
        assert all(
            math.isfinite(value)
            for row in result_df.collect()
            for value in row
            if isinstance(value, float)
        )


def test_explicit_lags_override_stage_one_selection(spark):
    features_df = model.build_market_features(
        proxy_panel(create_aligned_df(spark, {1: generate_market_measures(1, 60)}))
    )
    loadings_df = model.loadings(model.fit(features_df, lagged=["volatility"]))
    assert rows(loadings_df.filter("selected = 'lag'"), "proxy") == [("volatility",)]
    with pytest.raises(ValueError, match="mood"):
        model.fit(features_df, lagged=["mood"])


def test_saved_model_scores_are_unchanged_after_new_maximum(spark):
    measures = generate_market_measures(1, 120)
    measures[110:] *= 50
    train_df, early_df, late_df = (
        backtest.build_unscaled_features(create_aligned_df(spark, {1: measures[:n]}))
        for n in (90, 110, 120)
    )
    models_df = backtest.train_models(train_df, held_out_rows=0)
    published_df = backtest.score_new_days(early_df, models_df)
    assert column(published_df, "obs_date") == [
        day(offset) for offset in range(90, 110)
    ]
    assert_tables_equal(
        backtest.score_new_days(late_df, models_df).filter(f"obs_date < '{day(110)}'"),
        published_df,
    )
