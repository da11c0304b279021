"""Tests comparing panel and index queries with pandas reference implementations.

The synthetic markets cover missing days, null values, weekly search data, a constant proxy and a late rerun.
"""

from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    day,
    write_landing_tables,
    make_backfill_logs,
    generate_market_measures,
    make_quote_row,
)
from tidemark.catalog import FEATURES, MEASURES, PROXIES, STORED_PROXIES
from tidemark.plans import all_queries

DAYS = 125
SKIPPED = [40, 41, 99]
QUOTED = range(70, 125)
SEGMENTS = {1: "defi", 2: "defi", 3: "unknown"}


def make_stored_values(market: int) -> pd.DataFrame:
    values = pd.DataFrame(
        generate_market_measures(market, DAYS),
        pd.Index(map(day, range(DAYS)), name="obs_date"),
        MEASURES,
    )
    values.loc[np.arange(DAYS) % 7 != 5, "search_interest"] = np.nan
    values.iloc[50 : 50 + 3 * market, MEASURES.index("onchain_usd")] = np.nan
    values.iloc[4 * market, MEASURES.index("price_index")] = np.nan
    return values.assign(social_score=7.0) if market == 2 else values


def make_daily_quotes(market: int) -> pd.DataFrame:
    """Generate quotes for seven coins, two tied on market cap, with missing days, null prices and zero caps."""
    rng = np.random.default_rng(market)
    quotes = pd.DataFrame(
        product("abcdefg", map(day, QUOTED)), columns=["coin_id", "obs_date"]
    )
    quotes["cap"] = np.where(
        quotes.coin_id < "c", 5.0, rng.integers(0, 20, len(quotes))
    )
    quotes["price"] = np.where(
        rng.random(len(quotes)) < 0.02, np.nan, rng.uniform(9, 11, len(quotes))
    )
    return quotes[rng.random(len(quotes)) > 0.04]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    logs = make_backfill_logs(
        {market: make_stored_values(market).to_numpy() for market in SEGMENTS}
    )
    skipped_dates = {*map(day, SKIPPED)}
    logs["market_log"] = [
        (
            (line[0], False, day(DAYS), *line[3:])
            if line[4] == day(DAYS - 1) and line[0] != 3
            else line
        )
        for line in logs["market_log"] * 2
        if line[4] not in skipped_dates
    ]
    quotes = [
        make_quote_row(coin, cap * factor, price, (date - day(0)).days, hour, market)
        for market in SEGMENTS
        for coin, date, cap, price in make_daily_quotes(market).itertuples(index=False)
        for hour, factor in ((1, 3), (2, 1))
    ]
    markets = [(1, "One", "defi", None), (2, "Two", "defi", None)]
    return write_landing_tables(
        tmp_path_factory.mktemp("definitions"),
        **logs,
        coin_quotes=quotes,
        markets=markets,
    )


def reference_raw_panel(
    market: int, window: int = 30, days: int = DAYS
) -> pd.DataFrame:
    measures = make_stored_values(market)[:days].drop(list(map(day, SKIPPED)))
    return measures.assign(
        volatility=measures.price_index.rolling(window).std()
    ).dropna(subset="volatility")[list(PROXIES)]


def reference_features(market: int, lag: int = 7, **panel_options) -> pd.DataFrame:
    raw_panel = reference_raw_panel(market, **panel_options)
    panel = (
        100
        * raw_panel.assign(search_interest=raw_panel.search_interest.ffill())
        / raw_panel.max()
    ).fillna(0)
    return panel.join(panel.shift(lag, fill_value=0).add_suffix("_lag"))


def standardize(features: pd.DataFrame, train_features: pd.DataFrame) -> pd.DataFrame:
    return (
        (features - train_features.mean())
        / train_features.std(ddof=0).where(train_features.nunique() > 1)
    ).fillna(0)


def first_principal_component(scores: pd.DataFrame) -> pd.Series:
    loadings = np.linalg.svd(scores, full_matrices=False)[2][0]
    return pd.Series(loadings * np.sign(max(loadings, key=abs)), scores.columns)


def pearson(x: pd.Series, y: pd.Series) -> float:
    return x.corr(y) if min(x.nunique(), y.nunique()) > 1 else np.nan


class ReferenceFit:
    def __init__(self, features: pd.DataFrame):
        self.scores = standardize(features, features)
        self.first = self.scores @ first_principal_component(self.scores)
        abs_corr = features.apply(pearson, y=self.first).abs()
        self.chosen = [
            proxy if abs_corr[proxy] >= abs_corr[f"{proxy}_lag"] else f"{proxy}_lag"
            for proxy in PROXIES
        ]
        self.loading = first_principal_component(self.scores[self.chosen])
        self.sentiment = (self.scores[self.chosen] @ self.loading).rename("sentiment")
        self.ratio = (
            self.sentiment.var(ddof=0) / (features[self.chosen].nunique() > 1).sum()
        )


def lead_by_days(values: pd.Series, days: int) -> pd.Series:
    """Return the value ``days`` calendar days after each date."""
    return pd.Series(
        values.reindex(values.index + pd.Timedelta(days=days)).to_numpy(), values.index
    )


def reference_coin_returns(market: int) -> pd.DataFrame:
    prices = make_daily_quotes(market).pivot(
        index="obs_date", columns="coin_id", values="price"
    )
    return prices / prices.shift() - 1


def column_max(market):
    raw_panel = reference_raw_panel(market)
    return pd.DataFrame(
        {
            "proxy": PROXIES,
            "peak_value": raw_panel.max(),
            "peak_date": raw_panel.idxmax(),
        }
    )


def column_moments(market):
    features = reference_features(market)
    moments = {"feature_mean": features.mean(), "feature_std": features.std(ddof=0)}
    return pd.DataFrame({"feature": FEATURES, "panel_rows": len(features), **moments})


def standardized_features(market):
    return (
        ReferenceFit(reference_features(market)).scores.add_suffix("_z").reset_index()
    )


def feature_correlations(market):
    features = reference_features(market)
    correlations = [
        (a, b, pearson(features[a], features[b])) for a, b in combinations(FEATURES, 2)
    ]
    return pd.DataFrame(correlations, columns=["feature_a", "feature_b", "correlation"])


def stage_one_scores(market):
    fit = ReferenceFit(reference_features(market))
    scores = {
        "stage_one_score": fit.first,
        "stage_correlation": abs(fit.first.corr(fit.sentiment)),
    }
    return fit.sentiment.to_frame().assign(**scores).reset_index()


def sentiment_contributions(market):
    fit = ReferenceFit(reference_features(market))
    contributions = (fit.scores[fit.chosen] * fit.loading).set_axis(PROXIES, axis=1)
    return contributions.add_suffix("_part").join(fit.sentiment).reset_index()


def proxy_lag_profile(market):
    features = reference_features(market)
    sentiment = ReferenceFit(features).sentiment
    records = [
        (
            proxy,
            lag,
            len(features) - lag,
            pearson(features[proxy].shift(lag), sentiment),
        )
        for proxy, lag in product(PROXIES, range(15))
    ]
    return pd.DataFrame(
        records, columns=["proxy", "lag_rows", "pair_count", "correlation"]
    )


def index_parameter_sweep(market):
    fits = {
        (window, lag): ReferenceFit(reference_features(market, lag, window=window))
        for window, lag in product((14, 30, 60), (1, 7, 14))
    }
    records = [
        (*params, len(fit.first), len({*fit.chosen} - {*PROXIES}), fit.ratio)
        for params, fit in fits.items()
    ]
    columns = [
        "window_rows",
        "lag_rows",
        "panel_rows",
        "lagged_proxies",
        "explained_variance_ratio",
    ]
    return pd.DataFrame(records, columns=columns)


def quarterly_loadings(market):
    quarters = reference_features(market).groupby(
        lambda date: date.replace(month=(date.month - 1) // 3 * 3 + 1, day=1)
    )
    records = [
        (
            quarter_start,
            proxy,
            len(fit.first),
            "current" if feature == proxy else "lag",
            fit.loading[feature],
            fit.ratio,
        )
        for quarter_start, fit in (
            (quarter_start, ReferenceFit(features))
            for quarter_start, features in quarters
            if len(features) >= 30
        )
        for proxy, feature in zip(PROXIES, fit.chosen)
    ]
    columns = [
        "quarter_start",
        "proxy",
        "quarter_rows",
        "selected",
        "loading",
        "explained_variance_ratio",
    ]
    return pd.DataFrame(records, columns=columns)


def forecast_next_return(market):
    features = reference_features(market)
    fit = ReferenceFit(features[:-30])
    sentiment = standardize(features, features[:-30])[fit.chosen] @ fit.loading
    target = features.price_index.shift(-1) / features.price_index - 1
    predicted = np.polyval(np.polyfit(sentiment[:-31], target[:-31], 1), sentiment)
    returns = {
        "predicted_return": predicted,
        "baseline_return": target[:-31].mean(),
        "actual_return": target,
    }
    return pd.DataFrame({"sentiment": sentiment, **returns})[-30:].reset_index()


def sentiment_revisions(market):
    old, new = (
        ReferenceFit(reference_features(market, days=days)).sentiment
        for days in (DAYS - (market != 3), DAYS)
    )
    return pd.DataFrame(
        {"old_sentiment": old, "new_sentiment": new, "revision": new - old}
    ).reset_index()


def sentiment_episodes(market):
    sentiment = ReferenceFit(reference_features(market)).sentiment
    regime = (sentiment > 1e-9).map({True: "high", False: "low"})
    records = [
        (
            episode_no,
            regime[episode.index[0]],
            episode.index[0],
            episode.index[-1],
            len(episode),
            max(episode, key=abs),
            episode.mean(),
        )
        for episode_no, episode in sentiment.groupby(
            (regime != regime.shift()).cumsum()
        )
    ]
    columns = [
        "episode_no",
        "regime",
        "start_date",
        "end_date",
        "row_count",
        "extreme_sentiment",
        "mean_sentiment",
    ]
    return pd.DataFrame(records, columns=columns)


def sentiment_forward_returns(market):
    features = reference_features(market)
    forward_return = lead_by_days(features.price_index, 7) / features.price_index - 1
    observations = (
        ReferenceFit(features)
        .sentiment.to_frame()
        .assign(gain=forward_return, rose=forward_return > 0)
        .dropna()
        .sort_values("sentiment")
    )
    aggregations = {
        "mean_sentiment": ("sentiment", "mean"),
        "mean_return": ("gain", "mean"),
        "gain_share": ("rose", "mean"),
    }
    quintiles = observations.assign(
        quintile=5 * np.arange(len(observations)) // len(observations) + 1
    ).groupby("quintile", as_index=False)
    return quintiles.agg(row_count=("gain", "size"), **aggregations)


def panel_fill_audit(market):
    records = []
    for proxy, is_observed in (
        reference_raw_panel(market)[list(STORED_PROXIES)].notna().items()
    ):
        ffill_count = (~is_observed & is_observed.cummax()).sum() * (
            proxy == "search_interest"
        )
        longest_gap = (~is_observed).groupby(is_observed.cumsum()).sum().max()
        records.append(
            (
                proxy,
                is_observed.sum(),
                ffill_count,
                (~is_observed).sum() - ffill_count,
                longest_gap,
                is_observed[is_observed].index[-1],
            )
        )
    columns = [
        "proxy",
        "observed_rows",
        "carried_rows",
        "zeroed_rows",
        "longest_filled_run",
        "last_observed",
    ]
    return pd.DataFrame(records, columns=columns)


def calendar_asof_panel(market):
    values = make_stored_values(market)
    day_offsets = np.arange(DAYS)
    values.loc[list(map(day, SKIPPED)), ["price_index", "dollar_volume"]] = np.nan
    search_age_days = day_offsets - (values.search_interest * 0 + day_offsets).ffill()
    return (
        values.ffill()
        .assign(
            is_market_date=~np.isin(day_offsets, SKIPPED),
            search_age_days=search_age_days,
        )
        .reset_index()
    )


def market_totals(market):
    caps = make_daily_quotes(market).groupby("obs_date").cap
    totals = {
        "coin_count": caps.size(),
        "capped_coins": caps.count(),
        "dollar_volume": caps.size() * 1.0,
    }
    totals["concentration"] = caps.agg(lambda cap: ((cap / cap.sum()) ** 2).sum())
    return pd.DataFrame({**totals, "total_market_cap": caps.sum()}).reset_index(
        names="run_date"
    )


def cap_index_volatility(market):
    daily_sums = (
        make_daily_quotes(market)
        .eval("weighted = cap * price")
        .groupby("obs_date")[["weighted", "cap"]]
        .sum()
    )
    price = daily_sums.weighted / daily_sums.cap
    raw_panel = pd.DataFrame(
        {"raw_price": price, "raw_volatility": price.rolling(30).std()}
    ).dropna()
    return raw_panel.join(
        (100 * raw_panel / raw_panel.max()).set_axis(PROXIES[:2], axis=1)
    ).reset_index(names="run_date")


def coin_sentiment_betas(market):
    sentiment_change = ReferenceFit(reference_features(market)).sentiment.diff()
    records = []
    for coin, returns in reference_coin_returns(market).items():
        x, y = pd.concat([sentiment_change, returns], axis=1).dropna().to_numpy().T
        records.append(
            (coin, len(x), *np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1] ** 2)
        )
    return pd.DataFrame(
        records, columns=["coin_id", "pair_count", "beta", "alpha", "r_squared"]
    )


def sentiment_risk_premium(market):
    sentiment_change = ReferenceFit(reference_features(market)).sentiment.diff()
    returns = reference_coin_returns(market)
    records = []
    x = (returns * 0).add(sentiment_change.reindex(returns.index), axis=0)
    exposures = (
        x.rolling(30, min_periods=20).cov(returns) / x.rolling(30, min_periods=20).var()
    )
    for date in returns.index.intersection(sentiment_change.index):
        pairs = (
            pd.concat([exposures.loc[date], returns.shift(-1).loc[date]], axis=1)
            .dropna()
            .to_numpy()
        )
        records += (
            [(date, len(pairs), np.polyfit(*pairs.T, 1)[0])] if len(pairs) >= 5 else []
        )
    daily_premiums = pd.DataFrame(
        records, columns=["obs_date", "coin_count", "premium"]
    )
    return daily_premiums.assign(
        mean_premium=daily_premiums.premium.mean(),
        t_statistic=daily_premiums.premium.mean() / daily_premiums.premium.sem(),
    )


def concat_all_markets(reference_fn) -> pd.DataFrame:
    return pd.concat(
        reference_fn(market).assign(market_id=market) for market in SEGMENTS
    )


def assert_query_matches(
    spark, input_dir: str, query_name: str, expected: pd.DataFrame
) -> None:
    actual = all_queries()[query_name](spark, input_dir).toArrow().to_pandas()
    sort_keys = [column for column in actual if actual[column].dtype != float]
    actual, expected = (
        df[actual.columns].sort_values(sort_keys, ignore_index=True)
        for df in (actual, expected)
    )
    assert len(actual)
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, check_names=False, rtol=1e-7, atol=1e-9
    )


@pytest.mark.parametrize(
    "definition",
    [
        *(
            column_max,
            column_moments,
            standardized_features,
            feature_correlations,
            stage_one_scores,
        ),
        *(
            sentiment_contributions,
            proxy_lag_profile,
            index_parameter_sweep,
            quarterly_loadings,
            forecast_next_return,
        ),
        *(
            sentiment_revisions,
            sentiment_episodes,
            sentiment_forward_returns,
            panel_fill_audit,
            calendar_asof_panel,
        ),
        *(
            market_totals,
            cap_index_volatility,
            coin_sentiment_betas,
            sentiment_risk_premium,
        ),
    ],
)
def test_query_matches_pandas_reference(spark, folder, definition):
    assert_query_matches(
        spark, folder, definition.__name__, concat_all_markets(definition)
    )


def test_segment_sentiment_weights_markets_equally(spark, folder):
    def compute_monthly_sentiment(market):
        by_month = ReferenceFit(reference_features(market)).sentiment.groupby(
            lambda date: date.replace(day=1)
        )
        return (
            by_month.agg(["mean", "size"])
            .reset_index(names="month_start")
            .assign(segment_name=SEGMENTS[market])
        )

    segments = concat_all_markets(compute_monthly_sentiment).groupby(
        ["segment_name", "month_start"], as_index=False
    )
    aggregations = {
        f"{stat}_sentiment": ("mean", stat) for stat in ("mean", "min", "max")
    }
    expected = segments.agg(
        market_count=("size", "size"), index_rows=("size", "sum"), **aggregations
    )
    assert_query_matches(spark, folder, "segment_monthly_sentiment", expected)


def test_size_quintiles_break_ties_by_coin_id_and_rank_coins_without_returns(
    spark, folder
):
    def compute_quintile_returns(market):
        ranked = (
            make_daily_quotes(market).query("cap > 0").sort_values(["cap", "coin_id"])
        )
        coin_count = ranked.groupby("obs_date").cap.transform("size")
        ranked = ranked.assign(
            size_quintile=5 * ranked.groupby("obs_date").cumcount() // coin_count + 1
        )[coin_count >= 5]
        forward_returns = (
            reference_coin_returns(market).shift(-1).stack().rename("gain")
        )
        regime = (
            (ReferenceFit(reference_features(market)).sentiment > 1e-9)
            .map({True: "high", False: "low"})
            .rename("regime")
        )
        return (
            ranked.join(forward_returns, on=["obs_date", "coin_id"])
            .join(regime, on="obs_date")
            .dropna()
        )

    groups = (
        concat_all_markets(compute_quintile_returns)
        .eval("weighted = gain * cap")
        .groupby(["regime", "size_quintile"])
    )
    returns = groups.gain.agg(return_count="size", mean_return="mean")
    expected = returns.assign(
        weighted_return=groups.weighted.sum() / groups.cap.sum()
    ).reset_index()
    assert_query_matches(spark, folder, "size_returns_by_sentiment", expected)
