"""Analyses of the published index: regime episodes, revisions and forward returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    datediff,
    isnotnull,
    map_contains_key,
    map_from_entries,
    regr_slope,
    sqrt,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    try_element_at,
    unix_date,
    var_pop,
    when,
)

from tidemark.catalog import MARKET_KEYS, RUN_KEYS
from tidemark.functions.numbers import finite, finite_doubles, growth_rate, is_finite
from tidemark.functions.series import SeriesWindow
from tidemark.functions.statistics import correlation, has_multiple_values
from tidemark.operators.coins import BY_COIN, COIN_DAYS, day_quotes
from tidemark.operators.panel import MARKET_DATES
from tidemark.operators.ranking import number_large_groups, number_rows, assign_quantile
from tidemark.operators.skew import (
    ROWS_PER_TASK,
    find_hot_markets,
    replicate_per_salt,
    add_salt,
    split_off_hot_markets,
)

# Sentiment has mean 0, and anything this close to 0 is rounding noise.
NEUTRAL_TOLERANCE = 1e-9
QUINTILES = 5

_SALTED_DAYS = SeriesWindow(("market_id", "salt", "coin_id"), ["run_date"])


def _regime() -> Column:
    return (
        when(col("sentiment") > NEUTRAL_TOLERANCE, "high")
        .otherwise("low")
        .alias("regime")
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < NEUTRAL_TOLERANCE, 0.0).otherwise(value)


def with_segment(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Add each row's ``segment_name``, defaulting to 'unknown' if its market has none or is not in ``markets``."""
    segments = markets.select("market_id", "segment_name")
    return df.join(segments, "market_id", "left").fillna(
        "unknown", subset=["segment_name"]
    )


def compute_revisions(editions: DataFrame) -> DataFrame:
    """Pivot the index built from ``align_editions`` into old and new sentiment columns and add their difference."""
    is_old = col("market_id.is_old")
    sentiment = col("sentiment")
    pivoted = editions.groupBy(col("market_id.id").alias("market_id"), "obs_date").agg(
        F.max(when(is_old, sentiment)).alias("old_sentiment"),
        F.max(when(~is_old, sentiment)).alias("new_sentiment"),
    )
    return pivoted.withColumn(
        "revision", _snap_to_zero(col("new_sentiment") - col("old_sentiment"))
    )


def find_regime_episodes(index: DataFrame) -> DataFrame:
    """Group each market's consecutive rows into episodes of high or low sentiment."""
    regime = col("regime")
    return (
        index.select("market_id", "obs_date", "sentiment", _regime())
        .withColumn("is_turn", ~regime.eqNullSafe(MARKET_DATES.lag(regime)))
        .withColumn(
            "episode_no", count_if("is_turn").over(MARKET_DATES.so_far).cast("int")
        )
        .groupBy("market_id", "episode_no", "regime")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("row_count"),
            when(regime == "high", F.max("sentiment"))
            .otherwise(F.min("sentiment"))
            .alias("extreme_sentiment"),
            avg("sentiment").alias("mean_sentiment"),
        )
    )


def compute_monthly_segment_sentiment(
    index: DataFrame, markets: DataFrame
) -> DataFrame:
    """Aggregate sentiment per segment and month, using each market's monthly mean to weight markets equally."""
    monthly_means = index.groupBy(
        "market_id", trunc("obs_date", "month").alias("month_start")
    ).agg(_snap_to_zero(avg("sentiment")).alias("sentiment"), count("*").alias("days"))
    return (
        with_segment(monthly_means, markets)
        .groupBy("segment_name", "month_start")
        .agg(
            count("*").alias("market_count"),
            F.sum("days").alias("index_rows"),
            avg("sentiment").alias("mean_sentiment"),
            F.min("sentiment").alias("min_sentiment"),
            F.max("sentiment").alias("max_sentiment"),
        )
    )


def compute_forward_returns(index: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Summarize price returns over the next ``horizon_days`` calendar days per market and sentiment quintile."""
    horizon_window = SeriesWindow(
        MARKET_KEYS, [unix_date("obs_date")]
    ).window.rangeBetween(horizon_days, horizon_days)
    returns = (
        index.withColumn("later_price", F.max("price_index").over(horizon_window))
        .withColumn("forward_return", growth_rate("price_index", "later_price"))
        .filter("forward_return IS NOT NULL")
    )
    # Round so that floating-point noise cannot reorder equal sentiment values.
    sort_keys = [F.round("sentiment", 6), "obs_date"]
    return (
        number_rows(returns, MARKET_KEYS, sort_keys)
        .groupBy("market_id", assign_quantile(QUINTILES).alias("quintile"))
        .agg(
            count("*").alias("row_count"),
            avg("sentiment").alias("mean_sentiment"),
            avg("forward_return").alias("mean_return"),
            (count_if(col("forward_return") > 0) / count("*")).alias("gain_share"),
        )
    )


def compute_size_quintile_returns(
    quotes: DataFrame, index: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Summarize next-day coin returns by sentiment regime and within-market size quintile.

    Coins are pre-aggregated per market, day and quintile, so the join with the index has no hot key.
    """
    quintile_totals = (
        _rank_returns_by_size(quotes, rows_per_task)
        .filter((col("group_size") >= QUINTILES) & isnotnull("next_return"))
        .groupBy(*RUN_KEYS, assign_quantile(QUINTILES).alias("size_quintile"))
        .agg(
            count("*").alias("coins"),
            F.sum("next_return").alias("returns"),
            F.sum("market_cap").alias("cap"),
            F.sum(col("next_return") * col("market_cap")).alias("gain"),
        )
    )
    regimes = index.select("market_id", col("obs_date").alias("run_date"), _regime())
    return (
        quintile_totals.join(regimes, list(RUN_KEYS))
        .groupBy("regime", "size_quintile")
        .agg(
            F.sum("coins").alias("return_count"),
            (F.sum("returns") / F.sum("coins")).alias("mean_return"),
            (F.sum("gain") / F.sum("cap")).alias("weighted_return"),
        )
        .transform(finite_doubles)
    )


def _rank_returns_by_size(quotes: DataFrame, rows_per_task: int) -> DataFrame:
    """Rank coins with a positive market cap by size per market and day, and add their next-day return.

    A regular market's returns and ranks are computed in one task. A hot market is ranked across many tasks.
    """
    has_next_day = datediff(COIN_DAYS.lead("run_date"), "run_date") == 1

    def with_returns(daily_quotes: DataFrame) -> DataFrame:
        return (
            daily_quotes.withColumn(
                "next_price", when(has_next_day, COIN_DAYS.lead("current_price"))
            )
            .filter("market_cap > 0")
            .select(
                *RUN_KEYS,
                "market_cap",
                "coin_id",
                growth_rate("current_price", "next_price").alias("next_return"),
            )
        )

    sort_keys = ("market_cap", "coin_id")
    regular_quotes, hot_quotes = split_off_hot_markets(quotes, rows_per_task)
    ranked = number_rows(
        with_returns(day_quotes(regular_quotes).repartition("market_id")),
        RUN_KEYS,
        sort_keys,
    )
    if hot_quotes is None:
        return ranked
    return ranked.unionByName(
        number_large_groups(with_returns(day_quotes(hot_quotes)), RUN_KEYS, sort_keys)
    )


def _join_returns_to_sentiment_changes(
    quotes: DataFrame, index: DataFrame, rows_per_task: int
) -> DataFrame:
    """Pair each daily quote's return ``y`` with its market's sentiment change ``x`` (null unless ``is_indexed``).

    Hot markets are salted by coin. Each salt bucket is joined to a single date-keyed map of the market's changes,
    so the returns, the join and any downstream per-coin operations share one shuffle of the daily quotes.
    """
    hot_markets = find_hot_markets(quotes, rows_per_task)
    changes_by_date = map_from_entries(
        collect_list(struct("obs_date", "sentiment_delta"))
    )
    sentiment_changes = index.groupBy("market_id").agg(changes_by_date.alias("changes"))
    has_previous_day = datediff("run_date", _SALTED_DAYS.lag("run_date")) == 1
    return (
        add_salt(day_quotes(quotes), hot_markets, spread_by="coin_id")
        .repartition("market_id", "salt")
        .withColumn(
            "previous", when(has_previous_day, _SALTED_DAYS.lag("current_price"))
        )
        .join(replicate_per_salt(sentiment_changes, hot_markets), ["market_id", "salt"])
        .select(
            *_SALTED_DAYS.keys,
            "run_date",
            map_contains_key("changes", col("run_date")).alias("is_indexed"),
            try_element_at("changes", "run_date").alias("x"),
            growth_rate("previous", "current_price").alias("y"),
        )
    )


def _slope(x: str, y: str) -> Column:
    """Return the least-squares slope, or exactly 0 if ``y`` is constant."""
    return when(
        has_multiple_values(y), try_divide(covar_pop(x, y), var_pop(x))
    ).otherwise(0.0)


def estimate_coin_betas(
    quotes: DataFrame,
    index: DataFrame,
    min_pairs: int = 20,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit a least-squares regression of each coin's daily return on the change in its market's sentiment."""
    beta = _slope("x", "y")
    return (
        _join_returns_to_sentiment_changes(quotes, index, rows_per_task)
        .filter("y IS NOT NULL AND x IS NOT NULL")
        .groupBy(*_SALTED_DAYS.keys)
        .agg(
            count("*").alias("pair_count"),
            has_multiple_values("x").alias("has_line"),
            (avg("y") - beta * avg("x")).alias("alpha"),
            beta.alias("beta"),
            (correlation("x", "y") ** 2).alias("r_squared"),
        )
        .filter((col("pair_count") >= min_pairs) & col("has_line"))
        .select(*BY_COIN, "pair_count", "alpha", "beta", "r_squared")
        .transform(finite_doubles)
    )


def estimate_risk_premium(
    quotes: DataFrame,
    index: DataFrame,
    window_days: int = 30,
    min_pairs: int = 20,
    min_coins: int = 5,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Estimate the next-day coin return per unit of sentiment exposure for each market and day (Fama-MacBeth).

    A coin's exposure is its rolling beta over the last ``window_days``. Every row also includes its market's mean
    premium and that mean's t-statistic.
    """
    rolling_window = (
        Window.partitionBy(*_SALTED_DAYS.keys)
        .orderBy(unix_date("run_date"))
        .rangeBetween(1 - window_days, 0)
    )
    x = when(isnotnull("y"), col("x"))
    y = when(isnotnull("x"), col("y"))

    def varies_over(value: Column, window: WindowSpec) -> Column:
        return F.min(value).over(window) < F.max(value).over(window)

    beta = when(
        varies_over(y, rolling_window), regr_slope("y", "x").over(rolling_window)
    ).otherwise(0.0)
    exposure = when(
        (count(x).over(rolling_window) >= min_pairs) & varies_over(x, rolling_window),
        beta,
    )
    next_return = when(
        datediff(_SALTED_DAYS.lead("run_date"), "run_date") == 1, _SALTED_DAYS.lead("y")
    )

    premium = col("premium")
    market_window = MARKET_DATES.whole
    std_error = stddev_samp(premium).over(market_window) / sqrt(
        count(premium).over(market_window)
    )
    return (
        _join_returns_to_sentiment_changes(quotes, index, rows_per_task)
        .withColumns({"exposure": exposure, "next_return": next_return})
        .filter(col("is_indexed") & is_finite("exposure") & isnotnull("next_return"))
        .groupBy("market_id", col("run_date").alias("obs_date"))
        .agg(
            count("*").alias("coin_count"),
            (F.max("exposure") - F.min("exposure")).alias("span"),
            finite(_slope("exposure", "next_return")).alias("premium"),
        )
        .filter((col("coin_count") >= min_coins) & (col("span") > NEUTRAL_TOLERANCE))
        .drop("span")
        .withColumn("mean_premium", avg(premium).over(market_window))
        .withColumn(
            "t_statistic",
            when(
                varies_over(premium, market_window),
                try_divide("mean_premium", std_error),
            ),
        )
        .transform(finite_doubles)
    )
