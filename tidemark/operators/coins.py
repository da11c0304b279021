"""Daily coin analytics: top coins by market cap, cap-weighted price indices, and per-coin time series.

A market can list any number of coins, so no operator collects an entire market or market-day.
Groups hold either one coin's dates or a single day already filtered to its top coins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    product,
    stddev_samp,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tidemark.catalog import MARKET_KEYS, RUN_KEYS, LAG_ROWS, TOP_COINS, VOLATILITY_ROWS
from tidemark.functions.columns import record
from tidemark.functions.numbers import (
    finite,
    finite_doubles,
    zero_if_null,
    percent_of_max,
)
from tidemark.functions.series import SeriesWindow
from tidemark.operators.ranking import first_row, last_by, top_n

BY_COIN = ("market_id", "coin_id")
BY_COIN_DAY = ("market_id", "coin_id", "run_date")
COIN_DAYS = SeriesWindow(BY_COIN, ["run_date"])
MARKET_DAYS = SeriesWindow(MARKET_KEYS, ["run_date"])

QUOTE_MEASURES = ("market_cap", "current_price", "total_volume")


def day_quotes(quotes: DataFrame) -> DataFrame:
    """Return the measures of each coin's latest quote per market and day. Nulls in a correction are preserved."""
    return finite_doubles(
        last_by(quotes, BY_COIN_DAY, "quoted_at", ("quoted_at", *QUOTE_MEASURES))
    )


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each coin's latest quote per market and day, with all columns unchanged."""
    return first_row(quotes, BY_COIN_DAY, [desc("quoted_at")])


def _market_cap_order() -> list[Column]:
    return [desc("market_cap"), asc("coin_id")]


def get_largest_coins(
    coins: DataFrame, n: int = TOP_COINS, keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return the top ``n`` coins by market cap per day, with their ``cap_rank``. Null market caps are excluded."""
    return top_n(
        coins.filter("market_cap IS NOT NULL"),
        keys,
        _market_cap_order(),
        n,
        rank="cap_rank",
    )


def aggregate_cap_weighted(
    coins: DataFrame, keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute totals and the cap-weighted price per group. Coins with a null price still count in the denominator."""
    total_cap = F.sum("market_cap")
    weighted_price_sum = zero_if_null(F.sum(col("current_price") * col("market_cap")))
    totals = coins.groupBy(*keys).agg(
        count("*").alias("coin_count"),
        total_cap.alias("total_market_cap"),
        zero_if_null(F.sum("total_volume")).alias("dollar_volume"),
        try_divide(weighted_price_sum, total_cap).alias("price_index"),
    )
    return finite_doubles(totals)


def constituents(quotes: DataFrame, n: int = TOP_COINS) -> DataFrame:
    """Return each market's top ``n`` coins per day with their index weights."""
    latest = finite_doubles(latest_quotes(quotes))
    return (
        get_largest_coins(latest, n)
        .withColumn(
            "kept_cap",
            F.sum("market_cap").over(SeriesWindow(RUN_KEYS, _market_cap_order()).whole),
        )
        .withColumn("cap_weight", finite(try_divide("market_cap", "kept_cap")))
        .select(
            *RUN_KEYS, "cap_rank", "coin_id", "symbol", *QUOTE_MEASURES, "cap_weight"
        )
    )


def cap_weighted_index(quotes: DataFrame, n: int = TOP_COINS) -> DataFrame:
    """Compute each market's daily cap-weighted price, market cap and volume over its top ``n`` coins."""
    return aggregate_cap_weighted(get_largest_coins(day_quotes(quotes), n))


def compute_market_totals(quotes: DataFrame) -> DataFrame:
    """Compute each market's daily totals and market cap concentration over all coins.

    ``concentration`` is the Herfindahl index (sum of squared cap shares): 1 for a single coin, 1/n for n equal coins.
    """
    cap = col("market_cap")
    return (
        day_quotes(quotes)
        .groupBy(*RUN_KEYS)
        .agg(
            count("*").alias("coin_count"),
            count(cap).alias("capped_coins"),
            zero_if_null(F.sum(cap)).alias("total_market_cap"),
            zero_if_null(F.sum("total_volume")).alias("dollar_volume"),
            try_divide(F.sum(cap * cap), F.sum(cap) ** 2).alias("concentration"),
        )
        .transform(finite_doubles)
    )


def compute_price_proxies(
    index: DataFrame, window_rows: int = VOLATILITY_ROWS
) -> DataFrame:
    """Return the :func:`cap_weighted_index` level and its rolling standard deviation, raw and scaled to peak at 100."""

    def scale_to_max(column: str) -> Column:
        return percent_of_max(col(column), F.max(column).over(MARKET_DAYS.whole))

    return (
        index.select(*RUN_KEYS, col("price_index").alias("raw_price"))
        .withColumn("raw_volatility", MARKET_DAYS.rolling_std("raw_price", window_rows))
        .filter("raw_volatility IS NOT NULL")
        .transform(finite_doubles)
        .withColumns(
            {
                "price_index": scale_to_max("raw_price"),
                "volatility": scale_to_max("raw_volatility"),
            }
        )
    )


def global_cap_index(quotes: DataFrame, n: int = TOP_COINS) -> DataFrame:
    """Compute a single daily cap-weighted price across all markets.

    Coins are deduplicated by keeping the quote with the highest volume. Ties go to the lowest market id.
    """
    listings = (
        day_quotes(quotes)
        .filter("market_cap IS NOT NULL")
        .withColumn("quote", struct(*QUOTE_MEASURES))
    )
    volume_order = struct("total_volume", bitwise_not("market_id"))
    coins = last_by(listings, ("coin_id", "run_date"), volume_order, ["quote"])
    # Both branches read ``quote``, so Spark reuses their upstream shuffles.
    coin_counts = coins.groupBy("run_date").agg(count("quote").alias("coins_quoted"))
    top_coins = get_largest_coins(
        coins.select("run_date", "coin_id", "quote.*"), n, ["run_date"]
    )
    index = aggregate_cap_weighted(top_coins, ["run_date"]).join(
        coin_counts, "run_date"
    )
    return index.select("run_date", "coins_quoted", "total_market_cap", "price_index")


def constituent_changes(quotes: DataFrame, n: int = TOP_COINS) -> DataFrame:
    """Return the coins that enter or exit a market's top ``n`` between consecutive quoted days."""

    def diff_constituents(left: str, right: str, movement: str) -> Column:
        ids = array_except(map_keys(left), map_keys(right))
        return transform(
            ids,
            lambda key: record(
                coin_id=key, movement=lit(movement), place=col(left)[key]
            ),
        )

    by_coin = map_from_entries(
        collect_list(struct("coin_id", struct("cap_rank", "market_cap")))
    )
    return (
        get_largest_coins(day_quotes(quotes), n)
        .groupBy(*RUN_KEYS)
        .agg(by_coin.alias("newer"))
        .withColumns(
            {
                "previous_date": MARKET_DAYS.lag("run_date"),
                "older": MARKET_DAYS.lag("newer"),
            }
        )
        .select(
            "*",
            inline(
                concat(
                    diff_constituents("newer", "older", "enter"),
                    diff_constituents("older", "newer", "exit"),
                )
            ),
        )
        .select(*RUN_KEYS, "previous_date", "coin_id", "movement", "place.*")
    )


def chain_linked_index(quotes: DataFrame, n: int = TOP_COINS) -> DataFrame:
    """Compute a base-100 index that compounds the cap-weighted return of the previous day's top coins."""
    link_entry = when(isnotnull("later_date"), struct("later_date", "link"))
    return (
        _compute_top_coin_growth(day_quotes(quotes), n)
        .groupBy(*RUN_KEYS)
        .agg(map_from_entries(collect_list(link_entry)).alias("links"))
        .withColumn("link", try_element_at(MARKET_DAYS.lag("links"), "run_date"))
        .withColumns(
            {
                "linked_coins": zero_if_null("link.coins"),
                "growth": coalesce("link.growth", lit(1.0)),
            }
        )
        .withColumn("index_level", 100 * product("growth").over(MARKET_DAYS.so_far))
        .select(*RUN_KEYS, "linked_coins", "growth", "index_level")
        .transform(finite_doubles)
    )


def _compute_top_coin_growth(days: DataFrame, n: int) -> DataFrame:
    """Compute the growth ``link`` of each day's top ``n`` coins to every candidate next market day (``later_date``).

    The market's next day is no later than a coin's next quote with a market cap. Forward-filling each
    such quote pairs it with the coin's prices up to that date (almost always just one), which avoids a join.
    """
    quote_with_cap = when(
        isnotnull("market_cap"), struct("run_date", "market_cap", "current_price")
    )
    weight = when(
        expr("market_cap > 0 AND current_price > 0 AND later_price > 0"),
        col("market_cap"),
    )
    growth = F.sum(weight * try_divide("later_price", "current_price")) / F.sum(weight)
    return (
        days.withColumns(
            {
                "capped": COIN_DAYS.forward_fill(quote_with_cap),
                "later_date": COIN_DAYS.lead("run_date"),
                "later_price": COIN_DAYS.lead("current_price"),
            }
        )
        .filter("capped IS NOT NULL")
        .select(*BY_COIN, "capped.*", "later_date", "later_price")
        .withColumn(
            "cap_rank",
            dense_rank().over(SeriesWindow(RUN_KEYS, _market_cap_order()).window),
        )
        .filter(col("cap_rank") <= n)
        .groupBy(*RUN_KEYS, "later_date")
        .agg(record(coins=count(weight), growth=growth).alias("link"))
    )


def coin_series(
    quotes: DataFrame, window_rows: int = VOLATILITY_ROWS, lag_rows: int = LAG_ROWS
) -> DataFrame:
    """Return each coin's price with its rolling standard deviation, lag (0 if missing) and first difference."""
    series = day_quotes(quotes).select(
        *BY_COIN_DAY,
        "current_price",
        COIN_DAYS.rolling_std("current_price", window_rows).alias("volatility"),
        zero_if_null(COIN_DAYS.lag("current_price", lag_rows)).alias("price_lag"),
        COIN_DAYS.difference("current_price").alias("price_delta"),
    )
    return finite_doubles(series)


def price_outliers(
    quotes: DataFrame, window_rows: int = VOLATILITY_ROWS, deviations: float = 5.0
) -> DataFrame:
    """Return prices more than ``deviations`` standard deviations from the mean of the coin's preceding prices."""
    price = col("current_price")
    std = col("trailing_std")
    trailing_window = COIN_DAYS.before(window_rows)
    # Averaging identical prices can introduce a rounding error that would flag the next identical price.
    mean = when(std == 0, col("oldest_price")).otherwise(col("average"))
    return (
        day_quotes(quotes)
        .filter(price.isNotNull())
        .withColumns(
            {
                "oldest_price": COIN_DAYS.lag(price, window_rows),
                "average": avg(price).over(trailing_window),
                "trailing_std": stddev_samp(price).over(trailing_window),
            }
        )
        .filter(isnotnull("oldest_price") & (F.abs(price - mean) > deviations * std))
        .select(
            *BY_COIN_DAY,
            price,
            mean.alias("trailing_mean"),
            std,
            try_divide(price - mean, std).alias("z_score"),
        )
        .transform(finite_doubles)
    )
