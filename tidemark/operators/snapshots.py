"""Build daily snapshot files from validated responses, chart pages and search exports.

Every ``*_files`` function returns ``market_id, run_date, fetched_at, line_no, obs_date`` and its source's measures.
Each file comes entirely from the day's latest valid attempt: attempts are never merged, and later failures are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from tidemark.catalog import ATTEMPT_KEYS, RUN_KEYS, DEFAULT_SETTINGS
from tidemark.functions.columns import quote_identifier, record
from tidemark.functions.dates import epoch_to_date, within_lookback
from tidemark.functions.series import SeriesWindow
from tidemark.operators.coins import aggregate_cap_weighted
from tidemark.operators.decode import explode_entries
from tidemark.operators.feeds import (
    ADDRESSES,
    CHAIN_STATS,
    FEAR_GREED,
    GLOBAL,
    MARKETS,
    is_from,
    filter_valid_responses,
)
from tidemark.operators.ranking import first_row, last_by, top_n


def market_files(
    responses: DataFrame, top_coins: int = DEFAULT_SETTINGS.top_coins
) -> DataFrame:
    """Return the cap-weighted price and total cap of the first ``top_coins`` coins listed, plus the global volume."""
    latest_attempts = get_complete_market_attempts(responses).withColumnRenamed(
        "dollar_volume", "global_volume"
    )
    return _to_single_line_snapshot(
        aggregate_cap_weighted(
            _take_first_coins(responses, latest_attempts, top_coins),
            latest_attempts.columns,
        ).select(
            *ATTEMPT_KEYS,
            "price_index",
            col("global_volume").alias("dollar_volume"),
            "total_market_cap",
        )
    )


def get_complete_market_attempts(responses: DataFrame) -> DataFrame:
    """Return each day's latest attempt that has a global volume, at least one coin and no missing or invalid pages."""
    is_coin_page = is_from(MARKETS)
    page_no = when(is_coin_page, col("page_no"))
    attempts = (
        responses.filter(is_from(MARKETS, GLOBAL))
        .groupBy(*ATTEMPT_KEYS)
        .agg(
            bool_or(isnotnull("totals")).alias("has_totals"),
            F.max("totals.dollar_volume").alias("dollar_volume"),
            bool_or(size("coins") > 0).alias("has_coins"),
            bool_or(is_coin_page & isnull("coins")).alias("has_bad_page"),
            F.min(page_no).alias("first_page"),
            F.max(page_no).alias("last_page"),
            count_distinct(page_no).alias("pages"),
        )
        .filter(
            "has_totals AND has_coins AND NOT has_bad_page AND first_page = 1 AND last_page = pages"
        )
    )
    return last_by(attempts, RUN_KEYS, "fetched_at", ["fetched_at", "dollar_volume"])


def _take_first_coins(responses: DataFrame, attempts: DataFrame, n: int) -> DataFrame:
    """Return each attempt's first ``n`` coins with a non-null market cap, or a zero-cap placeholder if it has none.

    No page can contribute more than ``n``, so each is truncated before the shuffle. Only ``attempts`` are exploded.
    """
    coins_with_cap = F.slice(
        F.filter("coins", lambda coin: coin.market_cap.isNotNull()), 1, n
    )
    page_keys = [*ATTEMPT_KEYS, "page_no"]
    pages = (
        filter_valid_responses(responses, MARKETS)
        .select(*page_keys, coins_with_cap.alias("coins"))
        .join(attempts, list(ATTEMPT_KEYS))
    )
    coins = pages.dropDuplicates(page_keys).select(
        "*", posexplode_outer("coins").alias("entry_no", "coin")
    )
    first_coins = top_n(
        coins.drop("coins"),
        ATTEMPT_KEYS,
        [isnull("entry_no"), "page_no", "entry_no"],
        n,
    )
    return first_coins.select(*attempts.columns, "coin.*").fillna(
        0.0, subset=["market_cap"]
    )


def onchain_files(responses: DataFrame) -> DataFrame:
    """Return the newest address count and the transaction value from each day's latest attempt that has both."""
    measures = [ADDRESSES.column, CHAIN_STATS.column]
    attempts = (
        responses.filter(is_from(ADDRESSES, CHAIN_STATS))
        .groupBy(*ATTEMPT_KEYS)
        .agg(*(F.max(name).alias(name) for name in measures))
        .dropna(subset=measures)
    )
    return _to_single_line_snapshot(
        last_by(attempts, RUN_KEYS, "fetched_at", ["fetched_at", *measures])
    )


def _to_single_line_snapshot(runs: DataFrame) -> DataFrame:
    """Set ``line_no`` to 1 and ``obs_date`` to the run date, regardless of the feed's measurement date."""
    return runs.withColumns({"line_no": lit(1), "obs_date": col("run_date")})


def social_files(
    responses: DataFrame, scores: int = DEFAULT_SETTINGS.daily_scores
) -> DataFrame:
    """Return up to ``scores`` of the newest fear-and-greed scores per run, numbered in response order."""
    line_no = SeriesWindow(RUN_KEYS, ["entry_no"]).row_number()
    return (
        get_latest_scores(responses, RUN_KEYS, scores)
        .withColumn("line_no", line_no)
        .drop("entry_no")
    )


def get_latest_scores(responses: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` newest scores and their ``entry_no`` from the latest non-empty response per ``keys``."""
    latest = get_latest_response(
        filter_valid_responses(responses, FEAR_GREED).filter(size("scores") > 0),
        keys,
        ["scores"],
    )
    return top_n(
        explode_entries(latest, "scores"), keys, [desc("epoch"), "entry_no"], n
    ).select(
        *ATTEMPT_KEYS,
        "entry_no",
        epoch_to_date("epoch").alias("obs_date"),
        col("value").alias("social_score"),
    )


def post_count_files(
    pages: DataFrame, counts: int = DEFAULT_SETTINGS.daily_post_counts
) -> DataFrame:
    """Return the last ``counts`` post counts from each day's latest parseable chart page."""
    slice_start = greatest(size("counts") - counts, lit(0)) + 1
    trimmed_pages = pages.filter("counts IS NOT NULL").withColumn(
        "counts", F.slice("counts", slice_start, counts)
    )
    return explode_entries(
        get_latest_response(trimmed_pages, RUN_KEYS, ["counts"]),
        "counts",
        number="line_no",
    )


def get_latest_response(
    responses: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest attempt per ``keys`` with its ``columns``. The input must have one row per attempt."""
    attempt_order = struct("run_date", "fetched_at")
    return last_by(
        responses,
        keys,
        attempt_order,
        [name for name in (*ATTEMPT_KEYS, *columns) if name not in keys],
    )


def search_files(
    exports: DataFrame,
    keyword: str = DEFAULT_SETTINGS.keyword,
    days: int = DEFAULT_SETTINGS.search_days,
) -> DataFrame:
    """Return the unscaled search interest in ``keyword`` over the trailing ``days``."""
    return get_latest_export(
        search_interest(exports.filter("NOT is_backfill"), keyword, days), RUN_KEYS
    )


def search_interest(exports: DataFrame, keyword: str, days: int) -> DataFrame:
    """Select the exported search interest in ``keyword`` within a lookback of ``days`` from each run date."""
    interest = col(quote_identifier(keyword)).cast("double").alias("search_interest")
    return exports.filter(within_lookback("obs_date", days)).select(
        *ATTEMPT_KEYS, "chunk_no", "obs_date", interest
    )


def get_latest_export(interest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest attempt of :func:`search_interest` per ``keys``, keeping the lowest chunk for each date.

    Dates are deduplicated first, so the window that drops older attempts processes one row per date
    regardless of the number of attempts.
    """
    date_window = SeriesWindow(keys)
    return (
        first_row(
            interest,
            (*keys, "obs_date"),
            [desc("run_date"), desc("fetched_at"), "chunk_no"],
        )
        .withColumn("attempt", record(day="run_date", time="fetched_at"))
        .withColumn("latest_attempt", F.max("attempt").over(date_window.whole))
        .filter("attempt = latest_attempt")
        .select(
            *ATTEMPT_KEYS,
            date_window.row_number().alias("line_no"),
            "obs_date",
            "chunk_no",
            "search_interest",
        )
    )
