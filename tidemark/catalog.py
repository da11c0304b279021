"""Definitions shared by all jobs: sources, their measures, the proxies and the default settings."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date


@dataclass(frozen=True)
class Source:
    """One of the four data sources of the index.

    ``bit`` is the source's flag in a bitmask of sources. ``headers`` are the column names of its
    ``measures`` in CSV snapshot files.
    """

    name: str
    bit: int
    measures: tuple[str, ...]
    headers: tuple[str, ...]

    @property
    def log(self) -> str:
        """The name of the table that stores the source's snapshots."""
        return f"{self.name}_log"


MARKET = Source(
    "market",
    bit=1,
    measures=("price_index", "dollar_volume", "total_market_cap"),
    headers=("crypto_index", "dollarVolume", "total_market_cap"),
)
ONCHAIN = Source(
    "onchain",
    bit=2,
    measures=("active_addresses", "onchain_usd"),
    headers=("address #", "blockUsd"),
)
SEARCH = Source(
    "search", bit=4, measures=("search_interest",), headers=("google trends",)
)
SOCIAL = Source("social", bit=8, measures=("social_score",), headers=("total count",))

SOURCES = (MARKET, ONCHAIN, SEARCH, SOCIAL)
ALL_SOURCES = sum(source.bit for source in SOURCES)

SOURCE_BY_MEASURE = {
    measure: source for source in SOURCES for measure in source.measures
}
MEASURES = tuple(SOURCE_BY_MEASURE)

# The order matters: it breaks ties when normalizing a principal component's sign.
PROXIES = (
    "price_index",
    "volatility",
    "search_interest",
    "social_score",
    "dollar_volume",
    "active_addresses",
    "onchain_usd",
)
STORED_PROXIES = tuple(proxy for proxy in PROXIES if proxy in SOURCE_BY_MEASURE)
FEATURES = (*PROXIES, *(f"{proxy}_lag" for proxy in PROXIES))

# Grouping keys. An attempt is a single collector execution; all of its responses share ``fetched_at``.
MARKET_KEYS = ("market_id",)
RUN_KEYS = ("market_id", "run_date")
ATTEMPT_KEYS = ("market_id", "run_date", "fetched_at")
SOURCE_DATE_KEYS = ("market_id", "obs_date", "source_name")
RESPONSE_KEYS = (
    "is_backfill",
    "market_id",
    "feed",
    "run_date",
    "fetched_at",
    "page_no",
)

TOP_COINS = 100
VOLATILITY_ROWS = 30
LAG_ROWS = 7
# Minimum number of rows required to fit a variant or a subset of a panel.
MIN_FIT_ROWS = 30


@dataclass(frozen=True)
class Settings:
    """Configuration for the ingest, backfill and build jobs.

    Attributes:
        since: earliest run date to read from the landing tables; by default, all dates are read.
        top_coins: number of largest coins included in the cap-weighted price.
        keyword: column to read from the search exports.
        search_days: lookback of a daily search snapshot, in days.
        daily_scores: number of fear-and-greed scores retained in a daily snapshot.
        daily_post_counts: number of post counts retained in a daily snapshot.
        use_post_counts: read the social source from chart pages instead of fear-and-greed scores.
            This is an explicit switch, never a fallback, because the two are on different scales.
        history_days: lookback of the on-chain, social and search backfills, in days.
        market_history_days: lookback of the market backfill, in days.
        volatility_rows: size of the volatility window, in rows.
        lag_rows: offset of the lagged proxies, in rows.
        csv: whether a build also overwrites the ``index_csv`` folder with the index as plain CSV.
    """

    since: date | None = None
    top_coins: int = TOP_COINS
    keyword: str = "cryptocurrency"
    search_days: int = 30
    daily_scores: int = 7
    daily_post_counts: int = 30
    use_post_counts: bool = False
    history_days: int = 730
    market_history_days: int = 365
    volatility_rows: int = VOLATILITY_ROWS
    lag_rows: int = LAG_ROWS
    csv: bool = False

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            min_value = 2 if name == "volatility_rows" else 1
            if type(value) is int and value < min_value:
                raise ValueError(f"{name} must be at least {min_value}, not {value}.")


DEFAULT_SETTINGS = Settings()
