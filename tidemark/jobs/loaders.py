"""Loaders that transform each source's landing table into snapshot lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import (
    DEFAULT_SETTINGS,
    MARKET,
    ONCHAIN,
    SEARCH,
    SOCIAL,
    SOURCES,
    Settings,
    Source,
)
from tidemark.jobs.arrivals import IncrementalChanges
from tidemark.operators import feeds, histories, snapshots
from tidemark.session import cached
from tidemark.sources.inputs import (
    to_snapshot_lines,
    filter_since_run_date,
    on_all_cores,
    read_table,
    search_export_schema,
)
from tidemark.sources.store import SnapshotStore

_FEEDS_BY_TABLE = {
    "feed_payloads": feeds.DAILY_FEEDS_OF,
    "history_payloads": feeds.HISTORY_FEEDS_OF,
}


@dataclass(frozen=True)
class Loader:
    """Builds the daily files or backfills for ``source`` from the validated rows of a landing ``table``."""

    source: Source
    table: str
    build: Callable[[DataFrame], DataFrame]
    is_backfill: bool = False

    def lines(
        self, landed_df: DataFrame, news: IncrementalChanges | None = None
    ) -> DataFrame:
        """Build the files and return them as snapshot lines. If ``news`` is given, include only the affected files."""
        files = self.build(landed_df)
        return to_snapshot_lines(
            news.changed(files, self.source) if news else files,
            self.source,
            self.is_backfill,
        )


def get_daily_loaders(
    settings: Settings, sources: Sequence[Source] = SOURCES
) -> list[Loader]:
    """Return the daily file loaders for ``sources``."""
    score_loader = Loader(
        SOCIAL,
        "feed_payloads",
        partial(snapshots.social_files, scores=settings.daily_scores),
    )
    post_count_loader = Loader(
        SOCIAL,
        "chart_pages",
        partial(snapshots.post_count_files, counts=settings.daily_post_counts),
    )
    build_search_files = partial(
        snapshots.search_files, keyword=settings.keyword, days=settings.search_days
    )
    loaders = [
        Loader(
            MARKET,
            "feed_payloads",
            partial(snapshots.market_files, top_coins=settings.top_coins),
        ),
        Loader(ONCHAIN, "feed_payloads", snapshots.onchain_files),
        Loader(SEARCH, "search_exports", build_search_files),
        post_count_loader if settings.use_post_counts else score_loader,
    ]
    return [loader for loader in loaders if loader.source in sources]


def get_history_loaders(
    settings: Settings, sources: Sequence[Source] = SOURCES
) -> list[Loader]:
    """Return the backfill loaders for ``sources``, in load order."""
    days = settings.history_days
    make_history_loader = partial(Loader, is_backfill=True)
    score_loader = make_history_loader(
        SOCIAL, "history_payloads", partial(histories.social_history, scores=days)
    )
    post_count_loader = make_history_loader(
        SOCIAL, "chart_pages", histories.post_count_history
    )
    loaders = [
        make_history_loader(
            MARKET,
            "history_payloads",
            partial(histories.market_history, days=settings.market_history_days),
        ),
        make_history_loader(
            ONCHAIN, "history_payloads", partial(histories.onchain_history, days=days)
        ),
        post_count_loader if settings.use_post_counts else score_loader,
        make_history_loader(
            SEARCH,
            "search_exports",
            partial(histories.search_history, keyword=settings.keyword, days=days),
        ),
    ]
    return [loader for loader in loaders if loader.source in sources]


def group_loaders_by_table(loaders: Sequence[Loader]) -> dict[str, list[Loader]]:
    """Group ``loaders`` by the landing table they read."""
    return {
        loader.table: [other for other in loaders if other.table == loader.table]
        for loader in loaders
    }


def read_landing_table(
    spark: SparkSession, landing: str, table: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read a landing table, starting from the run date in ``settings.since``."""
    schema = (
        search_export_schema(spark, landing, settings.keyword)
        if table == "search_exports"
        else None
    )
    return filter_since_run_date(
        read_table(spark, landing, table, schema), settings.since
    )


def read_responses(
    spark: SparkSession,
    landing: str,
    table: str,
    settings: Settings = DEFAULT_SETTINGS,
    sources: Sequence[Source] = SOURCES,
    preprocess: Callable[[DataFrame], DataFrame] = on_all_cores,
) -> DataFrame:
    """Read and validate the responses in a payload table, skipping feeds that only other sources need."""
    included_feeds = [
        feed
        for source, source_feeds in _FEEDS_BY_TABLE[table].items()
        if source in sources
        for feed in source_feeds
    ]
    excluded_feeds = [
        feed
        for source, source_feeds in _FEEDS_BY_TABLE[table].items()
        if source not in sources
        for feed in source_feeds
    ]
    payloads = read_landing_table(spark, landing, table, settings)
    if excluded_feeds:
        payloads = payloads.filter(~feeds.is_from(*excluded_feeds))
    return feeds.validate_responses(preprocess(payloads), included_feeds)


def read_pages(
    spark: SparkSession, landing: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read and validate the chart pages."""
    return feeds.validate_pages(
        on_all_cores(read_landing_table(spark, landing, "chart_pages", settings))
    )


@contextmanager
def open_landed(
    landing: str,
    loaders: Sequence[Loader],
    store: SnapshotStore,
    settings: Settings,
    news: IncrementalChanges | None = None,
) -> Iterator[DataFrame]:
    """Yield the validated rows of the table shared by ``loaders``, parsing them once and quarantining invalid rows.

    If ``news`` is given, only run dates with changes are parsed.
    """
    spark = store.spark
    table = loaders[0].table
    preprocess = news.runs_of if news else on_all_cores
    if table == "search_exports":
        exports = read_landing_table(spark, landing, table, settings)
        yield news.runs_of(exports) if news else exports
    elif table == "chart_pages":
        with cached(
            feeds.validate_pages(
                preprocess(read_landing_table(spark, landing, table, settings))
            )
        ) as pages:
            store.quarantine.pages.upsert(feeds.get_rejected_pages(pages))
            yield pages
    else:
        sources = [loader.source for loader in loaders]
        with cached(
            read_responses(spark, landing, table, settings, sources, preprocess)
        ) as responses:
            store.quarantine.responses.upsert(feeds.rejected_responses(responses))
            yield responses
