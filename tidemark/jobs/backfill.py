"""Backfill the store from landed historical data."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import DEFAULT_SETTINGS, Settings, Source
from tidemark.jobs.loaders import (
    group_loaders_by_table,
    get_history_loaders,
    open_landed,
)
from tidemark.operators.histories import build_load_report, take_until_first_failure
from tidemark.sources.inputs import union_all
from tidemark.sources.store import SnapshotStore


def backfill(
    spark: SparkSession, landing: str, store: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load each market's market, on-chain, social and search history, in that order, and return the load report.

    A market stops at the first source that returns no data for it: its earlier loads are kept and its
    remaining backfills are left unchanged. All loads are saved in a single write. Daily files are not
    modified, and the index is not rebuilt.
    """
    snapshot_store = SnapshotStore(spark, store)
    snapshot_store.compact()
    loaders = get_history_loaders(settings)
    source_order = [loader.source for loader in loaders]
    with ExitStack() as stack:
        landed_by_table = {
            table: stack.enter_context(
                open_landed(landing, table_loaders, snapshot_store, settings)
            )
            for table, table_loaders in group_loaders_by_table(loaders).items()
        }
        loaded_lines = union_all(
            loader.lines(landed_by_table[loader.table]) for loader in loaders
        )
        saved_lines = snapshot_store.save(
            take_until_first_failure(loaded_lines, source_order)
        )
        report = build_load_report(
            _get_requested_markets(list(landed_by_table.values())),
            saved_lines,
            source_order,
        )
        return snapshot_store.backfill_report.replace(report)


def backfill_source(
    spark: SparkSession,
    landing: str,
    store: str,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replace one source's backfill in every market that loads successfully, and return the new lines."""
    snapshot_store = SnapshotStore(spark, store)
    snapshot_store.compact()
    loaders = get_history_loaders(settings, [source])
    with open_landed(landing, loaders, snapshot_store, settings) as landed_df:
        return snapshot_store.save(loaders[0].lines(landed_df))


def _get_requested_markets(landed_dfs: Sequence[DataFrame]) -> DataFrame:
    history_dfs = (
        df.filter("is_backfill") if "is_backfill" in df.columns else df
        for df in landed_dfs
    )
    return union_all(df.select("market_id") for df in history_dfs)
