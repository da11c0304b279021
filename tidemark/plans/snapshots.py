"""Queries that reconcile, audit, repair and convert the stored snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import MARKET, SEARCH
from tidemark.jobs.files import export_files, import_files, scan_files
from tidemark.operators import audit, breaks, gaps, outcomes, rescale
from tidemark.operators.panel import build_raw_panel
from tidemark.operators.reconcile import (
    LINE_POSITION,
    distinct_lines,
    filter_to_market_dates,
    winning_lines,
)
from tidemark.operators.skew import apply_per_market
from tidemark.plans.common import load_aligned_sources
from tidemark.session import new_scratch_path
from tidemark.sources.inputs import read_logs, read_table


def union_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Union all daily files and backfills of the four logs into one deduplicated table."""
    return distinct_lines(read_logs(spark, folder))


def reconcile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-precedence line per source, market and date, with the file it comes from."""
    return winning_lines(read_logs(spark, folder))


def join_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Join the four reconciled sources on each market's price dates, without scaling or gap filling."""
    return filter_to_market_dates(load_aligned_sources(spark, folder))


def scan_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all CSV snapshots into one typed table. Lines without a date are quarantined."""
    return scan_files(spark, folder, new_scratch_path(spark, "output"))


def import_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import the CSV snapshots into a store, parsing each file's run date from its name."""
    return import_files(spark, folder, new_scratch_path(spark, "store"))


def export_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the logs as CSV files, stored by market and file name."""
    return export_files(spark, folder, new_scratch_path(spark, "output"))


def index_build_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each market's index can be built from the logs, with the reason if it cannot."""
    return outcomes.build_report(
        read_table(spark, folder, "markets"), load_aligned_sources(spark, folder)
    )


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored files, rows, duplicates and dates per source and market."""
    return apply_per_market(
        read_logs(spark, folder),
        audit.source_row_counts,
        split_by=("obs_date", *LINE_POSITION),
    )


def rank_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the stored files by precedence and count the dates that each contributes."""
    return audit.rank_files(read_logs(spark, folder))


def snapshot_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates on which stored files conflict, with the selected value and the range of superseded values."""
    return apply_per_market(
        read_logs(spark, folder), audit.snapshot_conflicts, split_by=("obs_date",)
    )


def source_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages: consecutive days not covered by any of a source's files."""
    return audit.source_gaps(load_aligned_sources(spark, folder))


def panel_fill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each panel is observed versus filled, so outages are not mistaken for stable periods."""
    return audit.audit_panel_fills(build_raw_panel(load_aligned_sources(spark, folder)))


def calendar_asof_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Align all sources to a continuous daily calendar, forward-filling each one's latest known value."""
    return gaps.calendar_asof_panel(load_aligned_sources(spark, folder))


def impute_panel_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Impute values missing due to outages, using the co-movement of the sources."""
    return gaps.impute_gaps(join_sources(spark, folder))


def splice_market_history(spark: SparkSession, folder: str) -> DataFrame:
    """Splice backfilled and daily prices, removing the level break between them."""
    return rescale.splice_market_history(read_logs(spark, folder, [MARKET]))


def chain_search_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Chain-link the stored search files to a common scale using their overlapping dates."""
    return rescale.chain_search_windows(read_logs(spark, folder, [SEARCH]))


def align_search_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Rescale each market's exported search history chunks to a common scale, with the evidence for each factor."""
    return rescale.align_search_chunks(
        read_table(spark, folder, "search_exports"), read_logs(spark, folder, [SEARCH])
    )


def detect_level_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date and size of each level break caused by a change in a stored series' source or scale."""
    return breaks.level_breaks(read_logs(spark, folder))
