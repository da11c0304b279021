"""Import and export snapshots between the store and folders of CSV files.

``aliases`` maps alternative file name prefixes to source names, e.g. ``{"prices": "market"}``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import csv_files
from tidemark.session import cached
from tidemark.sources.folders import (
    read_snapshot_files,
    read_snapshot_folders,
    write_snapshot_folders,
)
from tidemark.sources.inputs import read_table, table_path
from tidemark.sources.paths import exists
from tidemark.sources.store import OutputStore, SnapshotStore


def parse_files(
    spark: SparkSession, raw: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the latest version of every CSV snapshot in ``raw`` and return its lines."""
    return csv_files.parse_lines(_read_latest_files(spark, raw, aliases))


def _read_latest_files(
    spark: SparkSession, raw: str, aliases: Mapping[str, str] | None
) -> DataFrame:
    return csv_files.get_latest_writes(
        csv_files.apply_source_aliases(read_snapshot_files(spark, raw), aliases or {})
    )


def scan_files(
    spark: SparkSession, raw: str, output: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the CSV snapshots in ``raw`` into a typed table in ``output``, quarantining lines without a date."""
    output_store = OutputStore(spark, output)
    parsed_lines = output_store.scanned_lines.replace(parse_files(spark, raw, aliases))
    output_store.rejected_lines.replace(csv_files.rejected_lines(parsed_lines))
    return csv_files.filter_dated_lines(parsed_lines)


def import_files(
    spark: SparkSession, raw: str, store: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Import the CSV snapshots in ``raw`` into ``store``, so that daily updates can continue from them.

    Undated lines are quarantined. A file with no run date in its name cannot be ordered against the
    other files, so the entire file is quarantined and the rest are imported.
    """
    snapshot_store = SnapshotStore(spark, store)
    snapshot_store.compact()
    latest_files = _read_latest_files(spark, raw, aliases)
    snapshot_store.quarantine.files.upsert(csv_files.find_misnamed_files(latest_files))
    with cached(csv_files.parse_lines(latest_files)) as parsed_lines:
        snapshot_store.quarantine.lines.upsert(csv_files.rejected_lines(parsed_lines))
        return snapshot_store.save(csv_files.to_snapshot_lines(parsed_lines))


def land_files(
    spark: SparkSession,
    raw: str,
    landing: str,
    aliases: Mapping[str, str] | None = None,
) -> None:
    """Append new, rewritten and emptied CSV files under ``raw`` to the ``snapshot_files`` table in ``landing``.

    A streaming file source processes each path only once, so rewritten files must reach it through this table.
    """
    target_path = table_path(landing, "snapshot_files")
    file_writes = csv_files.apply_source_aliases(
        read_snapshot_folders(spark, raw), aliases or {}
    )
    if exists(spark, target_path):
        file_writes = csv_files.detect_file_changes(
            read_table(spark, landing, "snapshot_files"), file_writes
        )
    file_writes.write.mode("append").parquet(target_path)


def export_files(
    spark: SparkSession, store: str, output: str, folders: str | None = None
) -> DataFrame:
    """Render every stored snapshot as CSV and upsert it into a table in ``output``, keyed by market and file name.

    If ``folders`` is set, also write each snapshot as a separate file, in one folder per market. In both cases,
    a rerun overwrites files with the same name and leaves the rest unchanged.
    """
    export_table = OutputStore(spark, output).exported_files
    export_table.compact()
    files = export_table.upsert(
        csv_files.render_files(SnapshotStore(spark, store).lines())
    )
    if folders:
        write_snapshot_folders(files, folders)
    return files
