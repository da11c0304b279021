"""Detect data landed since the last ingest, so that a daily run is incremental.

The store tracks the landing files it has already ingested. Rows in any other file determine which run dates to
reprocess, however old those dates are. Change detection never reads response bodies.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, expr, lit

from tidemark.catalog import ATTEMPT_KEYS, RUN_KEYS, DEFAULT_SETTINGS, Settings, Source
from tidemark.operators.feeds import source_of_feed
from tidemark.operators.reconcile import of_source
from tidemark.session import checkpoint_to_shared_dir
from tidemark.sources.inputs import SCHEMAS, read_table, table_path
from tidemark.sources.store import SnapshotStore

# Columns that identify a row within one attempt. Rows with the same values are duplicates.
_PART_KEYS_BY_TABLE = {
    "feed_payloads": ("feed", "page_no"),
    "chart_pages": (),
    "search_exports": ("chunk_no", "obs_date"),
}


@dataclass(frozen=True)
class IncrementalChanges:
    """The ``attempts`` of each source that have new rows, and their run dates (``days``).

    ``was_known`` is true for an attempt if some of its rows had already landed.
    """

    attempts: DataFrame
    days: list

    def runs_of(self, landed_df: DataFrame) -> DataFrame:
        """Return all landed rows, old and new, for each market and run date that has changes."""
        run_date_rows = landed_df.filter(col("run_date").isin(self.days))
        return run_date_rows.join(
            self.attempts.select(*RUN_KEYS).distinct(), list(RUN_KEYS), "left_semi"
        )

    def changed(self, files: DataFrame, source: Source) -> DataFrame:
        """Return the daily ``files`` whose attempt changed, or that may replace a later attempt invalidated by new rows."""
        changed_attempts = self.attempts.filter(of_source(source)).alias("news")
        is_same_attempt, is_earlier = (
            expr(f"file.fetched_at {op} news.fetched_at") for op in "=<"
        )
        same_run = [col(f"file.{name}") == col(f"news.{name}") for name in RUN_KEYS]
        return files.alias("file").join(
            changed_attempts,
            [*same_run, is_same_attempt | is_earlier & col("was_known")],
            "left_semi",
        )


class PendingFiles:
    """The files of a landing table that the store has not yet ingested for these sources and settings."""

    def __init__(
        self,
        landing: str,
        table: str,
        store: SnapshotStore,
        sources: Sequence[Source],
        settings: Settings,
    ):
        self._landing = landing
        self._table = table
        self._sources = sources
        self._ledger = store.ingested_files
        ingest_settings = replace(
            settings,
            volatility_rows=DEFAULT_SETTINGS.volatility_rows,
            lag_rows=DEFAULT_SETTINGS.lag_rows,
            csv=False,
        )
        ingest_key = lit(
            f"{table} for {[source.name for source in sources]} with {ingest_settings}"
        )
        listing = store.spark.read.format("binaryFile").load(table_path(landing, table))
        self._files = listing.select(
            ingest_key.alias("purpose"), "path", "length", "modificationTime"
        )
        ingested_files = (
            self._ledger.read().filter(col("purpose") == ingest_key)
            if self._ledger.exists()
            else None
        )
        self.is_first = ingested_files is None or ingested_files.isEmpty()
        if not self.is_first:
            self._files = self._files.join(
                ingested_files, self._files.columns, "left_anti"
            )

    def news(self) -> IncrementalChanges | None:
        """Return the changes in the pending files, ignoring duplicates of earlier rows, or None if no files are pending."""
        # The driver already holds the full file listing, so collecting the new paths is safe.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
            for (path,) in self._files.select("path").collect()
        ]
        if not paths:
            return None
        spark = self._ledger.spark
        row_keys = [*ATTEMPT_KEYS, *_PART_KEYS_BY_TABLE[self._table]]
        all_rows = read_table(spark, self._landing, self._table)
        base_path = table_path(self._landing, self._table)
        reader = spark.read.schema(SCHEMAS[self._table]).option("basePath", base_path)
        new_rows = (
            all_rows
            if paths[0].endswith(base_path.rpartition("/")[2])
            else reader.parquet(*paths)
        )
        run_dates = [
            run_date for (run_date,) in new_rows.select("run_date").distinct().collect()
        ]

        # A row had already landed if it occurs more often in the full table than in the new files.
        rows = all_rows.withColumn("weight", lit(1)).unionByName(
            new_rows.withColumn("weight", lit(-1))
        )
        rows = rows.filter(col("run_date").isin(run_dates))
        rows = rows.filter("NOT is_backfill") if "is_backfill" in rows.columns else rows
        already_landed = col("earlier_copies") > 0
        source = source_of_feed() if "feed" in row_keys else lit(self._sources[0].name)
        attempts = (
            rows.groupBy(*row_keys)
            .agg(F.sum("weight").alias("earlier_copies"))
            .groupBy(source.alias("source_name"), *ATTEMPT_KEYS)
            .agg(
                bool_or(already_landed).alias("was_known"),
                bool_and(already_landed).alias("is_unchanged"),
            )
        )
        return IncrementalChanges(
            checkpoint_to_shared_dir(attempts.filter("NOT is_unchanged")), run_dates
        )

    def record(self) -> None:
        """Mark the pending files as ingested."""
        self._ledger.append(self._files.coalesce(1))
