"""The daily pipeline: convert landed data to snapshots, store them, and rebuild the index."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import DEFAULT_SETTINGS, SOURCES, Settings, Source
from tidemark.jobs.arrivals import PendingFiles
from tidemark.jobs.backfill import backfill
from tidemark.jobs.build import build_index
from tidemark.jobs.loaders import (
    Loader,
    group_loaders_by_table,
    get_daily_loaders,
    open_landed,
)
from tidemark.session import run_concurrently
from tidemark.sources.inputs import create_local_dataframe
from tidemark.sources.store import SnapshotStore

log = logging.getLogger(__name__)

STEP_LOG_SCHEMA = (
    "run_id STRING, step STRING, outcome STRING, row_count BIGINT, error STRING"
)


@dataclass(frozen=True)
class StepResult:
    """The result of ingesting one source or rebuilding the index. ``rows`` reads back the saved data."""

    name: str
    row_count: int = 0
    error: Exception | None = None
    rows: DataFrame | None = field(default=None, compare=False, repr=False)

    @property
    def outcome(self) -> str:
        """The step status: 'saved', 'empty' or 'failed'."""
        if self.error:
            return "failed"
        return "saved" if self.row_count else "empty"


def ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    settings: Settings = DEFAULT_SETTINGS,
    sources: Sequence[Source] = SOURCES,
) -> list[StepResult]:
    """Save the daily files affected by data that arrived in ``landing`` since the last run.

    Each file replaces only the stored file for the same source, market and day. The ``sources`` run
    concurrently. A failed source is reported in its step result without stopping the others, and is retried
    on the next run. Running with new sources or settings triggers a one-time full load.
    """
    snapshot_store = SnapshotStore(spark, store)
    snapshot_store.compact()

    def ingest_pending_files(loaders: list[Loader]) -> list[StepResult]:
        pending_files = PendingFiles(
            landing,
            loaders[0].table,
            snapshot_store,
            [loader.source for loader in loaders],
            settings,
        )
        changes = None if pending_files.is_first else pending_files.news()
        if not (changes or pending_files.is_first):
            return [StepResult(loader.source.name) for loader in loaders]

        def ingest_source(loader: Loader) -> StepResult:
            return _run_step(
                loader.source.name,
                lambda: snapshot_store.save(loader.lines(landed_df, changes)),
            )

        with open_landed(
            landing, loaders, snapshot_store, settings, changes
        ) as landed_df:
            steps = run_concurrently(
                spark, [partial(ingest_source, loader) for loader in loaders]
            )
        if not any(step.error for step in steps):
            pending_files.record()
        return steps

    def ingest_table(loaders: list[Loader]) -> list[StepResult]:
        try:
            return ingest_pending_files(loaders)
        except Exception as error:
            log.exception("Could not read %s.", loaders[0].table)
            return [StepResult(loader.source.name, error=error) for loader in loaders]

    loader_groups = group_loaders_by_table(
        get_daily_loaders(settings, sources)
    ).values()
    return [
        step
        for steps in run_concurrently(
            spark, [partial(ingest_table, group) for group in loader_groups]
        )
        for step in steps
    ]


def daily_update(
    spark: SparkSession,
    landing: str,
    store: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[StepResult]:
    """Ingest all sources, rebuild the index even if some of them failed, and append the results to the store's step log."""
    steps = ingest(spark, landing, store, settings)
    steps.append(
        _run_step(
            "index", lambda: build_index(spark, store, output, settings).index.read()
        )
    )
    run_id = uuid.uuid4().hex
    log_rows = [
        (
            run_id,
            step.name,
            step.outcome,
            step.row_count,
            step.error and str(step.error),
        )
        for step in steps
    ]
    SnapshotStore(spark, store).step_log.append(
        create_local_dataframe(spark, log_rows, STEP_LOG_SCHEMA)
    )
    return steps


def cold_start(
    spark: SparkSession,
    landing: str,
    store: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[StepResult]:
    """Run the initial load: the backfill, then the daily update. Missing locations are created."""
    backfill(spark, landing, store, settings)
    return daily_update(spark, landing, store, output, settings)


def _run_step(name: str, write: Callable[[], DataFrame]) -> StepResult:
    try:
        saved_df = write()
        step = StepResult(name, saved_df.count(), rows=saved_df)
    except Exception as error:
        log.exception("The %s step failed.", name)
        return StepResult(name, error=error)
    log.info("The %s step saved %d rows.", name, step.row_count)
    return step
