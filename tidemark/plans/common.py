"""Shared helpers for loading query inputs, creating stores and handling errors."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.build import MissingSourceError
from tidemark.jobs.daily import StepResult
from tidemark.operators import model
from tidemark.operators.panel import proxy_panel
from tidemark.operators.reconcile import align_sources
from tidemark.session import new_scratch_path
from tidemark.sources.inputs import read_logs, read_table
from tidemark.sources.store import SnapshotStore

log = logging.getLogger(__name__)


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``coin_quotes`` table."""
    return read_table(spark, folder, "coin_quotes")


def load_aligned_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four logs, reconcile them and align them by market and date."""
    return align_sources(read_logs(spark, folder))


def load_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the proxy panel from the logs."""
    return proxy_panel(load_aligned_sources(spark, folder))


def load_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the packed features for every market eligible for an index."""
    return model.build_market_features(load_panel(spark, folder))


def load_fitted_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's packed features with its fitted model."""
    return model.fit(load_features(spark, folder))


def load_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sentiment index from the logs without publishing it."""
    return model.build_index_from_lines(read_logs(spark, folder))


def create_empty_store(spark: SparkSession) -> SnapshotStore:
    """Create an empty snapshot store in scratch space."""
    return SnapshotStore(spark, new_scratch_path(spark, "store"))


def create_store_from_logs(spark: SparkSession, folder: str) -> SnapshotStore:
    """Create a snapshot store in scratch space, seeded from the logs."""
    return SnapshotStore.start_from(spark, folder, new_scratch_path(spark, "store"))


def raise_failures(steps: Iterable[StepResult]) -> None:
    """Raise the first step error, if any. Queries return only rows, so a partial failure would otherwise be silent."""
    for step in steps:
        if step.error:
            raise step.error


@contextmanager
def empty_if_refused() -> Iterator[None]:
    """Log and suppress a build's ``MissingSourceError``. Nothing is published, so the query returns an empty index."""
    try:
        yield
    except MissingSourceError as error:
        log.error("%s", error)
