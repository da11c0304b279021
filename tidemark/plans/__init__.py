"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

The input folder is never modified. A query that runs a job creates a new store and output location
under ``spark.checkpoint.dir`` and returns the job's output. ``sql`` contains equivalent DuckDB
statements, which the tests use as reference implementations.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (
    backfill,
    coins,
    decode,
    index,
    ingest,
    research,
    snapshots,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            decode,
            backfill,
            snapshots,
            index,
            coins,
            research,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
