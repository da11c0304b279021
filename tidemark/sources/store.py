"""Storage for job output: the snapshot store and the published results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tidemark.catalog import (
    ATTEMPT_KEYS,
    MARKET_KEYS,
    RESPONSE_KEYS,
    RUN_KEYS,
    SOURCE_DATE_KEYS,
    MEASURES,
    PROXIES,
    SOURCES,
)
from tidemark.sources.csv_folder import CsvFolder
from tidemark.sources.inputs import (
    LINES_SCHEMA,
    read_logs,
    table_path,
    with_double_columns,
)
from tidemark.sources.paths import create_marker, exists, qualify_path, read_marker
from tidemark.sources.table import Table

INDEX_SCHEMA = with_double_columns(
    "market_id BIGINT, obs_date DATE", *PROXIES, "sentiment", "sentiment_delta"
)
MODEL_COLUMNS = ("feature_mean", "feature_std", "loading", "explained_variance_ratio")
MODEL_REPORT_SCHEMA = with_double_columns(
    "market_id BIGINT, proxy STRING, missing_sources STRING, outcome STRING, panel_rows BIGINT, last_date DATE, "
    "selected STRING",
    *MODEL_COLUMNS,
)
VOLATILITY_SCHEMA = with_double_columns(
    "market_id BIGINT, obs_date DATE", "price_index", "volatility"
)
CAP_INDEX_SCHEMA = with_double_columns(
    "market_id BIGINT, run_date DATE, coin_count BIGINT",
    "total_market_cap",
    "dollar_volume",
    "price_index",
)
FILE_LINES_SCHEMA = with_double_columns(
    "market_id BIGINT, source_name STRING, obs_date DATE, file_name STRING, line_no INT",
    *MEASURES,
)
PENDING_RUNS_SCHEMA = (
    "market_id BIGINT, run_date DATE, fetched_at TIMESTAMP_NTZ, source_name STRING, "
    "missing_feed STRING, missing_status INT"
)
HEALTH_SCHEMA = (
    "feed STRING, hour_start TIMESTAMP_NTZ, responses BIGINT, failed BIGINT, throttled BIGINT, "
    "timed_out BIGINT, markets_failed BIGINT"
)


class Quarantine:
    """Tables that store rejected input in full. Each table is keyed, so reruns do not create duplicates."""

    def __init__(self, spark: SparkSession, path: str):
        self.responses = Table(
            spark,
            f"{path}/quarantine/responses",
            RESPONSE_KEYS,
            partition_by=["run_date"],
        )
        self.pages = Table(
            spark, f"{path}/quarantine/pages", ATTEMPT_KEYS, partition_by=["run_date"]
        )
        file_write_key = ("market_id", "file_name", "file_id")
        self.lines = Table(
            spark, f"{path}/quarantine/lines", file_write_key, partition_by=MARKET_KEYS
        )
        self.files = Table(
            spark, f"{path}/quarantine/files", file_write_key, partition_by=MARKET_KEYS
        )


class SnapshotStore:
    """Snapshot files for all sources and markets, plus metadata about the runs that wrote them.

    A file holds one source's lines for one market and run date, or its backfill. A store may be
    initialized from four plain base logs, located in ``path`` or registered with :meth:`start_from`.
    Base logs are read in place and never modified; saved files override the matching files in them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.quarantine = Quarantine(spark, path)
        self.step_log = Table(spark, f"{path}/step_log")
        self.backfill_report = Table(spark, f"{path}/backfill_report")
        self.ingested_files = Table(spark, f"{path}/ingested_files")

    @classmethod
    def start_from(
        cls, spark: SparkSession, logs_path: str, store_path: str
    ) -> SnapshotStore:
        """Create a store backed by the four base logs in ``logs_path``, without copying them.

        Idempotent for the same logs. Raises ValueError if the store already uses different ones.
        """
        marker_path = f"{store_path}/_base_logs"
        logs_path = qualify_path(spark, logs_path)
        if (registered_path := read_marker(spark, marker_path)) is None:
            create_marker(spark, marker_path, logs_path)
        elif registered_path != logs_path:
            raise ValueError(
                f"The store {store_path} already builds on the logs in {registered_path}."
            )
        return cls(spark, store_path)

    def lines(self) -> DataFrame:
        """Return all stored snapshot lines, including any duplicates in the base logs."""
        return self._files.read().drop("file_day")

    def lines_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the lines of the markets in ``keys_df``, or of its daily files if it also has source and run date."""
        keys_df = keys_df.withColumnRenamed("run_date", "file_day")
        return (
            self._files.read(near=keys_df)
            .join(keys_df, keys_df.columns, "left_semi")
            .drop("file_day")
        )

    def lines_with_origin(self) -> DataFrame:
        """Return all lines with an ``is_saved`` flag, which is false for lines read from the base logs."""
        return self._files.read_with_version().selectExpr(
            "* EXCEPT (file_day, version)", "version > 0 AS is_saved"
        )

    def replace_all(self, lines_df: DataFrame) -> None:
        """Overwrite all snapshot lines with ``lines_df``."""
        self._files.replace(_with_file_day(lines_df))

    def save(
        self, lines_df: DataFrame, retracted_df: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the files in ``lines_df`` and return their lines read back from storage.

        ``retracted_df`` lists daily files, by source, market and run date, to delete even if
        ``lines_df`` has no replacement for them.
        """
        delete_keys_df = (
            None
            if retracted_df is None
            else _with_file_day(retracted_df.withColumn("is_backfill", lit(False)))
        )
        return self._files.upsert(_with_file_day(lines_df), delete_keys_df).drop(
            "file_day"
        )

    def compact(self, for_lookups: bool = False) -> None:
        """Compact accumulated changes into their partitions. Jobs call this before their first write."""
        self._files.compact(for_lookups=for_lookups)
        for table in (
            self.step_log,
            self.ingested_files,
            *vars(self.quarantine).values(),
        ):
            table.compact()

    def readers(self) -> dict[str, Callable[[], DataFrame]]:
        """Return read functions for the store's existing tables, keyed by table name."""
        tables = {"step_log": self.step_log, "backfill_report": self.backfill_report}
        tables |= {
            f"rejected_{name}": table for name, table in vars(self.quarantine).items()
        }
        readers = {"snapshots": self.lines} if self._files.exists() else {}
        return readers | {
            name: table.read for name, table in tables.items() if table.exists()
        }

    @cached_property
    def _files(self) -> Table:
        logs_path = read_marker(self.spark, f"{self.path}/_base_logs")
        sources = (
            SOURCES
            if logs_path
            else [
                source
                for source in SOURCES
                if exists(self.spark, table_path(self.path, source.log))
            ]
        )

        def read_base() -> DataFrame:
            return _with_file_day(
                read_logs(self.spark, logs_path or self.path, sources)
            )

        return Table(
            self.spark,
            f"{self.path}/snapshots",
            key=("source_name", "market_id", "is_backfill", "file_day"),
            schema=f"{LINES_SCHEMA}, file_day DATE",
            partition_by=("source_name", "file_day", "market_id"),
            base=read_base if sources else None,
        )


def _with_file_day(lines_df: DataFrame) -> DataFrame:
    """Add ``file_day``. Backfills share a sentinel date, as a market has one per source regardless of load date."""
    return lines_df.withColumn(
        "file_day", expr("IF(is_backfill, DATE'9999-12-31', run_date)")
    )


@dataclass(frozen=True)
class View:
    """A view that filters a table by ``condition`` and selects ``columns``."""

    table: Table
    condition: str
    columns: tuple[str, ...]

    def exists(self) -> bool:
        """Return whether the underlying table exists."""
        return self.table.exists()

    def read(self) -> DataFrame:
        """Return the view's current rows."""
        return self.table.read().filter(self.condition).select(*self.columns)


class OutputStore:
    """The tables under an output path: the index, fitted models, model reports and streaming results."""

    def __init__(self, spark: SparkSession, path: str):
        def make_table(
            name: str,
            key: tuple[str, ...] = (),
            schema: str | None = None,
            date_col: str = "",
        ) -> Table:
            partition_by = [
                column for column in (date_col, "market_id") if column in key
            ]
            return Table(
                spark, f"{path}/{name}", key, schema, partition_by=partition_by
            )

        self.index = make_table("index", MARKET_KEYS, INDEX_SCHEMA)
        self.index_csv = CsvFolder(spark, f"{path}/index_csv", INDEX_SCHEMA)
        report = make_table("model_report", MARKET_KEYS, MODEL_REPORT_SCHEMA)
        self.loadings = View(
            report,
            "outcome = 'built'",
            ("market_id", "proxy", "selected", *MODEL_COLUMNS),
        )
        market_cols = ("market_id", "missing_sources", "panel_rows", "outcome")
        self.market_report = View(report, f"proxy = '{PROXIES[0]}'", market_cols)
        self.model_report = report
        self.incomplete_markets = make_table("incomplete_markets")
        self.pooled_loadings = make_table("pooled_loadings")
        self.saved_models = make_table("saved_models")
        self.frozen_scores = make_table("frozen_scores")

        self.scanned_lines = make_table("scanned_lines")
        self.exported_files = make_table("exported_files", ("market_id", "file_name"))
        self.rejected_lines = Quarantine(spark, path).lines

        self.reconciled_lines = make_table(
            "reconciled_lines", SOURCE_DATE_KEYS, LINES_SCHEMA, date_col="obs_date"
        )
        self.file_lines = make_table(
            "file_lines", SOURCE_DATE_KEYS, FILE_LINES_SCHEMA, date_col="obs_date"
        )
        self.volatility = make_table(
            "volatility",
            ("market_id", "obs_date"),
            VOLATILITY_SCHEMA,
            date_col="obs_date",
        )
        self.cap_index = make_table(
            "cap_index", RUN_KEYS, CAP_INDEX_SCHEMA, date_col="run_date"
        )
        self.waiting_attempts = make_table(
            "waiting_attempts",
            (*ATTEMPT_KEYS, "source_name"),
            PENDING_RUNS_SCHEMA,
            "run_date",
        )
        self.feed_health = make_table(
            "feed_health", ("feed", "hour_start"), HEALTH_SCHEMA, date_col="hour_start"
        )

    def readers(self) -> dict[str, Callable[[], DataFrame]]:
        """Return read functions for the published tables, keyed by table name."""
        return {
            name: table.read for name, table in vars(self).items() if table.exists()
        }
