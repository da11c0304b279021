"""Build and publish each market's index from stored snapshots."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import DEFAULT_SETTINGS, SOURCES, Settings
from tidemark.jobs.files import parse_files
from tidemark.operators import csv_files, model, pooled
from tidemark.operators.outcomes import model_report
from tidemark.operators.panel import missing_sources, proxy_panel
from tidemark.operators.reconcile import align_sources, sources_seen
from tidemark.session import cached, checkpoint_to_shared_dir, run_concurrently
from tidemark.sources.csv_folder import CsvFolder
from tidemark.sources.inputs import create_local_dataframe
from tidemark.sources.store import OutputStore, SnapshotStore
from tidemark.sources.table import Table

log = logging.getLogger(__name__)


class MissingSourceError(RuntimeError):
    """Raised when a source has no data for any market, so a build would overwrite the published index with an empty one."""


def build_index(
    spark: SparkSession, store: str, output: str, settings: Settings = DEFAULT_SETTINGS
) -> OutputStore:
    """Overwrite the index in ``output`` with one built from the snapshots in ``store``.

    Models are written to ``loadings``. Markets with a missing source or too little history are skipped and
    listed in ``market_report``. With ``settings.csv``, the index is also written to the ``index_csv`` folder.
    :class:`MissingSourceError` is raised before anything is written.
    """
    output_store = OutputStore(spark, output)
    sinks = (
        [output_store.index, output_store.index_csv]
        if settings.csv
        else [output_store.index]
    )
    _publish(
        model.fit_lines(SnapshotStore(spark, store).lines(), settings),
        output_store,
        sinks,
        settings,
    )
    return output_store


def build_index_from_files(
    spark: SparkSession,
    raw: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    aliases: Mapping[str, str] | None = None,
) -> OutputStore:
    """Build the index from the CSV snapshots in ``raw`` and overwrite the CSV output. Undated lines are quarantined."""
    output_store = OutputStore(spark, output)
    with cached(parse_files(spark, raw, aliases)) as parsed_lines:
        output_store.rejected_lines.replace(csv_files.rejected_lines(parsed_lines))
        fitted_df = model.fit_lines(
            csv_files.filter_dated_lines(parsed_lines),
            settings,
            csv_files.file_precedence(),
        )
        _publish(fitted_df, output_store, [output_store.index_csv], settings)
    return output_store


def _publish(
    fitted_df: DataFrame,
    output_store: OutputStore,
    sinks: Sequence[Table | CsvFolder],
    settings: Settings,
) -> None:
    with cached(fitted_df) as markets:
        _require_every_source(markets)
        # Scoring emits each market's rows in date order, so no sort is needed before writing.
        index_df = model.score(
            markets.filter(model.has_enough_history(settings.lag_rows))
        )
        write_report = partial(
            output_store.model_report.replace, model_report(markets, settings.lag_rows)
        )
        run_concurrently(
            fitted_df.sparkSession,
            [*(partial(sink.replace, index_df) for sink in sinks), write_report],
        )
    log.info(
        "Published the index at %s; skipped markets are in %s.",
        sinks[0].path,
        output_store.model_report.path,
    )


def refit_and_publish(
    lines: DataFrame,
    affected_markets: DataFrame,
    output_store: OutputStore,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Upsert the index and models of the markets in ``lines`` from a single fit, leaving other markets unchanged.

    Existing rows for ``affected_markets`` are deleted even if there are no new rows to replace them.
    """

    def upsert(table: Table, df: DataFrame) -> None:
        table.compact()
        table.upsert(df, cleared=affected_markets)

    with cached(model.fit_lines(lines, settings)) as markets:
        markets.count()
        write_index = partial(
            upsert,
            output_store.index,
            model.score(markets.filter(model.has_enough_history(settings.lag_rows))),
        )
        write_report = partial(
            upsert, output_store.model_report, model_report(markets, settings.lag_rows)
        )
        run_concurrently(lines.sparkSession, [write_index, write_report])


def _require_every_source(coverage_df: DataFrame) -> None:
    (source_mask,) = coverage_df.selectExpr("coalesce(bit_or(sources), 0)").first()
    if missing := [source.name for source in SOURCES if not source_mask & source.bit]:
        raise MissingSourceError(
            f"No market has any data from: {', '.join(missing)}. Nothing was published."
        )


def build_panel(
    spark: SparkSession, store: str, output: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the proxy panel from ``store``. Markets excluded because of a missing source are reported in ``output``."""
    lines = SnapshotStore(spark, store).lines()
    report_table = OutputStore(spark, output).incomplete_markets
    # The panel is returned unevaluated, so the report needs a separate scan. That scan reads only the market ids.
    markets = (
        lines.groupBy("market_id")
        .agg(sources_seen())
        .select("market_id", missing_sources())
    )
    report_table.replace(markets.filter("missing_sources != ''"))
    log.info("Markets that lack a source are in %s.", report_table.path)
    return proxy_panel(align_sources(lines), settings.volatility_rows)


def build_pooled_index(
    spark: SparkSession, store: str, output: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the index from ``store`` with one model pooled across all markets, and write the model report to ``output``."""
    panel = proxy_panel(
        align_sources(SnapshotStore(spark, store).lines()), settings.volatility_rows
    )
    markets = checkpoint_to_shared_dir(
        model.with_moments(model.build_market_features(panel, settings.lag_rows))
    )
    pooled_model = pooled.fit_pool(markets)
    report_table = OutputStore(spark, output).pooled_loadings
    report_table.replace(
        create_local_dataframe(
            spark, pooled.build_pool_report(pooled_model), pooled.POOL_REPORT_SCHEMA
        )
    )
    log.info("The pooled model is in %s.", report_table.path)
    return pooled.score_pool(markets, pooled_model)
