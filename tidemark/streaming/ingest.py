"""Streaming queries that build snapshots from raw feed responses, CSV file writes and coin quotes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tidemark.catalog import (
    RUN_KEYS,
    DEFAULT_SETTINGS,
    MARKET,
    SEARCH,
    SOCIAL,
    Settings,
)
from tidemark.jobs.build import refit_and_publish
from tidemark.jobs.loaders import get_daily_loaders
from tidemark.operators import coins, csv_files, feeds
from tidemark.operators.ranking import first_row
from tidemark.operators.reconcile import of_source
from tidemark.operators.snapshots import get_complete_market_attempts
from tidemark.session import cached, run_concurrently
from tidemark.sources.inputs import (
    LINES_SCHEMA,
    filter_since_run_date,
    search_export_schema,
    union_all,
)
from tidemark.sources.store import OutputStore, Quarantine, SnapshotStore
from tidemark.sources.table import Table
from tidemark.streaming.journal import JournalBatch, Journal
from tidemark.streaming.runner import (
    AVAILABLE_NOW,
    MaterializedView,
    TriggerConfig,
    start_materialized_view,
    read_stream,
    start,
)

_FILE_KEY = ["source_name", *RUN_KEYS]
_LOG_KEY = ["source_name", "market_id"]


def ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULT_SETTINGS,
) -> MaterializedView:
    """Incrementally update the store's daily files from landed responses and exports.

    Each response body is parsed once, on arrival. An attempt can span multiple micro-batches, so every
    affected file is rebuilt from all its parts. If a late-arriving page invalidates a coin list,
    the file this stream built from it is rolled back to the previously stored version.
    """
    snapshots = SnapshotStore(spark, store)
    return MaterializedView(
        _start_ingest(landing, snapshots, f"{store}/ingest", pace, settings),
        snapshots.lines,
    )


def daily_update(
    spark: SparkSession,
    landing: str,
    store: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULT_SETTINGS,
) -> MaterializedView:
    """Ingest landed data and republish the index and models for the affected markets after each micro-batch.

    If nothing has been published yet, the first micro-batch builds every market in the store.
    """
    snapshots = SnapshotStore(spark, store)
    output_store = OutputStore(spark, output)

    def republish_markets(affected_keys: DataFrame) -> None:
        markets = affected_keys.select("market_id").distinct()
        is_published = (
            output_store.index.exists() and output_store.model_report.exists()
        )
        refit_and_publish(
            snapshots.lines_of(markets) if is_published else snapshots.lines(),
            markets,
            output_store,
            settings,
        )

    query = _start_ingest(
        landing, snapshots, f"{store}/daily_update", pace, settings, republish_markets
    )
    return MaterializedView(query, output_store.index.read)


def _start_ingest(
    landing: str,
    snapshots: SnapshotStore,
    location: str,
    pace: TriggerConfig,
    settings: Settings,
    after_save: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    spark = snapshots.spark
    journal = Journal(spark, location, _FILE_KEY, reduce=_deduplicate_and_drop_bodies)
    backup_table = Table(
        spark,
        f"{location}/_displaced",
        RUN_KEYS,
        f"{LINES_SCHEMA}, batch_no BIGINT",
        partition_by=RUN_KEYS,
    )

    def process_batch(landed: DataFrame, batch_no: int) -> None:
        snapshots.compact(for_lookups=True)
        batch = journal.record(
            landed.withColumn("batch_no", lit(batch_no).cast("long"))
        )
        files = [
            loader.lines(batch.history.filter(of_source(loader.source)))
            for loader in get_daily_loaders(settings)
        ]
        retracted, restored = _compute_retractions(
            batch, batch_no, snapshots, backup_table
        )
        run_concurrently(
            spark,
            [
                lambda: snapshots.save(union_all([*files, restored]), retracted),
                lambda: _quarantine_rejected_rows(
                    batch.new_rows, snapshots.quarantine, settings
                ),
            ],
        )
        if after_save:
            after_save(batch.touched)

    return start(
        _read_landing_stream(spark, landing, pace, settings),
        location,
        process_batch,
        pace,
    )


def _deduplicate_and_drop_bodies(landed: DataFrame) -> DataFrame:
    """Keep the earliest copy of each landed row and null out its body. Rejected bodies remain in quarantine.

    Superseded attempts must be retained, since a late-arriving page can still invalidate the selected one.
    """
    deduplicated = first_row(
        landed,
        [*_FILE_KEY, "fetched_at", "feed", "page_no", "chunk_no", "obs_date"],
        ["batch_no"],
    )
    return deduplicated.withColumns(
        {
            name: lit(None).cast("string")
            for name in {"body_text", "html"} & {*landed.columns}
        }
    )


def _compute_retractions(
    batch: JournalBatch, batch_no: int, snapshots: SnapshotStore, backup_table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of market files whose last valid attempt this batch invalidates, and the lines to restore.

    Before the stream first writes a file, its stored lines (or its absence) are recorded in ``backup_table``.
    A replayed batch keeps its original backups, since the store may already contain the stream's own output.
    """

    def get_complete_file_keys(rows: DataFrame) -> DataFrame:
        return get_complete_market_attempts(rows).select(
            lit(MARKET.name).alias("source_name"), *RUN_KEYS
        )

    affected_keys = batch.touched.filter(of_source(MARKET))
    previous_keys = get_complete_file_keys(
        batch.earlier_rows.filter(col("batch_no") < batch_no)
    )
    backup_table.compact(for_lookups=True)
    backups = backup_table.read(near=affected_keys)

    backed_up_keys = previous_keys.unionByName(
        backups.filter(col("batch_no") == batch_no).select(_FILE_KEY)
    )
    new_backups = affected_keys.join(backed_up_keys, _FILE_KEY, "left_anti").join(
        snapshots.lines_of(affected_keys), _FILE_KEY, "left"
    )
    backup_table.upsert(new_backups.withColumn("batch_no", lit(batch_no).cast("long")))

    retracted = previous_keys.join(
        get_complete_file_keys(batch.history), _FILE_KEY, "left_anti"
    )
    return retracted, backups.filter("line_no IS NOT NULL").join(
        retracted, _FILE_KEY, "left_semi"
    ).drop("batch_no")


def _read_landing_stream(
    spark: SparkSession, landing: str, pace: TriggerConfig, settings: Settings
) -> DataFrame:
    """Union the validated rows of all landing tables into one stream, tagging each with its ``source_name``."""

    def read_table(table: str, schema: str | None = None) -> DataFrame:
        return filter_since_run_date(
            read_stream(spark, landing, table, pace, schema), settings.since
        )

    responses = feeds.validate_responses(read_table("feed_payloads"), feeds.DAILY_FEEDS)
    landed = responses.withColumn("source_name", feeds.source_of_feed())
    if settings.use_post_counts:
        pages = feeds.validate_pages(read_table("chart_pages"))
        landed = landed.filter(~feeds.is_from(feeds.FEAR_GREED))
        landed = landed.unionByName(
            pages.withColumn("source_name", lit(SOCIAL.name)), allowMissingColumns=True
        )
    exports = read_table(
        "search_exports", search_export_schema(spark, landing, settings.keyword)
    ).filter("NOT is_backfill")
    return landed.unionByName(
        exports.withColumn("source_name", lit(SEARCH.name)), allowMissingColumns=True
    )


def _quarantine_rejected_rows(
    landed: DataFrame, quarantine: Quarantine, settings: Settings
) -> None:
    quarantine.responses.upsert(
        feeds.rejected_responses(landed.filter("feed IS NOT NULL"))
    )
    if settings.use_post_counts:
        quarantine.pages.upsert(feeds.get_rejected_pages(landed.filter("feed IS NULL")))


def snapshot_files(
    spark: SparkSession, landing: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> MaterializedView:
    """Maintain one deduplicated CSV line per market, source and date as files are added or rewritten.

    Rewriting a file retracts its old lines, so another file may take precedence for a date. All dates
    for an affected market and source are therefore recomputed, but only changed rows are written.
    """
    output_store = OutputStore(spark, output)
    table = output_store.file_lines
    journal = Journal(spark, table.path, _LOG_KEY, reduce=csv_files.of_latest_writes)

    def process_batch(parsed: DataFrame) -> None:
        output_store.rejected_lines.compact()
        batch = journal.record(parsed)
        lines = csv_files.filter_dated_lines(csv_files.of_latest_writes(batch.history))
        run_concurrently(
            spark,
            [
                lambda: _write_changes(
                    table, csv_files.deduplicate_file_lines(lines), batch.touched
                ),
                lambda: output_store.rejected_lines.upsert(
                    csv_files.rejected_lines(batch.new_rows)
                ),
            ],
        )

    writes = csv_files.filter_snapshot_writes(
        read_stream(spark, landing, "snapshot_files", pace)
    )
    return start_materialized_view(
        table, csv_files.parse_lines(writes), process_batch, pace
    )


def _write_changes(table: Table, rows: DataFrame, scopes: DataFrame) -> None:
    """Replace the table's contents for ``scopes`` with ``rows`` (one per key), writing only the differences."""
    if not table.exists():
        table.upsert(rows)
        return
    existing = table.read(near=scopes).join(scopes, scopes.columns, "left_semi")
    key = list(table.key)
    row = struct(*rows.columns)
    joined = rows.select(*key, row.alias("new")).join(
        existing.select(*key, row.alias("old")), key, "full"
    )
    with cached(joined.filter("NOT new <=> old")) as changes:
        table.upsert(
            changes.filter("new IS NOT NULL").select("new.*"),
            cleared=changes.filter("new IS NULL"),
        )


def cap_weighted(
    spark: SparkSession,
    landing: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULT_SETTINGS,
) -> MaterializedView:
    """Maintain each market's daily cap-weighted price.

    A correction can move any coin into the top ``n``, so affected days are re-ranked from all their quotes.
    """
    table = OutputStore(spark, output).cap_index
    journal = Journal(spark, table.path, RUN_KEYS, reduce=coins.day_quotes)

    def process_batch(new_quotes: DataFrame) -> None:
        batch = journal.record(new_quotes)
        table.upsert(
            coins.cap_weighted_index(batch.history, settings.top_coins),
            cleared=batch.touched,
        )

    quotes = filter_since_run_date(
        read_stream(spark, landing, "coin_quotes", pace), settings.since
    )
    return start_materialized_view(table, quotes.drop("symbol"), process_batch, pace)
