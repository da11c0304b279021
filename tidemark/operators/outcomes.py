"""Per-market status reports for daily ingestion runs and index builds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    bit_count,
    bit_or,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
    when,
)

from tidemark.catalog import (
    MARKET_KEYS,
    RUN_KEYS,
    LAG_ROWS,
    MARKET,
    SEARCH,
    SOURCES,
    VOLATILITY_ROWS,
)
from tidemark.functions.columns import record
from tidemark.functions.numbers import zero_if_null
from tidemark.functions.series import SeriesWindow
from tidemark.operators import model
from tidemark.operators.feeds import source_of_feed
from tidemark.operators.reconcile import has_source


def daily_run_report(
    responses: DataFrame, exports: DataFrame, saved_lines: DataFrame
) -> DataFrame:
    """Report the attempt count, saved row count and outcome per market, run date and source.

    The outcome is 'saved', 'absent' (no attempt), 'empty' (a successful response with no data) or 'failed'.
    """
    source_stats = record(
        attempts=count_distinct("fetched_at"),
        rows_saved=count("line_no"),
        answered=bool_or("answered"),
    )
    source_entry = when(isnotnull("source_name"), struct("source_name", "tally"))
    outcome = (
        when(col("tally.rows_saved") > 0, "saved")
        .when(isnull("tally"), "absent")
        .when(col("tally.answered"), "empty")
        .otherwise("failed")
    )
    return (
        _get_daily_attempts(responses, exports)
        .unionByName(
            saved_lines.select(*RUN_KEYS, "source_name", "line_no"),
            allowMissingColumns=True,
        )
        .groupBy(*RUN_KEYS, "source_name")
        .agg(source_stats.alias("tally"))
        .groupBy(*RUN_KEYS)
        .agg(map_from_entries(collect_list(source_entry)).alias("tallies"))
        .withColumn("source_name", explode(lit([source.name for source in SOURCES])))
        .withColumn("tally", try_element_at("tallies", "source_name"))
        .select(
            *RUN_KEYS,
            "source_name",
            zero_if_null("tally.attempts").alias("attempts"),
            zero_if_null("tally.rows_saved").alias("rows_saved"),
            outcome.alias("outcome"),
        )
    )


def _get_daily_attempts(responses: DataFrame, exports: DataFrame) -> DataFrame:
    """Return all landed daily rows with their source. Only social and search feeds can be ``answered`` with no data."""
    columns = (*RUN_KEYS, "fetched_at", "source_name", "answered")
    response_attempts = responses.withColumns(
        {"source_name": source_of_feed(), "answered": isnotnull("scores")}
    )
    export_attempts = exports.withColumns(
        {"source_name": lit(SEARCH.name), "answered": lit(True)}
    )
    return response_attempts.select(*columns).unionByName(
        export_attempts.filter("NOT is_backfill").select(*columns)
    )


def summarize_run(
    existing_lines: DataFrame, saved_lines: DataFrame, index: DataFrame
) -> DataFrame:
    """Summarize a run per stored market: daily files added or replaced, lines saved, index size and latest sentiment."""
    file_keys = ("market_id", "source_name", "is_backfill", "run_date")
    lines = existing_lines.select(*file_keys, lit(False).alias("is_saved")).union(
        saved_lines.select(*file_keys, lit(True))
    )
    files = lines.groupBy(*file_keys).agg(
        count_if("is_saved").alias("lines"), bool_and("is_saved").alias("is_new")
    )
    write_stats = files.groupBy("market_id").agg(
        count_if("is_new").alias("files_added"),
        count_if(expr("lines > 0 AND NOT is_new")).alias("files_replaced"),
        F.sum("lines").alias("lines_saved"),
    )
    index_stats = index.groupBy("market_id").agg(
        count("*").alias("index_rows"),
        F.max("obs_date").alias("last_date"),
        max_by("sentiment", "obs_date").alias("last_sentiment"),
    )
    return write_stats.join(index_stats, "market_id", "left").fillna(
        0, subset=["index_rows"]
    )


def model_report(markets: DataFrame, lag_rows: int = LAG_ROWS) -> DataFrame:
    """Report the build outcome per fitted market and proxy. Model columns are null unless the outcome is 'built'."""
    panel_stats = {
        "panel_rows": zero_if_null(array_size("days")).cast("long"),
        "last_date": array_max("days.obs_date"),
    }
    markets = markets.withColumns(panel_stats).withColumn(
        "outcome", _build_outcome(col("missing_sources") == "", lag_rows)
    )
    metadata_cols = ("market_id", "proxy", "missing_sources", "outcome", *panel_stats)
    report = model.loadings(markets, *metadata_cols[2:])
    is_built = col("outcome") == "built"
    return report.withColumns(
        {
            name: when(is_built, col(name))
            for name in report.columns
            if name not in metadata_cols
        }
    )


def build_report(
    markets: DataFrame,
    aligned: DataFrame,
    window_rows: int = VOLATILITY_ROWS,
    lag_rows: int = LAG_ROWS,
) -> DataFrame:
    """Report the panel size of each listed or stored market and whether an index can be built from it."""
    is_market_date = has_source(MARKET)
    # Sort dates without a market row first so that they leave no gaps in the rolling price window.
    rolling_window = SeriesWindow(MARKET_KEYS, [is_market_date, "obs_date"]).last(
        window_rows
    )
    market_stats = (
        aligned.withColumn(
            "panel_date",
            when(
                count("price_index").over(rolling_window) == window_rows,
                col("obs_date"),
            ),
        )
        .groupBy("market_id")
        .agg(
            bit_count(bit_or("sources")).alias("sources_present"),
            count_if(is_market_date).alias("market_dates"),
            record(
                rows=count("panel_date"),
                first=F.min("panel_date"),
                last=F.max("panel_date"),
            ).alias("panel"),
        )
    )
    has_all_sources = col("sources_present") == len(SOURCES)
    return (
        markets.join(
            market_stats.withColumn("panel", when(has_all_sources, col("panel"))),
            "market_id",
            "full",
        )
        .select(
            "market_id",
            "market_name",
            zero_if_null("sources_present").alias("sources_present"),
            zero_if_null("market_dates").alias("market_dates"),
            zero_if_null("panel.rows").alias("panel_rows"),
            col("panel.first").alias("first_date"),
            col("panel.last").alias("last_date"),
        )
        .withColumn("outcome", _build_outcome(has_all_sources, lag_rows))
    )


def _build_outcome(has_all_sources: Column, lag_rows: int) -> Column:
    """Return 'built', or the reason a market is skipped: 'missing_source' or 'too_short' (too few ``panel_rows``)."""
    is_too_short = col("panel_rows") <= lag_rows
    return (
        when(~has_all_sources, "missing_source")
        .when(is_too_short, "too_short")
        .otherwise("built")
    )
