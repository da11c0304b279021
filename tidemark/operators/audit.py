"""Audit reports on the stored source data and the panel built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    flatten,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    when,
)

from tidemark.catalog import SOURCE_DATE_KEYS, MARKET, SOURCES, STORED_PROXIES
from tidemark.functions.columns import record
from tidemark.functions.numbers import zero_if_null
from tidemark.functions.series import SeriesWindow
from tidemark.operators.panel import FORWARD_FILLED_PROXY, MARKET_DATES
from tidemark.operators.reconcile import (
    LINE_POSITION,
    by_proxy,
    has_source,
    line_precedence,
)

BY_LOG = ("source_name", "market_id")
FILE_ORDER = ("is_backfill", "run_date")


def source_row_counts(lines: DataFrame) -> DataFrame:
    """Count stored rows, distinct rows, files and dates per source and market.

    Files and dates are counted with ``collect_set`` because each ``count_distinct`` would replicate every row.
    The set sizes are bounded by the number of calendar days.
    """
    is_daily = ~col("is_backfill")
    dates = array_distinct(flatten(collect_list("dates")))
    daily_date_count = zero_if_null(F.sum(when(is_daily, size("dates"))))
    return (
        lines.groupBy(*SOURCE_DATE_KEYS, *LINE_POSITION)
        .agg(count("*").alias("copies"))
        .groupBy("market_id", "source_name", "is_backfill")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("lines"),
            collect_set("run_date").alias("runs"),
            collect_set("obs_date").alias("dates"),
        )
        .groupBy(*BY_LOG)
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.sum("lines").alias("distinct_rows"),
            F.sum(size("runs")).alias("file_count"),
            size(dates).cast("long").alias("date_count"),
            (size(dates) - daily_date_count).alias("backfill_only_dates"),
            array_min(dates).alias("first_date"),
            array_max(dates).alias("last_date"),
            F.max(when(is_daily, array_max("runs"))).alias("last_daily_run"),
        )
    )


def rank_files(lines: DataFrame) -> DataFrame:
    """Rank each source's files by precedence, counting the dates each file contains and those where it ranks first.

    A file that never ranks first has no effect on the index. The number of files and dates per source and market is
    bounded by the number of calendar days.
    """
    return (
        lines.select(*SOURCE_DATE_KEYS, *FILE_ORDER)
        .distinct()
        .repartition(*BY_LOG)
        .withColumn(
            "wins", SeriesWindow(SOURCE_DATE_KEYS, FILE_ORDER).row_number() == 1
        )
        .groupBy(*BY_LOG, *FILE_ORDER)
        .agg(count("*").alias("dates_held"), count_if("wins").alias("dates_won"))
        .withColumn("file_rank", SeriesWindow(BY_LOG, FILE_ORDER).row_number())
    )


def snapshot_conflicts(lines: DataFrame) -> DataFrame:
    """Find dates with conflicting values for a proxy and report the value kept. Null counts as a distinct value."""
    keys = ("market_id", "obs_date", "proxy")
    return (
        by_proxy(lines)
        .select(*keys, "value", line_precedence().alias("precedence"))
        .distinct()
        .groupBy(*keys, "value")
        .agg(count("*").alias("lines"), F.min("precedence").alias("precedence"))
        .groupBy(*keys)
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("value_count"),
            min_by("value", "precedence").alias("kept_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter("value_count > 1")
    )


def source_gaps(aligned: DataFrame) -> DataFrame:
    """Find runs of missing calendar days within each source's date range and count the market dates in each gap."""
    is_market_date = has_source(MARKET).cast("int")
    present_sources = array(
        *(when(has_source(source), source.name) for source in SOURCES)
    )
    window = SeriesWindow(BY_LOG)
    gap_days = datediff("obs_date", "previous_date") - 1
    return (
        aligned.withColumn(
            "market_dates", F.sum(is_market_date).over(MARKET_DATES.so_far)
        )
        .withColumn("source_name", explode(present_sources))
        .filter("source_name IS NOT NULL")
        .withColumns(
            {
                "previous_date": window.lag("obs_date"),
                "dates_since": window.difference("market_dates"),
            }
        )
        .filter(gap_days > 0)
        .select(
            *BY_LOG,
            date_add("previous_date", 1).alias("gap_start"),
            date_sub("obs_date", 1).alias("gap_end"),
            gap_days.alias("gap_days"),
            (col("dates_since") - is_market_date).alias("market_dates_hit"),
        )
    )


def audit_panel_fills(raw_panel: DataFrame) -> DataFrame:
    """Count observed, forward-filled and zero-filled panel rows per market and stored proxy."""
    row_no = col("row_no")

    def get_last_observed_row(proxy: str) -> Column:
        return MARKET_DATES.forward_fill(when(isnotnull(proxy), row_no))

    def summarize_fills(proxy: str) -> Column:
        ffill_count = (
            count_if(isnull(proxy) & isnotnull(f"{proxy}_seen"))
            if proxy == FORWARD_FILLED_PROXY
            else lit(0)
        )
        return record(
            proxy=lit(proxy),
            observed_rows=count(proxy),
            carried_rows=ffill_count.cast("long"),
            zeroed_rows=count_if(isnull(proxy)) - ffill_count,
            longest_filled_run=F.max(row_no - zero_if_null(f"{proxy}_seen")).cast(
                "long"
            ),
            last_observed=F.max(when(isnotnull(proxy), col("obs_date"))),
        )

    return (
        raw_panel.withColumn("row_no", MARKET_DATES.row_number())
        .withColumns(
            {f"{proxy}_seen": get_last_observed_row(proxy) for proxy in STORED_PROXIES}
        )
        .groupBy("market_id")
        .agg(array(*map(summarize_fills, STORED_PROXIES)).alias("proxies"))
        .select("market_id", inline_outer("proxies"))
    )
