"""Convert values recorded on different scales to a common scale.

Backfilled prices track a different basket from daily prices, and each search export is normalized to
its own peak of 100. Where two series overlap, the ratio of their values gives the conversion factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    dense_rank,
    desc,
    exp,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    ln,
    max_by,
    median,
    min_by,
    product,
    struct,
    try_divide,
    when,
)

from tidemark.catalog import (
    ATTEMPT_KEYS,
    MARKET_KEYS,
    RUN_KEYS,
    DEFAULT_SETTINGS,
    MARKET,
    SEARCH,
)
from tidemark.functions.columns import quote_identifier
from tidemark.functions.numbers import finite_doubles, floor_divide
from tidemark.functions.series import SeriesWindow
from tidemark.operators.histories import CHUNK_DAYS, search_history
from tidemark.operators.panel import MARKET_DATES
from tidemark.operators.ranking import first_by
from tidemark.operators.reconcile import line_precedence, of_source

_FILES = SeriesWindow(MARKET_KEYS, ["file_no"])
_NEWEST_CHUNK_FIRST = SeriesWindow(MARKET_KEYS, ["chunk_no"])


def stored_chunk_no() -> Column:
    """Derive a stored search line's chunk number. Backfills are fetched in windows counting back from the run date."""
    age_days = greatest(datediff("run_date", "obs_date"), lit(0))
    return when(col("is_backfill"), floor_divide(age_days, CHUNK_DAYS) + 1).otherwise(1)


def splice_market_history(lines: DataFrame) -> DataFrame:
    """Rescale backfilled prices to match the daily prices on the first date where both are positive."""
    is_backfill = col("is_backfill")
    daily_price = col("daily_price")
    backfill_price = col("backfill_price")
    overlap_date = when((daily_price > 0) & (backfill_price > 0), col("obs_date"))
    splice_factor = min_by(try_divide(daily_price, backfill_price), overlap_date).over(
        MARKET_DATES.whole
    )
    return (
        lines.filter(of_source(MARKET))
        .groupBy("market_id", "obs_date")
        .agg(
            min_by("price_index", when(~is_backfill, line_precedence())).alias(
                "daily_price"
            ),
            min_by("price_index", when(is_backfill, line_precedence())).alias(
                "backfill_price"
            ),
            bool_and(is_backfill).alias("is_backfill"),
        )
        .select(
            "market_id",
            "obs_date",
            is_backfill,
            when(is_backfill, backfill_price)
            .otherwise(daily_price)
            .alias("price_index"),
            F.min(overlap_date).over(MARKET_DATES.whole).alias("seam_date"),
            coalesce(splice_factor, lit(1.0)).alias("splice_factor"),
        )
        .withColumn(
            "spliced_price",
            col("price_index") * when(is_backfill, col("splice_factor")).otherwise(1.0),
        )
        .transform(finite_doubles)
    )


def chain_search_windows(lines: DataFrame) -> DataFrame:
    """Chain-link each file's search interest to the previous file. A file with no usable overlap starts a new chain."""
    chain_window = SeriesWindow(("market_id", "chain_no"), ["file_no"])
    return (
        _compute_file_links(_get_search_file_values(lines))
        .withColumn(
            "chain_no", count_if(isnull("link")).over(_FILES.so_far).cast("int")
        )
        .withColumn(
            "scale_factor",
            product(coalesce("link", lit(1.0))).over(chain_window.so_far),
        )
        .select("*", inline("won"))
        .withColumn("chained_interest", col("search_interest") * col("scale_factor"))
        .select("market_id", "obs_date", "chain_no", "scale_factor", "chained_interest")
        .transform(finite_doubles)
    )


def _get_search_file_values(lines: DataFrame) -> DataFrame:
    """Return one value per stored search file and date. The date range bounds a market's file and date counts."""
    keys = ("market_id", "is_backfill", "run_date", "obs_date")
    return first_by(
        lines.filter(of_source(SEARCH)), keys, "line_no", ["search_interest"]
    )


def _compute_file_links(file_values: DataFrame) -> DataFrame:
    """Compute each file's ``link`` factor to the previous file (backfills first) and its deduplicated rows (``won``)."""
    file_no = col("file_no")
    interest = col("search_interest")
    date_window = SeriesWindow(("market_id", "obs_date"), ["file_no"])
    overlaps_previous = (date_window.lag(file_no) == file_no - 1) & interest.isNotNull()
    current_sum = F.sum(when(isnotnull("previous"), interest))
    previous_sum = F.sum("previous")
    return (
        file_values.withColumn(
            "file_no",
            dense_rank().over(
                SeriesWindow(MARKET_KEYS, [desc("is_backfill"), "run_date"]).window
            ),
        )
        .withColumns(
            {
                "previous": when(overlaps_previous, date_window.lag(interest)),
                "wins": file_no
                == min_by(file_no, struct("is_backfill", "run_date")).over(
                    date_window.whole
                ),
            }
        )
        .groupBy("market_id", "file_no")
        .agg(
            when(
                (current_sum > 0) & (previous_sum > 0),
                try_divide(previous_sum, current_sum),
            ).alias("link"),
            collect_list(when(col("wins"), struct("obs_date", interest))).alias("won"),
        )
    )


def align_search_chunks(
    exports: DataFrame,
    lines: DataFrame,
    keyword: str = DEFAULT_SETTINGS.keyword,
    days: int = DEFAULT_SETTINGS.history_days,
) -> DataFrame:
    """Rescale the chunks of each market's search history to a common scale with an overall peak of 100.

    Each chunk is aligned to the next newer one, and ``evidence`` records the method:

    - 'anchor': this is the newest chunk.
    - 'overlap': another series overlaps both chunks. It can be the chunk's own rows that were excluded
      from the history, another export or a stored file.
    - 'continuity': no series overlaps both, so the values on either side of the boundary are assumed equal.
    - 'none': one of the two chunks has no positive value, so their relative scale is unchanged.
    """
    history = search_history(exports, keyword, days)
    links = _compute_chunk_links(history, _get_search_series(exports, lines, keyword))
    log_scale = F.sum(coalesce("by_overlap", "at_border", lit(0.0))).over(
        _NEWEST_CHUNK_FIRST.so_far
    )
    overall_peak = F.max(col("peak") * col("scale")).over(_NEWEST_CHUNK_FIRST.whole)
    alignment_method = (
        when(isnull("newer_chunk"), "anchor")
        .when(isnotnull("by_overlap"), "overlap")
        .when(isnotnull("at_border"), "continuity")
        .otherwise("none")
    )
    aligned_interest = col("search_interest") * col("scale_factor")
    return (
        _chunks(history)
        .join(links, ["market_id", "chunk_no", "newer_chunk"], "left")
        .withColumns({"scale": exp(log_scale), "evidence": alignment_method})
        .withColumn(
            "scale_factor",
            coalesce(try_divide(100 * col("scale"), overall_peak), lit(1.0)),
        )
        .select("*", inline("days"))
        # Clamp to 100, since floating-point rounding can push the peak slightly above it.
        .withColumn(
            "aligned_interest",
            when(aligned_interest > 100, 100.0).otherwise(aligned_interest),
        )
        .select(
            *RUN_KEYS,
            "obs_date",
            "chunk_no",
            "search_interest",
            "scale_factor",
            "aligned_interest",
            "evidence",
        )
    )


def _chunks(history: DataFrame) -> DataFrame:
    """Return one row per chunk with its ``days`` and the log factor that matches it to ``newer_chunk`` at the boundary."""
    interest = col("search_interest")
    positive_date = when(interest > 0, col("obs_date"))
    return (
        history.groupBy(*RUN_KEYS, "chunk_no")
        .agg(
            min_by(interest, positive_date).alias("opening"),
            max_by(interest, positive_date).alias("closing"),
            F.max(when(interest > 0, interest)).alias("peak"),
            collect_list(struct("obs_date", interest)).alias("days"),
        )
        .withColumns(
            {
                "newer_chunk": _NEWEST_CHUNK_FIRST.lag("chunk_no"),
                "at_border": ln(_NEWEST_CHUNK_FIRST.lag("opening") / col("closing")),
            }
        )
    )


def _get_search_series(exports: DataFrame, lines: DataFrame, keyword: str) -> DataFrame:
    """Return positive exported and stored search values, with a ``series`` key for each independently scaled segment."""
    value = col(quote_identifier(keyword)).cast("double").alias("value")
    exported = exports.select(
        *ATTEMPT_KEYS, "is_backfill", "chunk_no", "obs_date", value
    ).distinct()
    stored = _get_search_file_values(lines).withColumns(
        {"chunk_no": stored_chunk_no(), "value": col("search_interest")}
    )
    return (
        exported.unionByName(stored, allowMissingColumns=True)
        .filter("value > 0")
        .withColumn(
            "series", struct("is_backfill", "run_date", "fetched_at", "chunk_no")
        )
        .select("market_id", "obs_date", "series", "value")
    )


def _compute_chunk_links(history: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the log factor that converts a chunk to a newer chunk's scale, averaged over series overlapping both.

    Each series is weighted by the precision of its estimate, which is limited by the smaller of its two overlaps.
    """
    series_window = SeriesWindow(("market_id", "series"), ["chunk_no"])
    log_ratio = ln(col("value") / col("search_interest"))
    return (
        series.join(history.filter("search_interest > 0"), ["market_id", "obs_date"])
        .groupBy("market_id", "series", "chunk_no")
        .agg(median(log_ratio).alias("log_ratio"), count("*").alias("dates"))
        .withColumns(
            {
                "newer_chunk": series_window.lag("chunk_no"),
                "link": series_window.difference("log_ratio"),
                "weight": 1 / (1 / col("dates") + 1 / series_window.lag("dates")),
            }
        )
        .filter("newer_chunk IS NOT NULL")
        .groupBy("market_id", "chunk_no", "newer_chunk")
        .agg(expr("sum(link * weight) / sum(weight)").alias("by_overlap"))
    )
