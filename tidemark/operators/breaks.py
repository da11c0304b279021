"""Detect level shifts in stored series that are caused by a change of source or scale.

A ``scale`` is a group of lines known to be measured consistently: a backfill, all daily files
together or, for search interest, each file and each chunk. At a scale boundary (a seam) in the
reconciled series, overlapping dates isolate the jump from real movement. Elsewhere, a break is a
step that far exceeds the series' usual noise and persists, which distinguishes it from a spike.
All calculations use the logarithms of positive values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    exp,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    ln,
    min_by,
    percentile,
    signum,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from tidemark.catalog import MARKET_KEYS, SEARCH, SOURCE_BY_MEASURE, STORED_PROXIES
from tidemark.functions.columns import lookup
from tidemark.functions.numbers import finite_doubles, zero_if_null
from tidemark.functions.series import SeriesWindow
from tidemark.operators.ranking import first_row
from tidemark.operators.reconcile import (
    align_sources,
    by_proxy,
    line_precedence,
    of_source,
)
from tidemark.operators.rescale import stored_chunk_no

BY_SERIES = ("market_id", "proxy")

# The ratio of a normal distribution's standard deviation to its median absolute deviation.
MAD_TO_STD = 1.4826


@dataclass(frozen=True)
class BreakRules:
    """Size and significance thresholds for break detection.

    Attributes:
        min_factor: the smallest level shift to report, as a ratio.
        seam_score: the minimum jump at a known scale boundary, in standard errors.
        step_score: the minimum jump anywhere else, in standard errors.
        lasting_rows: the number of rows on each side of such a step used to check that it persists.
        lasting_share: the fraction of the step that must separate all rows before it from all rows after it.
        min_noise: the lower bound on a series' noise estimate, as a log ratio.
    """

    min_factor: float = 1.1
    seam_score: float = 4.0
    step_score: float = 6.0
    lasting_rows: int = 5
    lasting_share: float = 2 / 3
    min_noise: float = 0.01


def level_breaks(lines: DataFrame, rules: BreakRules | None = None) -> DataFrame:
    """Return one row per break. Multiplying the values before ``break_date`` by ``jump_factor`` removes the break.

    ``cause`` is 'backfill_seam', 'search_rescaled' or 'unexplained'. ``method`` indicates whether the
    factor is estimated from 'overlap' dates or from the 'step' itself. A seam that is significant in one
    measure of a source also counts for its other measures, since they come from the same files.
    """
    rules = rules or BreakRules()
    values = _get_values_per_scale(lines)
    reconciled = first_row(values, (*BY_SERIES, "obs_date"), ["precedence"])
    is_seam = col("is_seam")
    seam_score = F.max(when(is_seam, col("score"))).over(
        Window.partitionBy("market_id", "source_name", "obs_date")
    )
    cause = (
        when(~is_seam, "unexplained")
        .when(of_source(SEARCH), "search_rescaled")
        .otherwise("backfill_seam")
    )
    return (
        _estimate_jumps(
            _find_break_candidates(reconciled, rules),
            _compute_overlap_stats(values),
            rules,
        )
        .withColumn(
            "source_name",
            lookup(
                "proxy",
                {proxy: SOURCE_BY_MEASURE[proxy].name for proxy in STORED_PROXIES},
            ),
        )
        .withColumn("is_clear", ~is_seam | (seam_score >= rules.seam_score))
        .filter(col("is_clear") & (F.abs("jump") >= math.log(rules.min_factor)))
        .select(
            "market_id",
            "source_name",
            "proxy",
            col("obs_date").alias("break_date"),
            "previous_date",
            cause.alias("cause"),
            when(isnull("overlap_days"), "step").otherwise("overlap").alias("method"),
            zero_if_null("overlap_days").alias("overlap_days"),
            exp("jump").alias("jump_factor"),
            "score",
        )
        .transform(finite_doubles)
    )


def remove_scale_breaks(lines: DataFrame, min_unit_factor: float = 10.0) -> DataFrame:
    """Align the sources and rescale every stored proxy to the scale of its latest values.

    Seams (between backfill and daily files, or between search files and chunks) are corrected, however small, if the
    jump is at least twice its standard error. Any other break may be a real event, so it is corrected only if the level
    changes by a factor of ``min_unit_factor`` or more.
    """
    breaks = level_breaks(lines, BreakRules(min_factor=1.0, seam_score=2.0))
    log_jump = ln("jump_factor")
    scale_breaks = breaks.filter(
        (col("cause") != "unexplained") | (F.abs(log_jump) >= math.log(min_unit_factor))
    )
    jumps = scale_breaks.groupBy("market_id", col("break_date").alias("obs_date")).agg(
        *(
            F.sum(when(col("proxy") == proxy, log_jump)).alias(f"{proxy}_jump")
            for proxy in STORED_PROXIES
        )
    )
    later_rows = SeriesWindow(MARKET_KEYS, [desc("obs_date")]).window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    rescaled = (
        col(proxy) * exp(zero_if_null(F.sum(f"{proxy}_jump").over(later_rows)))
        for proxy in STORED_PROXIES
    )
    aligned = align_sources(lines)
    joined = aligned.join(jumps, ["market_id", "obs_date"], "left")
    return finite_doubles(
        joined.withColumns(dict(zip(STORED_PROXIES, rescaled))).select(aligned.columns)
    )


def _get_values_per_scale(lines: DataFrame) -> DataFrame:
    """Return the log value of the highest-precedence line per series, scale and date, partitioned by market.

    The number of scales and dates per series is bounded by the number of calendar days.
    """
    # A scale's id is the precedence of a virtual line in its file: line 0, or the line numbered after its chunk.
    file_id = col("precedence") - col("line_no")
    scale_id = (
        when(of_source(SEARCH), file_id + stored_chunk_no())
        .when(col("is_backfill"), file_id)
        .otherwise(0)
    )
    return (
        lines.withColumn("precedence", line_precedence())
        .withColumn("scale", scale_id)
        .transform(by_proxy)
        # A downstream join would push this filter to one side only, preventing shuffle reuse between the two sides.
        .filter("market_id IS NOT NULL AND proxy IS NOT NULL")
        .groupBy(*BY_SERIES, "scale", "obs_date")
        .agg(
            ln(min_by("value", "precedence")).alias("level"),
            F.min("precedence").alias("precedence"),
        )
        .repartition("market_id")
    )


def _find_break_candidates(reconciled: DataFrame, rules: BreakRules) -> DataFrame:
    """Find the dates where the reconciled series changes scale or makes an unusually large, persistent step."""
    window = SeriesWindow(BY_SERIES)
    step_size = F.abs("step")
    before = window.before(rules.lasting_rows)
    after = window.onward(rules.lasting_rows)
    # The margin by which all values from this row onward stay above or below the preceding values.
    upward_margin = F.min("level").over(after) - F.max("level").over(before)
    downward_margin = F.min("level").over(before) - F.max("level").over(after)
    has_full_windows = (
        count("*").over(before) + count("*").over(after) == 2 * rules.lasting_rows
    )
    noise = greatest(
        MAD_TO_STD * percentile(step_size, 0.5).over(window.whole), lit(rules.min_noise)
    )
    # Expected drift grows with the square root of the gap between observations, as in a random walk.
    drift = sqrt(greatest(col("days") / avg("days").over(window.whole), lit(1.0)))
    is_outlier = step_size >= rules.step_score * col("step_error")
    is_persistent = col("clearance") >= rules.lasting_share * step_size
    return (
        reconciled.filter("level IS NOT NULL")
        .withColumns(
            {
                "previous_date": window.lag("obs_date"),
                "previous_scale": window.lag("scale"),
                "step": window.difference("level"),
                "clearance": when(
                    has_full_windows, greatest(upward_margin, downward_margin)
                ),
            }
        )
        .filter("previous_date IS NOT NULL")
        .withColumns(
            {
                "is_seam": expr("scale != previous_scale"),
                "days": datediff("obs_date", "previous_date"),
            }
        )
        .withColumns({"noise": noise, "drift": drift})
        .withColumn("step_error", col("noise") * col("drift"))
        .filter(col("is_seam") | (is_outlier & is_persistent))
    )


def _compute_overlap_stats(values: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of the log ratio for pairs of ``scales`` on their overlapping dates.

    ``log_ratio`` is the second scale relative to the first. Each value is compared with at most two others on the same
    date: the highest-precedence value and the one ranked immediately before it.
    """
    same_date = SeriesWindow((*BY_SERIES, "obs_date"), ["precedence"])
    value = struct("scale", "level")
    log_ratio = (col("level") - col("other.level")) * signum(
        col("scale") - col("other.scale")
    )
    return (
        values.withColumns(
            {
                "ahead": same_date.lag(value),
                "winner": first(value).over(same_date.so_far),
            }
        )
        .filter("ahead IS NOT NULL")
        .withColumn("other", explode(array_distinct(array("ahead", "winner"))))
        .filter(log_ratio.isNotNull())
        .groupBy(*BY_SERIES, sort_array(array("other.scale", "scale")).alias("scales"))
        .agg(
            avg(log_ratio).alias("log_ratio"),
            stddev_samp(log_ratio).alias("overlap_std"),
            count("*").alias("overlap_days"),
        )
    )


def _estimate_jumps(
    candidates: DataFrame, overlaps: DataFrame, rules: BreakRules
) -> DataFrame:
    """Add each candidate's log ``jump``, from the overlap if there is one, and its ``score`` in standard errors."""
    overlap_jump = col("log_ratio") * signum(col("scale") - col("previous_scale"))
    # The standard deviation is unreliable with fewer than three overlapping dates, so fall back to the series' noise.
    overlap_std = when(col("overlap_days") < 3, col("noise")).otherwise(
        col("overlap_std")
    )
    overlap_error = greatest(overlap_std, lit(rules.min_noise)) / sqrt("overlap_days")
    return (
        candidates.withColumn("scales", sort_array(array("previous_scale", "scale")))
        .join(overlaps, [*BY_SERIES, "scales"], "left")
        .withColumn("jump", coalesce(overlap_jump, "step"))
        .withColumn("score", F.abs("jump") / coalesce(overlap_error, "step_error"))
    )
