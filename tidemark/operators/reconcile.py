"""Deduplicate overlapping snapshot lines into one row per date.

The first line is kept in full, including nulls. Daily files take precedence over the backfill, then the
earliest run date, then the lowest line number. Later revisions never overwrite the first recorded values.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    expr,
    inline,
    inline_outer,
    lit,
    min_by,
    struct,
    when,
)

from tidemark.catalog import (
    SOURCE_DATE_KEYS,
    MARKET,
    MEASURES,
    SOURCE_BY_MEASURE,
    SOURCES,
    STORED_PROXIES,
    Source,
)
from tidemark.functions.columns import lookup, record
from tidemark.operators.ranking import first_row
from tidemark.operators.skew import aggregate_high_cardinality

LINE_POSITION = ("is_backfill", "run_date", "line_no")


def line_precedence() -> Column:
    """Encode :data:`LINE_POSITION` as a single BIGINT with the same sort order.

    A struct would force sort aggregation instead of hash aggregation over the logs, the largest step of every build.
    """
    return expr(
        "shiftleft(bigint(is_backfill), 62) + shiftleft(bigint(unix_date(run_date)), 32) + line_no"
    )


@cache
def of_source(source: Source) -> Column:
    """Check whether a snapshot line belongs to ``source``."""
    return col("source_name") == source.name


@cache
def has_source(source: Source) -> Column:
    """Check whether the ``sources`` bitmask includes ``source``."""
    return col("sources").bitwiseAND(source.bit) != 0


@cache
def sources_seen() -> Column:
    """Aggregate the source names of snapshot lines into a ``sources`` bitmask."""
    return bit_or(
        lookup("source_name", {source.name: source.bit for source in SOURCES})
    ).alias("sources")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop exact duplicate snapshot lines."""
    return lines.distinct()


def by_proxy(lines: DataFrame) -> DataFrame:
    """Unpivot each line into one (``proxy``, ``value``) row per stored proxy of its source, preserving nulls."""

    def build_proxy_array(source: Source) -> Column:
        return array(
            *(
                record(proxy=lit(name), value=name)
                for name in source.measures
                if name in STORED_PROXIES
            )
        )

    proxy_values = lookup(
        "source_name", {source.name: build_proxy_array(source) for source in SOURCES}
    )
    return lines.select("*", inline(proxy_values)).drop(*MEASURES)


def winning_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by source, market and date, keeping the first in precedence order."""
    return first_row(lines, SOURCE_DATE_KEYS, LINE_POSITION)


def find_lines_to_upsert(candidates: DataFrame, existing_lines: DataFrame) -> DataFrame:
    """Return ``candidates`` that are new or take precedence over the existing line. Both inputs must be deduplicated."""
    existing_precedence = existing_lines.select(
        *SOURCE_DATE_KEYS, line_precedence().alias("to_beat")
    )
    return (
        candidates.withColumn("precedence", line_precedence())
        .join(existing_precedence, list(SOURCE_DATE_KEYS), "left")
        .filter("to_beat IS NULL OR precedence < to_beat")
        .select(*candidates.columns)
    )


def align_sources(
    lines: DataFrame, precedence: Column | None = None, line_count: int | None = None
) -> DataFrame:
    """Merge all sources into one row per market and date, with deduplicated values and a ``sources`` bitmask.

    The line with the smallest ``precedence`` (default: :func:`line_precedence`) is kept. A single
    aggregation over all four sources replaces four deduplications and three joins. To keep tasks
    small, the lines are counted first, unless ``line_count`` is given.
    """
    proxy_aggs = [
        expr(
            f"min_by({proxy}, precedence) FILTER (WHERE source_name = '{SOURCE_BY_MEASURE[proxy].name}') AS {proxy}"
        )
        for proxy in STORED_PROXIES
    ]
    ranked = lines.withColumn(
        "precedence", line_precedence() if precedence is None else precedence
    )
    return aggregate_high_cardinality(
        ranked,
        lambda df: df.groupBy("market_id", "obs_date").agg(sources_seen(), *proxy_aggs),
        line_count,
    )


def filter_to_market_dates(aligned: DataFrame) -> DataFrame:
    """Keep aligned rows on dates present in the market source, leaving values unscaled and nulls unfilled."""
    return aligned.filter(has_source(MARKET)).select(
        "market_id", "obs_date", *STORED_PROXIES
    )


def align_editions(lines: DataFrame) -> DataFrame:
    """Compute :func:`align_sources` with and without the latest run date across all markets, in one aggregation.

    Each edition is treated as a separate market downstream: ``market_id`` is a struct of ``id`` and ``is_old``.
    """

    def aggregate_edition(is_old: bool) -> Column:
        def get_first_value(proxy: str) -> Column:
            return min_by(
                proxy,
                when(
                    is_in_edition & of_source(SOURCE_BY_MEASURE[proxy]),
                    col("precedence"),
                ),
            ).alias(proxy)

        is_in_edition = col("is_old") | lit(not is_old)
        source_mask = bit_or(
            when(
                is_in_edition,
                lookup("source_name", {source.name: source.bit for source in SOURCES}),
            )
        )
        return struct(
            lit(is_old).alias("is_old"),
            source_mask.alias("sources"),
            *map(get_first_value, STORED_PROXIES),
        )

    is_old = col("run_date") < lines.agg(F.max("run_date")).scalar()
    ranked = lines.withColumns({"precedence": line_precedence(), "is_old": is_old})
    edition_array = array(aggregate_edition(True), aggregate_edition(False)).alias(
        "both"
    )
    aggregated = aggregate_high_cardinality(
        ranked, lambda df: df.groupBy("market_id", "obs_date").agg(edition_array)
    )
    editions = aggregated.select("*", inline_outer("both"))
    market_key = record(id="market_id", is_old="is_old").alias("market_id")
    return editions.filter("sources IS NOT NULL").select(
        market_key, "obs_date", "sources", *STORED_PROXIES
    )
