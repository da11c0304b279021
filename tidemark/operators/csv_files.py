"""Between snapshot lines and their native layout: ``SOURCE_YYYY-MM-DD.csv`` and ``SOURCE_backfill.csv``.

The input has one row per write of a file. A later write of the same name replaces the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    nvl,
    overlay,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tidemark.catalog import SOURCE_DATE_KEYS, MEASURES, SOURCES, Source
from tidemark.functions.columns import (
    any_of,
    lookup,
    record,
    with_columns_evaluated_once,
)
from tidemark.functions.csv_text import split_csv_line, csv_lines, unquote
from tidemark.functions.dates import format_iso_date, parse_iso_date
from tidemark.functions.numbers import parse_decimal
from tidemark.operators.ranking import first_row, last_by
from tidemark.operators.reconcile import of_source

BY_FILE = ("market_id", "file_name")
WRITE_ORDER = ("written_at", "file_id")

# Digits sort before letters, so ordering by name puts the earliest daily file first and the backfill last.
LINE_ORDER = ("file_name", "line_no")

BACKFILL_LABEL = "backfill"
DATE_HEADER = "date"
DAILY_ONLY_MEASURE = "total_market_cap"


def apply_source_aliases(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename the files that call a source something else: ``{"prices": "market"}`` for ``prices_backfill.csv``."""
    if unknown := set(aliases.values()).difference(source.name for source in SOURCES):
        raise ValueError(f"Not among the sources: {', '.join(sorted(unknown))}.")
    name = col("file_name")
    renamed = (
        when(name.startswith(f"{alias}_"), overlay(name, lit(source), 1, len(alias)))
        for alias, source in aliases.items()
    )
    return files.withColumn("file_name", coalesce(*renamed, name))


def filter_snapshot_writes(files: DataFrame) -> DataFrame:
    """Keep the writes whose file name matches the snapshot naming pattern."""
    name = col("file_name")
    return files.filter(
        any_of(name.startswith(f"{source.name}_") for source in SOURCES)
        & name.endswith(".csv")
    )


def get_latest_writes(files: DataFrame) -> DataFrame:
    """Return the latest version of each snapshot file, even if it is empty."""
    return _get_latest_per_file(filter_snapshot_writes(files), "csv_text")


def _get_latest_per_file(writes: DataFrame, *columns: str) -> DataFrame:
    return last_by(writes, BY_FILE, struct(*WRITE_ORDER), (*WRITE_ORDER, *columns))


def detect_file_changes(known_writes: DataFrame, listing: DataFrame) -> DataFrame:
    """Compare ``listing`` with ``known_writes`` and return the changes as new writes.

    Spark does not list zero-byte files. A file missing from its market's directory listing was either
    truncated or deleted, and gets an empty write as a tombstone.
    """
    tombstones = (
        _get_latest_per_file(
            known_writes.withColumn("has_text", isnotnull("csv_text")), "has_text"
        )
        .filter("has_text")
        .join(listing.select("market_id").distinct(), "market_id", "left_semi")
        .join(listing, list(BY_FILE), "left_anti")
        .selectExpr(
            "xxhash64(file_id) AS file_id",
            *BY_FILE,
            "written_at + INTERVAL 1 MICROSECOND AS written_at",
        )
    )
    return listing.join(known_writes, "file_id", "left_anti").unionByName(
        tombstones, allowMissingColumns=True
    )


def parse_lines(writes: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, mapping cells to columns by the file's header.

    A line without a valid date has a null ``obs_date`` and keeps its ``line_text``. A file without
    data lines produces one row with a null ``line_no``, so its version is still tracked.
    """
    data_lines = F.slice("lines", 2, size("lines"))
    cells = (
        writes.withColumn("source_name", substring_index("file_name", "_", 1))
        .withColumn("lines", csv_lines(col("csv_text")))
        .withColumn("header", transform(split_csv_line(get("lines", 0)), unquote))
        .withColumn("position", _column_positions("header"))
        .select("*", posexplode_outer(data_lines).alias("pos", "line_text"))
        .withColumn("cells", split_csv_line(col("line_text")))
        .withColumns(
            {f"{name}_text": _cell_text(name) for name in ("obs_date", *MEASURES)}
        )
    )
    return with_columns_evaluated_once(
        cells, {"obs_date": parse_iso_date(col("obs_date_text"))}
    ).select(
        "market_id",
        "source_name",
        "file_name",
        *WRITE_ORDER,
        (col("pos") + 1).alias("line_no"),
        "obs_date",
        *map(_parse_measure, MEASURES),
        when(isnull("obs_date"), col("line_text")).alias("line_text"),
    )


@cache
def _cell_text(name: str) -> Column:
    return unquote(get("cells", f"position.{name}"))


@cache
def _parse_measure(name: str) -> Column:
    return parse_decimal(col(f"{name}_text")).alias(name)


@cache
def _column_positions(header: str) -> Column:
    """Return the 0-based header positions of the date and each measure; negative or null for missing columns."""

    def find_position(name: str) -> Column:
        return array_position(header, name).cast("int") - 1

    measure_positions = {
        measure: when(of_source(source), find_position(name))
        for source in SOURCES
        for measure, name in zip(source.measures, source.headers)
    }
    return record(obs_date=find_position(DATE_HEADER), **measure_positions)


def of_latest_writes(parsed: DataFrame) -> DataFrame:
    """Keep only the ``parsed`` lines from the latest version of each file."""
    return parsed.join(
        _get_latest_per_file(parsed.filter("line_no IS NULL OR line_no = 1")),
        "file_id",
        "left_semi",
    )


def filter_dated_lines(parsed: DataFrame) -> DataFrame:
    """Keep the parsed lines that have a valid date."""
    return parsed.filter("obs_date IS NOT NULL").drop(*WRITE_ORDER, "line_text")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that have no valid date, with their file and line number."""
    rejected = parsed.filter("obs_date IS NULL AND line_no IS NOT NULL")
    return rejected.select(*BY_FILE, *WRITE_ORDER, "line_no", "line_text")


def file_precedence() -> Column:
    """Return the sort key that determines precedence among lines with the same date."""
    return struct(*LINE_ORDER)


def deduplicate_file_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate dated ``lines``, keeping the first per market, source and date."""
    deduplicated = first_row(lines, SOURCE_DATE_KEYS, LINE_ORDER)
    return deduplicated.select(
        "market_id", "source_name", "obs_date", *LINE_ORDER, *MEASURES
    )


def _add_run_columns(df: DataFrame) -> DataFrame:
    """Derive ``is_backfill`` and ``run_date`` from the file name. A backfill's run date is its write date."""
    label = regexp_extract("file_name", r"(?s)_(.*)\.csv", 1)
    run_date = when(col("is_backfill"), col("written_at").cast("date")).otherwise(
        parse_iso_date(label)
    )
    return df.withColumn("is_backfill", label == BACKFILL_LABEL).withColumn(
        "run_date", run_date
    )


def to_snapshot_lines(parsed: DataFrame) -> DataFrame:
    """Convert dated ``parsed`` lines to the store's schema, excluding files reported by :func:`find_misnamed_files`."""
    lines = _add_run_columns(parsed).filter(
        "obs_date IS NOT NULL AND run_date IS NOT NULL"
    )
    return lines.select(
        "source_name",
        "market_id",
        "is_backfill",
        "run_date",
        "line_no",
        "obs_date",
        *MEASURES,
    )


def find_misnamed_files(writes: DataFrame) -> DataFrame:
    """Return the ``writes`` that cannot be stored because their file name has neither a date nor 'backfill'."""
    return _add_run_columns(writes).filter("run_date IS NULL").select(*writes.columns)


def render_files(lines: DataFrame) -> DataFrame:
    """Return one row per snapshot file with its full ``csv_text``. Numbers are formatted to round-trip exactly."""
    label = when(col("is_backfill"), BACKFILL_LABEL).otherwise(
        format_iso_date("run_date")
    )
    header = _format_csv_line(lit(DATE_HEADER), lambda _, name: lit(name))
    text = _format_csv_line(
        format_iso_date("obs_date"),
        lambda measure, _: nvl(col(measure).cast("string"), lit("")),
    )
    return (
        lines.withColumn(
            "line", record(run_date="run_date", line_no="line_no", text=text)
        )
        .groupBy("market_id", "source_name", "is_backfill", label.alias("label"))
        .agg(
            sort_array(collect_set("line")).alias("lines"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
        .select(
            "market_id",
            format_string("%s_%s.csv", "source_name", "label").alias("file_name"),
            header.alias("header_line"),
            size("lines").cast("long").alias("line_count"),
            "first_date",
            "last_date",
            concat_ws("\n", header, "lines.text", lit("")).alias("csv_text"),
        )
    )


def _format_csv_line(
    first_cell: Column, format_cell: Callable[[str, str], Column]
) -> Column:
    """Build a CSV line from ``first_cell`` and ``format_cell(measure, header)`` for each column of the file type."""

    def build_line(source: Source) -> Column:
        cells = {
            measure: format_cell(measure, name)
            for measure, name in zip(source.measures, source.headers)
        }
        if DAILY_ONLY_MEASURE in cells:
            cells[DAILY_ONLY_MEASURE] = when(
                ~col("is_backfill"), cells[DAILY_ONLY_MEASURE]
            )
        return concat_ws(",", first_cell, *cells.values())

    return lookup(
        "source_name", {source.name: build_line(source) for source in SOURCES}
    )
