"""Input table schemas and readers. Each table is a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.catalog import MEASURES, SOURCES, Source
from tidemark.functions.columns import quote_identifier
from tidemark.functions.numbers import finite
from tidemark.sources.splits import read_in_splits


def with_double_columns(schema: str, *names: str) -> str:
    """Append a DOUBLE column for each of ``names`` to the DDL string ``schema``."""
    return ", ".join([schema, *(f"{name} DOUBLE" for name in names)])


_LOG_LINE_SCHEMA = (
    "market_id BIGINT, is_backfill BOOLEAN, run_date DATE, line_no INT, obs_date DATE"
)

SCHEMAS = {
    "markets": "market_id BIGINT, market_name STRING, segment_name STRING, listed_on DATE",
    "coin_quotes": (
        "market_id BIGINT, coin_id STRING, run_date DATE, quoted_at TIMESTAMP_NTZ, symbol STRING, "
        "market_cap DOUBLE, current_price DOUBLE, total_volume DOUBLE"
    ),
    "feed_payloads": (
        "market_id BIGINT, feed STRING, run_date DATE, fetched_at TIMESTAMP_NTZ, page_no INT, "
        "http_status INT, body_text STRING"
    ),
    "history_payloads": (
        "market_id BIGINT, feed STRING, run_date DATE, fetched_at TIMESTAMP_NTZ, http_status INT, body_text STRING"
    ),
    "chart_pages": "market_id BIGINT, run_date DATE, fetched_at TIMESTAMP_NTZ, http_status INT, html STRING",
    "search_exports": (
        "market_id BIGINT, is_backfill BOOLEAN, run_date DATE, fetched_at TIMESTAMP_NTZ, chunk_no INT, "
        "obs_date DATE, cryptocurrency INT, is_partial BOOLEAN"
    ),
    "snapshot_files": "file_id BIGINT, market_id BIGINT, file_name STRING, written_at TIMESTAMP_NTZ, csv_text STRING",
    "backfill_requests": "request_id BIGINT, market_id BIGINT, end_date DATE, days_back INT",
    **{
        source.log: with_double_columns(_LOG_LINE_SCHEMA, *source.measures)
        for source in SOURCES
    },
}

# Snapshot line schema for the union of the four logs. Measures that belong to other sources are NULL.
LINES_SCHEMA = with_double_columns(f"source_name STRING, {_LOG_LINE_SCHEMA}", *MEASURES)


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, limiting the number of rows per split."""
    path = table_path(folder, name)
    return read_in_splits(
        spark,
        lambda session: session.read.schema(schema or SCHEMAS[name]).parquet(path),
    )


def filter_since_run_date(df: DataFrame, start_date: date | None) -> DataFrame:
    """Filter a batch or streaming DataFrame to ``run_date >= start_date``. Keep all rows if ``start_date`` is None."""
    return df.where(col("run_date") >= start_date) if start_date else df


def on_all_cores(texts: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use every core. Larger scans are not shuffled.

    Response bodies compress tenfold and are slow to parse, so even a single row group is worth repartitioning.
    """
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    is_small = (
        texts.rdd.getNumPartitions() <= num_cores
        and len(texts.inputFiles()) < num_cores
    )
    return texts.repartition(num_cores) if is_small else texts


def search_export_schema(spark: SparkSession, folder: str, keyword: str) -> str:
    """Return the search export schema, including a column for ``keyword``.

    An undeclared keyword is looked up in the Parquet schema, so that a misspelled one raises an
    error instead of being read as an all-NULL column.
    """
    declared_schema = SCHEMAS["search_exports"]
    if f" {keyword} INT" in declared_schema:
        return declared_schema
    data_type = (
        spark.read.parquet(table_path(folder, "search_exports"))
        .schema[keyword]
        .dataType
    )
    return f"{declared_schema}, {quote_identifier(keyword)} {data_type.simpleString()}"


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def to_snapshot_lines(
    df: DataFrame, source: Source, is_backfill: bool | None = None
) -> DataFrame:
    """Conform one source's rows to the snapshot line schema. Pass ``is_backfill`` if ``df`` lacks that column."""
    present_measures = tuple(name for name in source.measures if name in df.columns)
    return df.select(*_line_columns(source.name, present_measures, is_backfill))


@cache
def _line_columns(
    source_name: str, measures: tuple[str, ...], is_backfill: bool | None
) -> tuple[Column, ...]:
    null_double = lit(None).cast("double")
    return (
        lit(source_name).alias("source_name"),
        col("market_id"),
        (
            col("is_backfill")
            if is_backfill is None
            else lit(is_backfill).alias("is_backfill")
        ),
        *map(col, ("run_date", "line_no", "obs_date")),
        *(
            (finite(name) if name in measures else null_double).alias(name)
            for name in MEASURES
        ),
    )


def read_logs(
    spark: SparkSession, folder: str, sources: Iterable[Source] = SOURCES
) -> DataFrame:
    """Read the logs of ``sources`` as snapshot lines."""
    return union_all(
        to_snapshot_lines(read_table(spark, folder, source.log), source)
        for source in sources
    )
