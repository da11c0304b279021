"""Parquet scans with input splits sized by row count instead of Spark's default of compressed bytes.

A log line can take as little as one byte in Parquet, but over a hundred when buffered for a sort or shuffle. A task
reading a default 128 MB split would therefore exhaust its available memory and spill.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

ROWS_PER_SPLIT = 1_000_000

# Tables up to this size are too small to justify a row count.
SMALL_TABLE_BYTES = 8 << 20

_MAX_OPEN_COST = 1 << 20


def read_in_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the Parquet scan ``read(spark)`` with roughly one task per ``ROWS_PER_SPLIT`` rows.

    Row counts come from the file footers. Row groups are never split, and smaller splits are left unchanged.
    """
    df = read(spark)
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if size_bytes <= SMALL_TABLE_BYTES:
        return df
    num_splits = -(-df.count() // ROWS_PER_SPLIT)
    if num_splits <= df.rdd.getNumPartitions():
        return df
    # Split sizes depend on the config of the session that opened the files. Clone it to avoid affecting other queries.
    scan_session = _clone_session(spark)
    scan_session.conf.set("spark.sql.files.minPartitionNum", num_splits)
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes", min(size_bytes // num_splits, _MAX_OPEN_COST)
    )
    # A union inherits the session of its first input. The optimizer then prunes that empty input.
    return df.limit(0).union(read(scan_session))


def split_sized_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that limits each file to one split. A default-sized row group could span a hundred splits."""
    return rows.write.option("maxRecordsPerFile", ROWS_PER_SPLIT)


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
