"""Read and write CSV snapshot files, laid out like ``ROOT/market_id=7/market_2024-03-01.csv``."""

from __future__ import annotations

from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
    xxhash64,
)

from tidemark.sources.inputs import read_table, table_path
from tidemark.sources.paths import exists, qualify_path

# Market ID for files directly under the root, as in a single-market layout.
DEFAULT_MARKET_ID = 1
MARKET_FOLDER_PATTERN = r"\A/(?:market_id=)?(-?[0-9]+)\z"


def read_snapshot_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read file write records from the ``snapshot_files`` table in ``raw_dir``, falling back to its CSV folders."""
    if exists(spark, table_path(raw_dir, "snapshot_files")):
        return read_table(spark, raw_dir, "snapshot_files")
    return read_snapshot_folders(spark, raw_dir)


def read_snapshot_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV files under ``root`` as file write records. Market folders are named like ``7`` or ``market_id=7``.

    Raises ``ValueError`` for any other folder name, or if a market has multiple folders, since files with the same
    name would shadow each other.
    """
    folder = regexp_replace(
        substr("path", lit(len(qualify_path(spark, root)) + 1)), r"/[^/]*\z", ""
    )
    market_id = when(folder == "", DEFAULT_MARKET_ID).otherwise(
        regexp_extract(folder, MARKET_FOLDER_PATTERN, 1).try_cast("long")
    )
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", pathGlobFilter="*.csv")
        .load(str(root))
    )
    files = files.withColumn("market_id", market_id)

    market_folders = files.groupBy("market_id").agg(
        F.min(folder).alias("first"), F.max(folder).alias("last")
    )
    if invalid_folder := market_folders.filter(
        "market_id IS NULL OR first != last"
    ).first():
        reason = (
            "is not named after a market id"
            if invalid_folder.market_id is None
            else "is a second one for its market"
        )
        raise ValueError(f"The folder {root}{invalid_folder.last} {reason}.")

    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        "market_id",
        substring_index("path", "/", -1).alias("file_name"),
        timestamp_add("MICROSECOND", unix_micros("modificationTime"), epoch).alias(
            "written_at"
        ),
        col("content").cast("string").alias("csv_text"),
    )


def write_snapshot_folders(files: DataFrame, root: str) -> None:
    """Write each row's ``csv_text`` to its market's folder under its ``file_name``.

    Spark's writers generate their own file names, so the executors write through the PyArrow filesystem
    API instead. Task retries are idempotent: they write the same bytes to the same paths.
    """
    root_uri = qualify_path(files.sparkSession, root, as_uri=True)

    def write_partition(rows: Iterable[Row]) -> None:
        filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        for market_id, file_name, csv_text in rows:
            folder = f"{base_path}/market_id={market_id}"
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(f"{folder}/{file_name}") as stream:
                stream.write(csv_text.encode())

    files.select("market_id", "file_name", "csv_text").foreachPartition(write_partition)
