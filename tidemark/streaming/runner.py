"""Shared streaming utilities for reading input tables incrementally and maintaining materialized views."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.catalog import SOURCES, Source
from tidemark.sources.inputs import SCHEMAS, to_snapshot_lines, table_path, union_all
from tidemark.sources.table import Table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval`` such as '1 minute', the query processes available data and stops."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    trigger_config: TriggerConfig,
    schema: str | None = None,
) -> DataFrame:
    """Read an input table as a stream, using its declared schema unless ``schema`` is given."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema or SCHEMAS[table_name]).option(
        "maxFileAge", "36500d"
    )
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # The braces turn the path into a glob; without them, Spark rejects single-file tables.
    return reader.parquet(table_path(input_dir, f"{{{table_name}}}"))


def read_log_streams(
    spark: SparkSession,
    input_dir: str,
    trigger_config: TriggerConfig,
    sources: Iterable[Source] = SOURCES,
) -> DataFrame:
    """Read the logs of ``sources`` and union them into a single stream of snapshot lines."""
    return union_all(
        to_snapshot_lines(
            read_stream(spark, input_dir, source.log, trigger_config), source
        )
        for source in sources
    )


def start(
    stream_df: DataFrame,
    base_path: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query in update mode, with its checkpoint under ``base_path``.

    ``process_batch`` receives each micro-batch's new or updated rows and its batch ID. It must be
    idempotent because a batch can be replayed after a restart. State is never evicted, so it is
    stored in RocksDB instead of on the heap unless the session configures a state store provider.
    """
    conf = stream_df.sparkSession.conf
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base_path}/_checkpoint")
        .trigger(**trigger_kwargs)
        .foreachBatch(process_batch)
    )
    if conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_PROVIDER_KEY)


@dataclass(frozen=True)
class MaterializedView:
    """A running streaming ``query`` and a ``read`` function that loads the stored result it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the result."""
        self.query.awaitTermination()
        return self.read()


def start_materialized_view(
    table: Table,
    stream_df: DataFrame,
    upsert_batch: Callable[[DataFrame], object],
    trigger_config: TriggerConfig,
    for_lookups: bool = False,
) -> MaterializedView:
    """Start a streaming query that maintains ``table`` using ``upsert_batch``, checkpointing under the table's path.

    Set ``for_lookups`` if batches also read from the table.
    """

    def compact_and_upsert(batch_df: DataFrame, _: int) -> None:
        table.compact(for_lookups=for_lookups)
        upsert_batch(batch_df)

    return MaterializedView(
        start(stream_df, table.path, compact_and_upsert, trigger_config), table.read
    )
