"""Storage for intermediate results in the shared directory, so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_to_shared_dir, get_shared_dir
from tidemark.sources.paths import temporary_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it finishes. They are not needed once the result is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which is retained as long as the result is in use."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return checkpoint_to_shared_dir(rows.select("*"))


class ScratchSpace:
    """Temporary Parquet tables scoped to one ``with scratch_space(...)`` block.

    Unlike checkpoints, they support column pruning and give Spark accurate size statistics.
    """

    def __init__(self, base_dir: str):
        self._paths = (f"{base_dir}/{table_id}" for table_id in count())

    def table(self, rows: DataFrame, *partition_columns: str) -> DataFrame:
        """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads from it."""
        spark, path = rows.sparkSession, next(self._paths)
        with _shuffle_cleanup_enabled(spark):
            writer = rows.write.option("parquet.enable.dictionary", "false")
            writer.parquet(
                path, partitionBy=list(partition_columns), compression="zstd"
            )
        return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Create a scratch space that is deleted on exit.

    Any DataFrame used after the block must first be materialized with :func:`checkpoint_reliably`.
    """
    with temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        yield ScratchSpace(temp_dir)
