"""Per-group ranking helpers: first, last, top-n and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from tidemark.functions.columns import ColumnOrName
from tidemark.functions.numbers import floor_divide
from tidemark.functions.series import SeriesWindow
from tidemark.session import checkpoint_to_shared_dir


def first_by(
    df: DataFrame, keys: Sequence[str], order: ColumnOrName, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the smallest ``order`` in each group, preserving nulls.

    Rows that tie on ``order`` must be duplicates. Partial aggregation leaves one row per group and
    task before the shuffle, so skewed keys and heavy duplication add no extra cost.
    """
    return df.groupBy(*keys).agg(*(min_by(name, order).alias(name) for name in columns))


def last_by(
    df: DataFrame, keys: Sequence[str], order: ColumnOrName, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the largest ``order`` in each group. See :func:`first_by`."""
    return df.groupBy(*keys).agg(*(max_by(name, order).alias(name) for name in columns))


def top_n(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order``, numbered from 1 in the column named by ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark limits each group
    to ``n`` rows per task before the shuffle, so groups may be of any size.
    """
    return df.withColumn(rank, SeriesWindow(keys, order).row_number()).filter(
        col(rank) <= n
    )


def first_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each group's first row by ``order``. Shuffles less than :func:`first_by` for strings or wide rows."""
    return top_n(df, keys, order, 1).drop("rank")


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the ``group_size``. Each group must fit in one task."""
    group_window = SeriesWindow(keys, order)
    position = (group_window.row_number() - 1).cast("long")
    return df.withColumns(
        {"position": position, "group_size": count("*").over(group_window.whole)}
    )


def number_large_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the same columns as :func:`number_rows`, for groups of any size.

    A window would sort a whole group in one task. Range partitioning splits large groups instead, and a
    row's position is its offset within its partition plus the group's row count in earlier partitions.
    The checkpoint ensures both reads see the same sampled range bounds. ``keys`` must not be null.
    """
    partitioned = checkpoint_to_shared_dir(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"slice_no": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    group_window = SeriesWindow(keys, ["slice_no"])
    preceding_rows = F.sum("size").over(group_window.so_far) - col("size")
    offsets = (
        partitioned.groupBy(*keys, "slice_no")
        .agg(count("*").alias("size"), F.min("place").alias("first_place"))
        .withColumns(
            {
                "shift": preceding_rows - col("first_place"),
                "group_size": F.sum("size").over(group_window.whole),
            }
        )
    )
    position = col("place") + col("shift")
    return partitioned.join(offsets, [*keys, "slice_no"]).select(
        *df.columns, position.alias("position"), "group_size"
    )


def assign_quantile(num_quantiles: int) -> Column:
    """Return a row's one-based quantile bucket from its ``position`` and ``group_size``."""
    return floor_divide(num_quantiles * col("position"), col("group_size")) + 1
