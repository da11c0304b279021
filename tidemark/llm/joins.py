"""Skew-resistant lookup joins and prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

# A row limit is enough because lookup rows in this package are at most a few hundred bytes.
BROADCAST_ROWS = 20_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``table`` to ``rows``, salting the join key with a hash of the ``spread_by`` column.

    Rows of ``table`` are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salted = rows.withColumn(
        "salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows)))
    )
    replicated = salted.select(key, "salt").distinct().join(table, key)
    return salted.join(replicated, [key, "salt"], "left").drop("salt")


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a narrow, materialised table. Broadcast it if its row count is small; otherwise use a salted join."""
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table), key, "left")
    return salted_left_join(rows, table, key, spread_by)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    amount: Column,
    group: Sequence[str],
    section: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each group, ordered by ``section`` and then ``order``.

    One window runs within each section and another over the section totals. With about sqrt(n) sections for a group
    of n rows, no task processes a large share of the group. The ``group`` columns must not be NULL.
    """

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols or [lit(0)])
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("amount").over(window) - col("amount")

    keys = [*group, "section"]
    rows = rows.withColumns({"section": section, "amount": amount})
    section_totals = rows.groupBy(*keys).agg(F.sum("amount").alias("amount"))
    offsets = section_totals.select(
        *keys, sum_preceding(group, ["section"]).alias(name)
    )
    return (
        rows.join(offsets, keys)
        .withColumn(name, col(name) + sum_preceding(keys, order))
        .drop("section", "amount")
    )
