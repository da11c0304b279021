"""Data skew handling: size partitions by row count and split markets that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tidemark.session import checkpoint_to_shared_dir
from tidemark.sources.inputs import create_local_dataframe

ROWS_PER_TASK = 2_000_000

# A row takes 10 to 20 bytes in a shuffle, but up to a kilobyte in downstream hash tables and sorts.
ROWS_PER_PARTITION = 250_000

# Broadcast the hot-market table up to this many rows. Larger tables use a shuffle join.
BROADCAST_MARKETS = 100_000

# Keys within hot markets are counted in this many hash buckets, regardless of key cardinality.
_KEY_SLOTS = 4096

Operator = Callable[[DataFrame], DataFrame]


def find_hot_markets(
    rows: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame | None:
    """Return the markets that exceed ``rows_per_task`` or one core's share of all rows, with their number of ``salts``.

    The result is materialized once for reuse in joins. Return None if no market is hot.
    """
    counts = rows.groupBy("market_id").agg(count("*").alias("size"))
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    max_task_rows = counts.agg(
        least(F.sum("size") / num_cores, lit(rows_per_task))
    ).scalar()
    hot_markets = counts.select(
        "market_id", ceil(col("size") / max_task_rows).alias("salts")
    ).filter("salts > 1")
    collected_rows = hot_markets.take(BROADCAST_MARKETS + 1)
    if len(collected_rows) > BROADCAST_MARKETS:
        return checkpoint_to_shared_dir(hot_markets)
    return (
        broadcast(
            create_local_dataframe(
                rows.sparkSession, collected_rows, hot_markets.schema.toDDL()
            )
        )
        if collected_rows
        else None
    )


def split_off_hot_markets(
    rows: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular and hot markets. The hot side is None if :func:`find_hot_markets` finds none."""
    if (hot_markets := find_hot_markets(rows, rows_per_task)) is None:
        return rows, None
    return tuple(
        rows.join(hot_markets, "market_id", join_type).select(rows.columns)
        for join_type in ("left_anti", "left_semi")
    )


def repartition_by_market(rows: DataFrame, size: int) -> DataFrame:
    """Hash-partition by market into enough partitions for ``size`` rows.

    Adaptive query execution uses compressed sizes and never adds partitions, so rely on it only for small tables.
    """
    num_partitions = -(-size // ROWS_PER_PARTITION)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(num_partitions, num_cores), "market_id")
        if num_partitions > 1
        else rows.repartition("market_id")
    )


def repartition_by_key_range(
    rows: DataFrame, keys: Sequence[str], thin: Operator | None = None
) -> DataFrame:
    """Range-partition by market and ``keys`` into enough partitions for the row count.

    Keys that are too large for one task are first passed to ``thin``, which must reduce them to a few rows. Without
    ``thin``, a table with such a key is not shuffled, so the next aggregation can reduce it map-side.
    """
    bucket = pmod(xxhash64("market_id", *keys), lit(_KEY_SLOTS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    if total_rows <= ROWS_PER_PARTITION:
        return rows
    if hot_buckets := [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > ROWS_PER_TASK + total_rows // _KEY_SLOTS
    ]:
        if thin is None:
            return rows
        rows = rows.filter(~bucket.isin(hot_buckets)).unionByName(
            thin(rows.filter(bucket.isin(hot_buckets)))
        )
    num_partitions = -(-total_rows // ROWS_PER_PARTITION)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(max(num_partitions, num_cores), "market_id", *keys)


def apply_per_market(
    rows: DataFrame,
    operator: Operator,
    size: int | None = None,
    split_by: Sequence[str] = (),
    thin: Operator | None = None,
) -> DataFrame:
    """Compute ``operator(rows)`` with skew handling, for an operator that groups each market's rows several times.

    Regular markets are shuffled once by :func:`repartition_by_market`, so their aggregations need no further shuffle.
    Hot markets keep all of the operator's fine-grained shuffles. Detecting them costs a scan of the market ids.
    The rows are also counted, unless ``size`` is given.

    ``split_by`` names keys of the operator's first aggregation. If set, hot markets in a large table go through
    :func:`repartition_by_key_range`, so tasks scale with rows. ``thin`` may drop only rows that the operator ignores.
    """
    size = rows.count() if size is None else size
    regular_rows, hot_rows = split_off_hot_markets(rows)
    result = operator(repartition_by_market(regular_rows, size))
    if hot_rows is None:
        return result
    if split_by and size > ROWS_PER_TASK:
        hot_rows = repartition_by_key_range(hot_rows, split_by, thin)
    return result.unionByName(operator(hot_rows))


def aggregate_high_cardinality(
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    size: int | None = None,
) -> DataFrame:
    """Compute ``aggregate(rows)`` for a single aggregation that produces many groups per market.

    Map-side aggregation would hold every group of an input split, which may have tens of millions of compressed rows.
    Tables too large for one task are therefore shuffled first and then aggregated, using :func:`apply_per_market`.
    """
    size = rows.count() if size is None else size
    return (
        apply_per_market(rows, aggregate, size)
        if size > ROWS_PER_TASK
        else aggregate(rows)
    )


def add_salt(
    rows: DataFrame, hot_markets: DataFrame | None, spread_by: str
) -> DataFrame:
    """Add a ``salt`` column to the large side of a join. A market's rows with equal ``spread_by`` share a salt."""
    return (
        _add_salt_counts(rows, hot_markets)
        .withColumn("salt", pmod(xxhash64(spread_by), "salts"))
        .drop("salts")
    )


def replicate_per_salt(rows: DataFrame, hot_markets: DataFrame | None) -> DataFrame:
    """Replicate each row on the small side of a join once for every ``salt`` of its market."""
    return (
        _add_salt_counts(rows, hot_markets)
        .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
        .drop("salts")
    )


def _add_salt_counts(rows: DataFrame, hot_markets: DataFrame | None) -> DataFrame:
    if hot_markets is None:
        return rows.withColumn("salts", lit(1).cast("long"))
    return rows.join(hot_markets, "market_id", "left").fillna(1, subset=["salts"])
