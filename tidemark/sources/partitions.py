"""Table partitioning by source, month and market hash bucket, using whichever of these columns a table has."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    month,
    pmod,
    xxhash64,
    year,
)

from tidemark.functions.columns import all_of, any_of

# The storage layout depends on the bucket count, so it must not change while existing tables are in use.
MARKET_BUCKETS = 32


def _year_month_key(column: str) -> Column:
    if column == "market_id":
        return pmod(xxhash64(col(column).cast("long")), lit(MARKET_BUCKETS))
    if column == "source_name":
        return coalesce(column, lit("none"))
    return year(column) * 100 + month(column)


@dataclass(frozen=True)
class Partitioning:
    """A partition scheme over ``columns``, with names like ``of_market_202403_7`` (source, month, market bucket)."""

    columns: Sequence[str]

    def name(self) -> Column:
        """Return an expression for each row's partition name."""
        return concat_ws(
            "_",
            lit("of"),
            *(_year_month_key(column).cast("string") for column in self.columns),
        )

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        return self.name().isin(list(partitions))

    def reach(
        self, batch_df: DataFrame, partitions: Collection[str]
    ) -> tuple[list[str], Column]:
        """Return the ``partitions`` that may hold rows matching ``batch_df``, and a predicate all such rows satisfy.

        Only partition columns present in the batch are compared. The predicate uses one literal range per column and
        market bucket, so it is pushed down to the Parquet scan. The number of months and buckets bounds the data
        collected to the driver.
        """
        shared_cols = [column for column in self.columns if column in batch_df.columns]
        range_cols = [column for column in shared_cols if column != "source_name"]
        min_max_exprs = (
            array(F.min(column), F.max(column)).alias(column) for column in range_cols
        )
        partition_stats = (
            batch_df.groupBy(
                *(_year_month_key(name).alias(f"at_{name}") for name in shared_cols)
            )
            .agg(*min_max_exprs)
            .collect()
        )

        def get_bucket(row) -> int:
            return row.asDict().get("at_market_id", 0)

        def build_range_filter(bucket_stats: list) -> Column:
            bounds = {
                column: [bound for row in bucket_stats for bound in row[column]]
                for column in range_cols
            }
            return all_of(
                col(column).between(min(values), max(values))
                for column, values in bounds.items()
            )

        batch_keys = {
            tuple(map(str, row[: len(shared_cols)])) for row in partition_stats
        }
        positions = [1 + self.columns.index(column) for column in shared_cols]
        matching_partitions = [
            name
            for name in partitions
            if tuple(name.split("_")[position] for position in positions) in batch_keys
        ]
        range_filters = [
            build_range_filter(list(group))
            for _, group in groupby(sorted(partition_stats, key=get_bucket), get_bucket)
        ]
        return matching_partitions, any_of(range_filters or [lit(False)])
