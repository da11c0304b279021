"""A journal of stream input, for results that a running aggregate cannot keep correct when data arrives late.

The batch operator recomputes these results for each scope key that a micro-batch affects. Replaying
a batch only adds duplicate rows, which the operators deduplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.table import Table


@dataclass(frozen=True)
class JournalBatch:
    """A micro-batch's ``new_rows``, its distinct scope keys (``touched``) and the ``earlier_rows`` for those keys."""

    new_rows: DataFrame
    earlier_rows: DataFrame
    touched: DataFrame

    @property
    def history(self) -> DataFrame:
        """All rows received so far for the affected scope keys."""
        return self.earlier_rows.unionByName(self.new_rows)


class Journal:
    """A log of received rows, stored under ``location`` and partitioned by the ``scope`` columns.

    ``reduce`` runs when a partition is compacted, to drop rows that can no longer affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        scope: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._table = Table(spark, f"{location}/_journal", partition_by=scope)
        self._scope = list(scope)
        self._reduce = reduce

    def record(self, rows: DataFrame) -> JournalBatch:
        """Append a micro-batch and return it with its history, reading only the affected partitions."""
        self._table.compact(self._reduce, for_lookups=True)
        has_history = self._table.exists()
        new_df = self._table.append(rows)
        affected_keys_df = new_df.select(*self._scope).distinct()
        if not has_history:
            return JournalBatch(new_df, new_df.limit(0), affected_keys_df)
        stored_df = self._table.read_with_version(near=new_df)
        earlier_df = stored_df.filter(
            stored_df.version < self._table.last_version
        ).drop("version")
        return JournalBatch(
            new_df,
            earlier_df.join(affected_keys_df, self._scope, "left_semi"),
            affected_keys_df,
        )
