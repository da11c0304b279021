"""Versioned result tables with atomic commits.

Spark's overwrite modes delete before writing, so an interrupted job loses data. Here, every write
is a regular Spark write to a new ``version=N`` folder, which becomes visible only once a commit
marker exists next to it. An upsert writes only the changed rows, to a few files. Compaction
periodically merges these changes into the affected partitions and leaves the others untouched.
Nothing is deleted or rewritten in place. Only one process may write to a table at a time.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from tidemark.sources.inputs import create_local_dataframe, union_all
from tidemark.sources.partitions import Partitioning
from tidemark.sources.paths import create_marker, list_folder, read_marker
from tidemark.sources.splits import ROWS_PER_SPLIT, read_in_splits, split_sized_writer

# Compact once the number of unmerged versions exceeds this limit.
MAX_VERSIONS = 50
# Maximum number of changed rows for which their keys are broadcast in the join with older rows.
MAX_BROADCAST_ROWS = 500_000

_BASE_VERSION = 0
_VERSION_FOLDER_PATTERN = re.compile(r"version=(\d+)")
_COMMIT_MARKER_PATTERN = re.compile(r"_(\d+)\.(whole|changes|merged)")


@dataclass(frozen=True)
class _TableManifest:
    """The versions that make up a table.

    ``root`` is the base or the latest full overwrite. ``merged`` maps each partition compacted since then to the
    version that holds it, or to None if it became empty. These partitions override the root's rows.
    ``changes`` lists the versions not yet compacted.
    """

    root: int | None
    merged: dict[str, int | None]
    changes: list[int]

    def only(self, partitions: Collection[str]) -> _TableManifest:
        return replace(
            self,
            merged={
                name: self.merged[name] for name in partitions if name in self.merged
            },
        )


class Table:
    """A versioned Parquet table stored at ``path``.

    Args:
        key: Upsert key columns, which must not be null. Multiple rows may share a key and are replaced together.
        schema: DDL schema. Optional if the table is never read while it has no files.
        partition_by: Any subset of ``source_name``, a date column and ``market_id``. All must be in the key.
        base: Function that reads the table's initial rows in place, without copying them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        *,
        partition_by: Sequence[str] = (),
        base: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.key = tuple(key)
        self._schema = schema
        self._partitioning = Partitioning(tuple(partition_by))
        self._base = base
        self._numbering = threading.Lock()
        self.last_version = _BASE_VERSION

    def exists(self) -> bool:
        """Return whether the table has a base or a committed write."""
        return bool(self._base or self._matches(_COMMIT_MARKER_PATTERN))

    def folders(self) -> list[str]:
        """Return the table's active data folders, latest change last. After :meth:`replace` there is only one."""
        manifest = self._contents()
        root_folders = [self._folder(manifest.root)] if manifest.root else []
        return [
            *root_folders,
            *self._partition_folders(manifest),
            *map(self._folder, manifest.changes),
        ]

    def superseded_folders(self) -> list[str]:
        """Return the folders that new reads no longer use, for a retention job to delete."""
        latest_version = max(
            (int(marker[1]) for marker in self._matches(_COMMIT_MARKER_PATTERN)),
            default=_BASE_VERSION,
        )
        active_folders = set(self.folders())
        folders = [
            self._folder(version)
            for version in self._started_versions()
            if version <= latest_version
        ]
        folder_groups = (
            [f"{folder}/part={name}" for name in self._partitions_in(folder)]
            or [folder]
            for folder in folders
        )
        return [
            folder
            for group in folder_groups
            for folder in group
            if folder not in active_folders
        ]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows. Later writes do not affect the returned DataFrame.

        If ``near`` is given, the result contains at least the rows that match it on the partition columns.
        Other partitions are pruned without being listed.
        """
        return self.read_with_version(near).drop("version")

    def read_with_version(self, near: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``version`` that wrote each row (0 for base rows)."""
        manifest = self._contents()
        if near is None:
            return self._read(manifest)
        partitions, range_filter = self._partitioning.reach(near, manifest.merged)
        return self._read(manifest.only(partitions)).filter(range_filter)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them read back from storage."""
        return self._write(self._flagged(rows), "whole")

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to an unkeyed table and return them read back from storage."""
        if self.key:
            raise ValueError("A table with a key takes upserts, not appends.")
        return self._write(rows, "changes")

    def upsert(self, rows: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Replace the stored rows for every key in ``rows`` and return the new rows read back from storage.

        Stored rows for keys in ``cleared`` are deleted even if ``rows`` has no replacement for them.
        """
        if not self.key:
            raise ValueError("An upsert needs a table with a key.")
        changes_df = self._flagged(rows)
        if cleared is not None and self.exists():
            changes_df = changes_df.unionByName(
                cleared.selectExpr(*self.key, "true AS _cleared"),
                allowMissingColumns=True,
            )
        return self._write(changes_df, "changes")

    def compact(
        self,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
        for_lookups: bool = False,
    ) -> None:
        """Merge changes into their partitions once there are more than ``MAX_VERSIONS`` unmerged versions.

        If given, ``reduce`` is applied to the rows of those partitions. Every read scans all unmerged changes, so
        ``for_lookups`` also compacts once they exceed ``MAX_BROADCAST_ROWS``. Must not run alongside another write.
        """
        manifest = self._contents()
        has_large_changes = (
            for_lookups
            and manifest.changes
            and self._scan(manifest.changes).count() > MAX_BROADCAST_ROWS
        )
        if len(manifest.changes) <= MAX_VERSIONS and not has_large_changes:
            return
        affected_partitions = self._partitions_of(self._scan(manifest.changes))
        df = (
            self._read(manifest.only(affected_partitions))
            .filter(self._partitioning.is_in(affected_partitions))
            .drop("version")
        )
        df = self._flagged(reduce(df) if reduce else df).withColumn(
            "part", self._partitioning.name()
        )

        version = self._next_version()
        # Rebalancing splits large partitions across files. Sorting by market lets lookups skip row groups.
        clustered_df = df.hint("rebalance", "part").sortWithinPartitions(
            "part", *{"market_id"} & {*df.columns}
        )
        split_sized_writer(clustered_df).partitionBy("part").parquet(
            self._folder(version)
        )
        partition_versions = dict.fromkeys(affected_partitions) | dict.fromkeys(
            self._partitions_in(self._folder(version)), version
        )
        metadata = {
            "schema": self._schema_of(df.drop("part")),
            "merged": manifest.merged | partition_versions,
        }
        create_marker(
            self.spark, f"{self.path}/_{version}.merged", json.dumps(metadata)
        )

    def _read(self, contents: _TableManifest) -> DataFrame:
        dfs = []
        if contents.root is not None:
            root_df = self._scan([contents.root])
            dfs.append(
                root_df.filter(~self._partitioning.is_in(contents.merged))
                if contents.merged
                else root_df
            )
        if folders := self._partition_folders(contents):
            dfs.append(self._load(folders).drop("part"))
        if contents.changes:
            dfs.append(self._scan(contents.changes))
        if not dfs and self._schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        if not dfs:
            return create_local_dataframe(
                self.spark, [], f"{self._schema}, version INT"
            )
        superseding_versions = (
            contents.changes if len(dfs) > 1 else contents.changes[1:]
        )
        df = union_all(dfs)
        return self._visible(
            self._without_replaced(df, self._scan(superseding_versions))
            if self.key and superseding_versions
            else df
        )

    def _without_replaced(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Drop ``rows`` whose key has a later version in ``changes_df``. Unaffected partitions are not shuffled."""

        def filter_latest(
            stored_df: DataFrame, latest_versions_df: DataFrame
        ) -> DataFrame:
            joined_df = stored_df.join(latest_versions_df, list(self.key), "left")
            return joined_df.filter(
                "newest_version IS NULL OR version = newest_version"
            ).select(*rows.columns)

        latest_versions_df = changes_df.groupBy(*self.key).agg(
            F.max("version").alias("newest_version")
        )
        if changes_df.count() <= MAX_BROADCAST_ROWS:
            return filter_latest(rows, broadcast(latest_versions_df))
        is_affected = self._partitioning.is_in(self._partitions_of(changes_df))
        affected_df = rows.filter(is_affected)
        return rows.filter(~is_affected).unionByName(
            filter_latest(affected_df, self._sized_for(affected_df, latest_versions_df))
        )

    def _sized_for(self, stored_df: DataFrame, keys: DataFrame) -> DataFrame:
        """Repartition ``keys`` to suit the row count of ``stored_df``. A shuffle join inherits this partition count.

        Adaptive query execution sizes partitions by compressed bytes, so it is relied on only for small tables and
        for skewed keys that it has to split.
        """
        row_count, max_rows_per_key = (
            stored_df.groupBy(*self.key)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        num_partitions = -(-(row_count or 0) // ROWS_PER_SPLIT)
        if (
            num_partitions <= self.spark.sparkContext.defaultParallelism
            or max_rows_per_key > ROWS_PER_SPLIT
        ):
            return keys
        return keys.repartition(
            max(
                num_partitions, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            ),
            *self.key,
        )

    def _write(self, rows: DataFrame, kind: str) -> DataFrame:
        version = self._next_version()
        split_sized_writer(rows).parquet(self._folder(version))
        create_marker(self.spark, f"{self.path}/_{version}.{kind}")
        self._schema = self._schema_of(rows)
        return self._visible(self._scan([version])).drop("version")

    def _schema_of(self, rows: DataFrame) -> str:
        return self._schema or rows.drop("_cleared").schema.toNullable().toDDL()

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        """Read all rows from the base or from the given unpartitioned ``versions``, with a ``version`` column."""
        if list(versions) == [_BASE_VERSION]:
            return self._flagged(self._base()).withColumn("version", lit(_BASE_VERSION))
        return self._load([self._folder(version) for version in versions])

    def _load(self, folders: Sequence[str]) -> DataFrame:
        def read_parquet(session: SparkSession) -> DataFrame:
            reader = session.read.option("basePath", self.path)
            if self._schema:
                reader = reader.schema(
                    self._schema
                    + (", _cleared BOOLEAN" if self.key else "")
                    + ", version INT"
                )
            return reader.parquet(*folders)

        return read_in_splits(self.spark, read_parquet)

    def _flagged(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_cleared", lit(False)) if self.key else rows

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter("NOT _cleared").drop("_cleared") if self.key else rows

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _partition_folders(self, contents: _TableManifest) -> list[str]:
        return [
            f"{self._folder(version)}/part={name}"
            for name, version in sorted(contents.merged.items())
            if version
        ]

    def _partitions_in(self, folder: str) -> list[str]:
        return [
            name.removeprefix("part=")
            for name in list_folder(self.spark, folder)
            if name.startswith("part=")
        ]

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        return {
            name
            for (name,) in rows.select(self._partitioning.name()).distinct().collect()
        }

    def _matches(self, pattern: re.Pattern[str]) -> list[re.Match[str]]:
        return [
            match
            for name in list_folder(self.spark, self.path)
            if (match := pattern.fullmatch(name))
        ]

    def _started_versions(self) -> list[int]:
        """Return all versions that have a folder, including uncommitted ones left by interrupted writes."""
        return sorted(int(match[1]) for match in self._matches(_VERSION_FOLDER_PATTERN))

    def _next_version(self) -> int:
        with self._numbering:
            self.last_version = max([self.last_version, *self._started_versions()]) + 1
            return self.last_version

    def _contents(self) -> _TableManifest:
        commit_kinds = {
            int(match[1]): match[2] for match in self._matches(_COMMIT_MARKER_PATTERN)
        }
        root_version = max(
            (version for version, kind in commit_kinds.items() if kind == "whole"),
            default=self._base and _BASE_VERSION,
        )
        last_rewrite_version = max(
            (version for version, kind in commit_kinds.items() if kind != "changes"),
            default=_BASE_VERSION,
        )
        partition_versions = {}
        if commit_kinds.get(last_rewrite_version) == "merged":
            metadata = json.loads(
                read_marker(self.spark, f"{self.path}/_{last_rewrite_version}.merged")
            )
            partition_versions, self._schema = (
                metadata["merged"],
                self._schema or metadata["schema"],
            )
        return _TableManifest(
            root_version,
            partition_versions,
            sorted(
                version for version in commit_kinds if version > last_rewrite_version
            ),
        )
