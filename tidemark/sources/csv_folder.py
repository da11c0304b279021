"""Plain CSV output at a fixed path, for spreadsheets, dashboards and other tools."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.inputs import create_local_dataframe
from tidemark.sources.paths import (
    create_file,
    list_folder,
    make_folder,
    atomic_rename,
    temporary_folder,
)

_PART_FILE_PATTERN = re.compile(r"part-\d+\.csv")


class CsvFolder:
    """A dataset stored in ``path`` as ``part-00000.csv``, ``part-00001.csv`` and so on, each with a header.

    Each new version is fully staged next to the folder, then the part files are atomically replaced one at a time.
    Stale part files are truncated to their header. A crash therefore leaves no partially written file, and a rerun
    recovers from a crash between two replacements. Other files in the folder are never modified.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = str(path)
        self._schema = schema

    def exists(self) -> bool:
        """Return whether the folder contains any part files."""
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Read the part files, or return an empty DataFrame if there are none."""
        if not self.exists():
            return create_local_dataframe(self.spark, [], self._schema)
        return self.spark.read.csv(
            self.path, self._schema, header=True, pathGlobFilter="part-*.csv"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the dataset with ``df``, preserving row order within each partition."""
        with temporary_folder(self.spark, self.path.rpartition("/")[0]) as staging_dir:
            df.write.csv(f"{staging_dir}/rows", header=True)
            part_names = sorted(
                name
                for name in list_folder(self.spark, f"{staging_dir}/rows")
                if name.startswith("part-")
            )
            staged_paths = {
                f"part-{index:05}.csv": f"{staging_dir}/rows/{name}"
                for index, name in enumerate(part_names)
            }
            for stale_part in self._parts() - staged_paths.keys():
                staged_paths[stale_part] = f"{staging_dir}/{stale_part}"
                create_file(
                    self.spark,
                    staged_paths[stale_part],
                    f"{','.join(df.columns)}\n".encode(),
                )
            make_folder(self.spark, self.path)
            for name, staged_path in staged_paths.items():
                atomic_rename(
                    self.spark, staged_path, f"{self.path}/{name}", update=True
                )

    def _parts(self) -> set[str]:
        return set(
            filter(_PART_FILE_PATTERN.fullmatch, list_folder(self.spark, self.path))
        )
