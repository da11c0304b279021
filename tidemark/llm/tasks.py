"""Helpers for running this package's Arrow UDFs on the executors.

Each function yields its output as dictionaries of columns. Columns are cast to the declared schema, and missing
columns are filled with NULL.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tidemark
from tidemark.session import new_scratch_path
from tidemark.sources.paths import create_file

Columns = Mapping[str, Any]

_applications_with_package: set[str] = set()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that it need not be installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    package_dir = Path(tidemark.__file__).parent
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'tidemark')}.zip"
        create_file(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
    _applications_with_package.add(sc.applicationId)


def _make_table_builder(
    df: DataFrame, schema: str
) -> Callable[[Iterable[Columns]], pa.Table]:
    ship_package_to_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_table(columns: Columns) -> pa.Table:
        n_rows = len(next(iter(columns.values())))
        return pa.table(
            [
                columns.get(field.name, pa.nulls(n_rows, field.type))
                for field in arrow_schema
            ],
            schema=arrow_schema,
        )

    return lambda parts: pa.concat_tables(
        [to_table(columns) for columns in parts] or [arrow_schema.empty_table()]
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's record batches through ``func``."""
    build_table = _make_table_builder(df, schema)

    def process_partition(batches):
        for columns in func(batches):
            yield from build_table([columns]).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    build_table = _make_table_builder(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: build_table(func(group)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames and apply ``func`` per key. The caller must ensure that group sizes are bounded."""
    build_table = _make_table_builder(left, schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: build_table(func(left_group, right_group)),
        schema,
    )


def iter_rows(batches: Iterable[pa.RecordBatch], at_once: int = 512) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as Python tuples, converting ``at_once`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, at_once).columns)
            )
