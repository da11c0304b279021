"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if the folder is missing."""
    filesystem, folder = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(folder):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(folder)]


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Atomically create a marker file containing ``note``. Fails if it already exists."""
    if not note:
        create_file(spark, path, b"")
        return
    temp_path = f"{path}.draft-{uuid.uuid4().hex}"
    create_file(spark, temp_path, note.encode())
    atomic_rename(spark, temp_path, path)


def atomic_rename(
    spark: SparkSession, draft: str, path: str, update: bool = False
) -> None:
    """Atomically rename ``draft`` to ``path``, overwriting an existing file only if ``update`` is set."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    target = filesystem.makeQualified(hadoop_path)
    source = filesystem.makeQualified(_resolve_hadoop_path(spark, draft)[1])
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if update else rename_enum.NONE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_cls.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    ).rename(source, target, options)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualify_path(spark: SparkSession, path: str, as_uri: bool = False) -> str:
    """Return ``path`` as an absolute path with its scheme, percent-encoded if ``as_uri`` is set."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified = filesystem.makeQualified(hadoop_path)
    return (
        qualified.toUri().toASCIIString() if as_uri else qualified.toString()
    ).rstrip("/")
