"""Serialize rows into compressed blocks of a few megabytes.

Operators that need another pass over their texts look them up by block id and position. Texts are then shuffled
at well under half their original size, and rows do not need a unique id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemark.llm.arrays import flatten_to_bytes, splitmix64
from tidemark.llm.tasks import Columns, map_batches, map_cogroups

BLOCK_BYTES = 4 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even slices of about ``target_bytes`` of ``text``, if they have that column."""
    for batch in batches:
        split_points = []
        if "text" in batch.schema.names:
            data, bounds = flatten_to_bytes(batch["text"])
            split_points = np.searchsorted(
                bounds, np.linspace(0, len(data), len(data) // target_bytes + 2)[1:-1]
            ).tolist()
        for start, end in pairwise(sorted({0, *split_points, len(batch)})):
            yield batch.slice(start, end - start)


def serialize_blocks(df: DataFrame, target_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Serialize ``df`` into blocks without a shuffle. ``block`` ids are arbitrary, so materialize the result before reusing it."""

    def serialize_partition(batches):
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for block_number, batch in enumerate(
            split_batches(batches, target_bytes), TaskContext.get().partitionId() << 32
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield {
                "block": splitmix64(np.array([block_number])).view(np.int64),
                "content": [sink.getvalue().to_pybytes()],
            }

    return map_batches(df, serialize_partition, "block LONG, content BINARY")


def deserialize_block(content: bytes) -> pa.RecordBatch:
    """Deserialize a block into an Arrow record batch."""
    return pa.ipc.open_stream(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def cogroup_blocks(
    blocks_df: DataFrame,
    annotations_df: DataFrame,
    func: Callable[[int, pa.RecordBatch, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup on ``block`` and call ``func`` with each block's id, its rows, and the matching rows of ``annotations_df``."""

    def process_block(block: pa.Table, block_annotations: pa.Table):
        if len(block):
            yield from func(
                block["block"][0].as_py(),
                deserialize_block(block["content"][0].as_py()),
                block_annotations,
            )

    return map_cogroups(blocks_df, annotations_df, ["block"], process_block, schema)
