"""A ``GROUP BY key`` count joined back to its input, for 64-bit keys as numerous as the words in a corpus.

As ordinary rows, the keys would be many times larger than the corpus. Instead, each block pre-aggregates its keys and
shuffles them to hash buckets as sorted, delta-encoded chunks. Each bucket aggregates its partition of the count table,
joins it to the chunks, and returns only the counts, in the order of the requested keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftleft, shiftright

from tidemark.llm.arrays import HashGroups, compress_rows, run_bounds, decompress_rows
from tidemark.llm.blocks import deserialize_block, cogroup_blocks
from tidemark.llm.joins import get_shuffle_partitions
from tidemark.llm.tasks import Columns, map_batches, map_cogroups, map_groups, iter_rows

# Up to this fan-out, the header overhead of small chunks costs less than an extra shuffle through relays.
FAN_OUT_BITS = 13

# A block has up to about 2**21 keys. With 8 extra bits, fewer than one key in 256 has a hash collision.
_KEY_BITS_PER_BLOCK = 29
_CHUNK_SCHEMA = "sender LONG, bucket LONG, keys BINARY, weights BINARY"
_RESPONSE_SCHEMA = "sender LONG, bucket LONG, counts BINARY"


def plan_shuffle_hops(bucket_bits: int) -> tuple[int, ...]:
    """Return the hash prefix length for each hop, reaching ``2**bucket_bits`` buckets in as few hops as possible.

    Fan-out is balanced across hops to minimize the number of chunks.
    """
    n_hops = -(-bucket_bits // FAN_OUT_BITS)
    return tuple(bucket_bits * hop // n_hops for hop in range(1, n_hops + 1))


@dataclass(frozen=True)
class ShufflePlan:
    """A plan for shuffling hashes from blocks to buckets, each of which receives about two blocks' worth of data.

    A bucket is a hash prefix, and ``hops`` lists the prefix lengths. Each sender writes to at most
    ``2**FAN_OUT_BITS`` buckets, since its chunks would otherwise shrink to single keys. A larger corpus needs more
    hops: each relay merges the chunks for a short prefix from a subset of senders and repartitions them by a longer
    prefix. This also acts as a tree aggregation for hot keys.
    """

    hops: tuple[int, ...]
    key_bits: int

    @classmethod
    def of(cls, blocks: DataFrame, key_bits: int | None = None) -> ShufflePlan:
        """Build a plan for materialized ``blocks``. By default, keys keep just enough bits to make collisions rare."""
        block_bits = (max(1, blocks.count()) - 1).bit_length()
        core_bits = blocks.sparkSession.sparkContext.defaultParallelism.bit_length()
        bucket_bits = max(block_bits - 1, min(core_bits, FAN_OUT_BITS))
        return cls(
            plan_shuffle_hops(bucket_bits),
            key_bits or min(64, block_bits + _KEY_BITS_PER_BLOCK),
        )

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to their top ``key_bits`` bits by zeroing the rest."""
        return hashes & np.uint64(2**64 - 2 ** (64 - self.key_bits))

    def buckets(self, keys: np.ndarray, hop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the target buckets of sorted ``keys`` at this hop, and the bounds of each bucket's keys."""
        prefixes = (keys >> np.uint64(64 - self.hops[hop])).view(np.int64)
        bounds = run_bounds(prefixes)
        return prefixes[bounds[:-1]], bounds

    def with_relay(self, chunks: DataFrame, hop: int) -> DataFrame:
        """Add the ``relay`` assigned to each chunk's sender. At the last hop, each bucket has a single relay."""
        return chunks.withColumn(
            "relay", pmod("sender", lit(2 ** (self.hops[-1] - self.hops[hop])))
        )

    def dealt(self, chunks: DataFrame, hop: int) -> DataFrame:
        """Assign a ``group`` id to each (bucket, relay) pair and distribute the groups round-robin across partitions.

        Groups are similar in size, so this avoids the skew that hash partitioning would introduce.
        """
        group_id = shiftleft("relay", self.hops[hop]) + pmod(
            "bucket", lit(2 ** self.hops[hop])
        )
        with_group = self.with_relay(chunks, hop).withColumn(
            "group", group_id.cast("int")
        )
        return with_group.repartitionById(get_shuffle_partitions(chunks), "group")

    def pack(self, keys: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Encode each row of sorted, truncated keys as its first key plus compressed deltas, which need fewer bits."""
        deltas = np.diff(keys, prepend=np.uint64(0)) >> np.uint64(64 - self.key_bits)
        deltas[bounds[:-1]] = 0
        return [
            first.to_bytes(8) + row
            for first, row in zip(
                keys[bounds[:-1]].tolist(), compress_rows(deltas, bounds)
            )
        ]

    def unpack(self, packed: Sequence[bytes]) -> np.ndarray:
        """Decode any rows produced by :meth:`pack` and concatenate their keys."""
        first_keys = np.frombuffer(b"".join(row[:8] for row in packed), ">u8")
        deltas, bounds = decompress_rows(row[8:] for row in packed)
        prefix_sums = np.cumsum(deltas) << np.uint64(64 - self.key_bits)
        return prefix_sums + np.repeat(
            first_keys - prefix_sums[bounds[:-1]], np.diff(bounds)
        )


class WeightedKeys(Protocol):
    """The uniformly distributed hash keys to count for a block, and their weights (None means 1 each)."""

    keys: np.ndarray
    weights: np.ndarray | None


@dataclass(frozen=True)
class KeyCounter:
    """Counts the keys that ``keys_of`` extracts from blocks, corpus-wide. Hash collisions can only inflate a count."""

    keys_of: Callable[[pa.RecordBatch], WeightedKeys]
    route: ShufflePlan

    def count(self, blocks: DataFrame) -> DataFrame:
        """Compute the corpus-wide counts of each block's keys, for use with :meth:`join`."""

        def emit_chunks(batches):
            for block, payload in iter_rows(batches, at_once=1):
                block_keys = self.keys_of(deserialize_block(payload))
                yield self._chunks(
                    block,
                    self.route.shorten(block_keys.keys),
                    block_keys.weights,
                    hop=0,
                )

        return self._answers(
            map_batches(blocks, emit_chunks, _CHUNK_SCHEMA), hop=0
        ).withColumnRenamed("sender", "block")

    def join(
        self,
        blocks: DataFrame,
        counts: DataFrame,
        func: Callable[..., Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block's id, its rows, the result of ``keys_of``, and the count for each key."""

        def process_block(block: int, batch: pa.RecordBatch, responses: pa.Table):
            block_keys = self.keys_of(batch)
            key_counts = HashGroups(self.route.shorten(block_keys.keys)).spread(
                _unpack_sorted_counts(responses, "bucket")
            )
            return func(block, batch, block_keys, key_counts)

        return cogroup_blocks(blocks, counts, process_block, schema)

    def _chunks(
        self, sender: int, keys: np.ndarray, weights: np.ndarray | None, hop: int
    ) -> Columns:
        groups = HashGroups(keys)
        keys = keys[groups.firsts]
        weights = groups.totals(weights)
        buckets, bounds = self.route.buckets(keys, hop)
        return {
            "sender": np.full(len(buckets), sender),
            "bucket": buckets,
            "keys": self.route.pack(keys, bounds),
            "weights": compress_rows(weights, bounds),
        }

    def _read(self, chunks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode chunks into concatenated keys and weights, plus the bounds of each chunk."""
        weights, bounds = decompress_rows(chunks["weights"].to_pylist())
        return (
            self.route.unpack(chunks["keys"].to_pylist()),
            weights.view(np.int64),
            bounds,
        )

    def _answers(self, chunks: DataFrame, hop: int) -> DataFrame:
        def aggregate_counts(requests: pa.Table):
            keys, weights, bounds = self._read(requests)
            groups = HashGroups(keys)
            yield _build_count_response(
                requests, groups.spread(groups.totals(weights)), bounds
            )

        def forward_requests(requests: pa.Table):
            keys, weights, _ = self._read(requests)
            yield self._chunks(requests["relay"][0].as_py(), keys, weights, hop + 1)

        def relay_responses(requests: pa.Table, responses: pa.Table):
            keys, _, bounds = self._read(requests)
            yield _build_count_response(
                requests,
                HashGroups(keys).spread(_unpack_sorted_counts(responses, "part")),
                bounds,
            )

        if hop == len(self.route.hops) - 1:
            return map_groups(
                self.route.dealt(chunks, hop),
                ["group"],
                aggregate_counts,
                _RESPONSE_SCHEMA,
            )
        chunks = self.route.with_relay(chunks, hop)
        group_keys = ["bucket", "relay"]
        next_hop_counts = self._answers(
            map_groups(chunks, group_keys, forward_requests, _CHUNK_SCHEMA), hop + 1
        ).select(
            shiftright("bucket", self.route.hops[hop + 1] - self.route.hops[hop]).alias(
                "bucket"
            ),
            col("sender").alias("relay"),
            col("bucket").alias("part"),
            "counts",
        )
        return map_cogroups(
            chunks, next_hop_counts, group_keys, relay_responses, _RESPONSE_SCHEMA
        )


def _build_count_response(
    chunks: pa.Table, counts: np.ndarray, bounds: np.ndarray
) -> Columns:
    return {
        "sender": chunks["sender"],
        "bucket": chunks["bucket"],
        "counts": compress_rows(counts, bounds),
    }


def _unpack_sorted_counts(responses: pa.Table, sort_column: str) -> np.ndarray:
    return decompress_rows(responses.sort_by(sort_column)["counts"].to_pylist())[
        0
    ].view(np.int64)
