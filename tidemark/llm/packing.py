"""Order-preserving packing of documents into fixed-length training sequences.

Documents are concatenated into one token stream, and dynamic programming chooses the cuts that minimize padding plus
penalties. Cuts at document boundaries are free, cuts at sentence boundaries are penalized, and mid-sentence cuts are
penalized more. The stream is range-partitioned into *lanes* of consecutive documents, and each lane is processed in
*chunks* of a few million tokens to bound memory use. Sequences never span chunks, which adds about half a sequence
of padding per thousand sequences.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tidemark.llm import arrays
from tidemark.llm.blocks import split_batches
from tidemark.llm.documents import MAX_DOC_ID, select_columns, row_hash, text_or_empty
from tidemark.llm.joins import get_shuffle_partitions
from tidemark.llm.scratch import checkpoint_reliably
from tidemark.llm.tasks import Columns, map_batches, iter_rows
from tidemark.llm.tokens import encoder_for

_SAMPLES_PER_LANE = 64
_SORT_KEY_DTYPE = np.dtype([("position", np.int64), ("row_hash", np.int64)])
_TOKENIZED_SCHEMA = "position LONG, row_hash LONG, doc_id LONG, copy LONG, doc_tokens LONG, ids BINARY, sentence_ends BINARY"
_PIECE_SCHEMA = (
    "doc_id LONG, copy LONG, start LONG, length LONG, doc_tokens LONG, sequence_id LONG, offset LONG, "
    "ids ARRAY<INT>, ids_crc32 LONG"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    A sentence is split only when the savings offset the penalty. With a very high ``inner_cut_penalty``, sentences
    that fit in a sequence are never split.
    """

    length: int = 2048
    sentence_cut_penalty: int = 16
    inner_cut_penalty: int = 64
    stretch_tokens: int = 1 << 21

    def __post_init__(self):
        if (
            self.length < 1
            or not 0 <= self.sentence_cut_penalty <= self.inner_cut_penalty
        ):
            raise ValueError(
                "Need length >= 1 and 0 <= sentence_cut_penalty <= inner_cut_penalty."
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    packing: PackingConfig = PackingConfig(),
    order_by: str = "doc_id",
    shuffle_seed: int | None = None,
    max_lanes: int | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the stream into sequences of up to ``packing.length`` tokens.

    Returns one row per document piece: ``doc_id``, ``copy``, ``start`` and ``length`` in the document,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, the token ``ids``, and ``ids_crc32``, their checksum
    as little-endian 32-bit integers. Sequence IDs increase with the integer column ``order_by``, with gaps between
    lanes. Setting ``shuffle_seed`` randomizes the order instead, including that of duplicate rows, which are then
    tokenized only once.

    NULL or empty text yields only ``eos_id``, and long texts span multiple sequences. NULLs sort last, and ties are
    broken by a hash of ID and text. Duplicate rows are all packed, with ``copy`` numbering them from 0. Invalid UTF-8
    is replaced with U+FFFD. Other columns are ignored, and empty input produces empty output.

    The result does not depend on how ``docs`` is partitioned. It does depend on ``max_lanes``, which defaults to the
    session's shuffle partition count. The tokenizer's JSON file is read on the driver and is not needed on executors.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    id_dtype = np.dtype(
        "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    )
    tokenizer_json = tokenizer.to_str()

    def tokenize(batches):
        return (
            _tokenize_batch(batch, tokenizer_json, eos_id, id_dtype)
            for batch in split_batches(batches)
        )

    def pack(batches):
        for lane, documents in groupby(iter_rows(batches), itemgetter(0)):
            first_sequence_id = lane << 32
            for chunk in _chunk_documents(documents, packing.stretch_tokens):
                pieces = _pack_chunk(chunk, first_sequence_id, packing, id_dtype)
                first_sequence_id = pieces["sequence_id"][-1] + 1
                yield pieces

    input_df = select_columns(
        docs, *dict.fromkeys(["doc_id", "text", order_by])
    ).select(
        coalesce(col(order_by).cast("long"), lit(MAX_DOC_ID)).alias("position"),
        row_hash("doc_id", "text"),
        "doc_id",
        make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
    )
    if shuffle_seed is None:
        tokenized = checkpoint_reliably(
            map_batches(
                input_df.withColumn("copy", lit(0)), tokenize, _TOKENIZED_SCHEMA
            )
        )
    else:
        deduplicated = input_df.groupBy(*input_df.columns).agg(
            (count("*") - 1).alias("copy")
        )
        tokenized = checkpoint_reliably(
            map_batches(deduplicated, tokenize, _TOKENIZED_SCHEMA)
        )
        tokenized = tokenized.withColumn("copy", explode(sequence(lit(0), "copy")))
        tokenized = tokenized.withColumn(
            "position", xxhash64(lit(shuffle_seed), "row_hash", "copy")
        )
    n_lanes, lane = _assign_lanes(
        tokenized, packing.stretch_tokens, max_lanes or get_shuffle_partitions(docs)
    )
    partitioned = tokenized.select(lane.alias("lane"), "*").repartitionById(
        n_lanes, "lane"
    )
    return map_batches(
        partitioned.sortWithinPartitions("position", "row_hash"), pack, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = PackingConfig.length
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``input_ids``, and ``piece_lengths`` for the attention mask.

    Sequences are padded to ``length``, except those whose length is a power of two, which can be batched as is.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").cast("int").alias("filled")
    )
    padding = when(bit_count("filled") == 1, 0).otherwise(length - col("filled"))
    input_ids = concat(flatten("pieces.ids"), array_repeat(lit(pad_id), padding))
    return sequences.select(
        "sequence_id",
        input_ids.alias("input_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int, inner_penalty: int
) -> list[int]:
    """Return the cuts that minimize padding plus penalties, from the first to the last of the ascending ``positions``.

    A cut at any other position costs ``inner_penalty``, which no other penalty may exceed. Padding is total sequence
    capacity minus the token count, so a cut's cumulative cost is ``length`` per sequence up to it, plus their
    penalties. Its best predecessor is the cheapest cut within ``length``, kept at the front of a monotonic queue.

    Delaying an inner cut until its sequence is full never increases the cost. Only one therefore needs to be tried per
    cut popped from the front of the queue, so runtime scales with the number of sentences rather than tokens.
    """
    queue = deque([(0, positions[0], None)])

    def enqueue_cut(predecessor: tuple, position: int, penalty: int) -> None:
        cost = predecessor[0] + length + penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, predecessor))

    for position, penalty in zip(positions[1:], penalties[1:]):
        while (max_end := queue[0][1] + length) < position:
            enqueue_cut(queue.popleft(), max_end, inner_penalty)
        enqueue_cut(queue[0], position, penalty)

    cuts, cut = [], queue[-1]
    while cut:
        _, position, cut = cut
        cuts.append(position)
    return cuts[::-1]


def _tokenize_batch(
    docs: pa.RecordBatch, tokenizer_json: str, eos_id: int, id_dtype: np.dtype
) -> Columns:
    ids, bounds, ends = encoder_for(tokenizer_json).encode(docs["text"])
    # Keep the EOS token attached to the document's last sentence.
    ends = np.setdiff1d(ends, bounds)
    end_bounds = np.searchsorted(ends, bounds)
    ends = (ends - np.repeat(bounds[:-1], np.diff(end_bounds))).astype("<u4")
    ids = np.insert(ids, bounds[1:], eos_id).astype(id_dtype)
    token_counts = np.diff(bounds) + 1
    return {
        **{name: docs[name] for name in ("position", "row_hash", "doc_id", "copy")},
        "doc_tokens": token_counts,
        "ids": arrays.to_binary_column(
            ids.view(np.uint8), arrays.lengths_to_bounds(token_counts) * ids.itemsize
        ),
        "sentence_ends": arrays.to_binary_column(
            ends.view(np.uint8), end_bounds * ends.itemsize
        ),
    }


def _assign_lanes(
    tokenized: DataFrame, min_tokens: int, max_lanes: int
) -> tuple[int, Column]:
    """Return the lane count and a column that assigns rows to lanes with roughly equal token counts.

    As in range partitioning, boundaries are estimated from a sample, here of 64 sort keys per lane. Sampling is
    weighted by token count and hash-based, so the boundaries are deterministic.
    """
    total_tokens = tokenized.agg(F.sum("doc_tokens")).first()[0] or 0
    n_lanes = min(total_tokens // min_tokens, max_lanes)
    if n_lanes < 2:
        return 1, lit(0)
    step = max(1, total_tokens // (n_lanes * _SAMPLES_PER_LANE))
    samples = tokenized.filter(
        pmod(xxhash64(*_SORT_KEY_DTYPE.names), lit(step)) < col("doc_tokens")
    )
    samples = sorted(
        samples.groupBy(*_SORT_KEY_DTYPE.names)
        .agg(F.sum(greatest("doc_tokens", lit(step))))
        .collect()
    )
    cumulative_weights = arrays.lengths_to_bounds([weight for *_, weight in samples])
    boundary_indices = arrays.run_bounds(
        cumulative_weights[:-1] // (cumulative_weights[-1] // n_lanes + 1)
    )[1:-1]
    boundaries = np.array(
        [samples[index][:2] for index in boundary_indices], _SORT_KEY_DTYPE
    )

    @arrow_udf("int")
    def get_lane_ids(positions: pa.Array, hashes: pa.Array) -> pa.Array:
        sort_keys = np.rec.fromarrays(
            [positions.to_numpy(), hashes.to_numpy()], dtype=_SORT_KEY_DTYPE
        )
        return pa.array(
            np.searchsorted(boundaries, sort_keys, side="right"), pa.int32()
        )

    return len(boundaries) + 1, get_lane_ids(*_SORT_KEY_DTYPE.names)


def _chunk_documents(
    documents: Iterable[tuple], min_tokens: int
) -> Iterator[list[tuple]]:
    """Yield chunks of whole documents as lists of (doc ID, copy number, token count, token IDs, sentence ends)."""
    chunk, n_tokens = [], 0
    for _, duplicates in groupby(documents, itemgetter(1, 2)):
        for duplicate_index, (*_, doc_id, copy, size, ids, sentence_ends) in enumerate(
            duplicates
        ):
            chunk.append((doc_id, copy + duplicate_index, size, ids, sentence_ends))
            if (n_tokens := n_tokens + size) >= min_tokens:
                yield chunk
                chunk, n_tokens = [], 0
    if chunk:
        yield chunk


def _find_cut_candidates(
    bounds: np.ndarray, sentence_ends: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return a chunk's sorted document and sentence boundaries, and the cut penalty for each."""
    positions = np.concatenate([bounds, sentence_ends])
    penalties = np.repeat(
        [0, packing.sentence_cut_penalty], [len(bounds), len(sentence_ends)]
    )
    order = np.argsort(positions, kind="stable")
    return positions[order].tolist(), penalties[order].tolist()


def _pack_chunk(
    chunk: list[tuple],
    first_sequence_id: int,
    packing: PackingConfig,
    id_dtype: np.dtype,
) -> Columns:
    doc_ids, copy_numbers, token_counts, ids, sentence_ends = zip(*chunk)
    ids, bounds = np.frombuffer(b"".join(ids), id_dtype).astype(
        "<i4"
    ), arrays.lengths_to_bounds(token_counts)
    ends = np.frombuffer(b"".join(sentence_ends), "<u4")
    ends = ends + np.repeat(
        bounds[:-1], [len(buffer) // ends.itemsize for buffer in sentence_ends]
    )

    cuts = np.array(
        find_optimal_cuts(
            *_find_cut_candidates(bounds, ends, packing),
            packing.length,
            packing.inner_cut_penalty,
        )
    )
    piece_bounds = np.union1d(bounds, cuts)
    starts = piece_bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(offsets, starts, side="right") - 1 for offsets in (bounds, cuts)
    )
    return {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
        "copy": np.array(copy_numbers)[doc_indices],
        "start": starts - bounds[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": np.diff(bounds)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - cuts[sequence_indices],
        "ids": pa.ListArray.from_arrays(piece_bounds.astype(np.int32), ids),
        "ids_crc32": [
            zlib.crc32(ids[start:end]) for start, end in pairwise(piece_bounds.tolist())
        ],
    }
