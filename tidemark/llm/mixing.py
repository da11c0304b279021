"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are randomly ordered, repeated for as many epochs as its target requires, and split into
blocks of equal word count. Sources are assigned consecutive ranges, each as long as the source's block count. Slot k
of the schedule goes to the source whose range contains the k-th van der Corput point, and a source's r-th slot gets
its r-th block. The points cover every block once, so word targets are met exactly, and any prefix of the schedule is
within a few blocks of the target proportions. Only IDs and sizes are shuffled, never the text.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tidemark.functions.numbers import finite
from tidemark.llm.documents import (
    replicate_rows,
    select_columns,
    row_hash,
    text_or_empty,
)
from tidemark.llm.joins import (
    broadcast_or_salted_join,
    get_shuffle_partitions,
    with_exclusive_prefix_sum,
)
from tidemark.llm.scratch import checkpoint_reliably
from tidemark.llm.words import WORD_PATTERN
from tidemark.sources.inputs import create_local_dataframe

_HASH_COLUMNS = ("source", "text")


class Mixture(NamedTuple):
    """The per-document sampling totals and training schedule of a data mixture.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target``, ``taken`` (words sampled, including repeats) and ``row_hash``. ``schedule`` has one row per document
    segment in a block: the block's ``slot``, the segment's ``offset`` in it, ``source``, ``doc_id``, ``epoch``,
    ``first_word`` and ``n_words``. Slot numbers define the training order and are not contiguous.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Allocate ``fraction`` of the total word count to sources by ``weights``, a mapping or (source, weight) table.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. If
    every source is capped, the mixture is smaller than requested. Within a source, the number of times each document
    is sampled differs by at most one.

    NULL is treated as a regular source. Sources without a positive weight and NULL or blank texts contribute nothing.
    Long texts span multiple blocks. Duplicate rows and rows with NULL or non-unique IDs count as separate documents.
    Other columns are ignored, and empty input produces empty output. The result depends on ``seed`` but not on
    partitioning.
    """
    if fraction < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError("Need share >= 0, max_epochs >= 1 and block_words >= 1.")
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_local_dataframe(
            docs.sparkSession, weight_rows, "source STRING, weight DOUBLE"
        )

    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    row_id = monotonically_increasing_id().alias("serial")
    doc_sizes = checkpoint_reliably(
        select_columns(docs, "doc_id", *_HASH_COLUMNS).select(
            "doc_id", _source_join_key(), size, row_hash(*_HASH_COLUMNS), row_id
        )
    )
    sources = _compute_source_targets(doc_sizes, weights, fraction, max_epochs)
    doc_sizes = broadcast_or_salted_join(
        doc_sizes, sources, "stream", spread_by="serial"
    )

    blocks_per_source = ceil(col("quota") / block_words)
    n_blocks = sources.agg(F.sum(blocks_per_source)).first()[0] or 0
    segments = _split_into_blocks(doc_sizes, block_words, seed, n_blocks)
    schedule = segments.join(
        _assign_slots(sources.withColumn("blocks", blocks_per_source), n_blocks),
        ["stream", "block"],
    )

    sampled_words = schedule.groupBy("serial").agg(F.sum("n_words").alias("taken"))
    documents = doc_sizes.join(sampled_words, "serial", "left").fillna({"taken": 0})
    return Mixture(
        documents.select(
            "doc_id",
            "stream.source",
            "size",
            "source_size",
            "target",
            "taken",
            "row_hash",
        ),
        schedule.select(
            "slot",
            "offset",
            "stream.source",
            "doc_id",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def resample_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row by its sample count in ``mixture``, rounded for the one partially sampled row per source."""
    n_copies = coalesce(F.round(try_divide("taken", "size")), lit(0))
    return replicate_rows(docs, mixture.documents, n_copies, _HASH_COLUMNS)


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("stream")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, target and ``quota`` (the target rounded to whole words), backed by a checkpoint."""
    weight = col("weight")
    cap = col("source_size") * max_epochs
    weights = select_columns(weights, "source", "weight").filter(finite(weight) > 0)
    weights = weights.groupBy(_source_join_key()).agg(F.sum(weight).alias("weight"))
    source_sizes = doc_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_reliably(
        source_sizes.join(weights, "stream", "left").withColumn(
            "weight", coalesce(weight, lit(0.0))
        )
    )

    # Water-filling: increase the words per unit of weight until no additional source reaches its cap.
    words_per_weight = 0.0
    while True:
        is_below_cap = weight * words_per_weight < cap
        remaining_words = F.sum("source_size") * fraction - F.sum(
            when(is_below_cap, 0).otherwise(cap)
        )
        next_estimate = sources.agg(
            try_divide(remaining_words, F.sum(when(is_below_cap, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            break
        words_per_weight = next_estimate
    target = least(weight * words_per_weight, cap.cast("double"))
    return sources.select(
        "stream",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("quota"),
    )


def _split_into_blocks(
    doc_sizes: DataFrame, block_words: int, seed: int, n_blocks: int
) -> DataFrame:
    """Split each source's randomly ordered epochs, up to its quota, into numbered blocks of document segments."""
    size, start, quota, block = map(col, ("size", "start", "quota", "block"))
    epochs = sequence(lit(0), ceil(quota / col("source_size")).cast("int") - 1)
    copies = doc_sizes.filter((size > 0) & (quota > 0)).withColumn(
        "epoch", explode_outer(epochs)
    )
    copies = copies.withColumn(
        "draw", xxhash64(lit(seed), "epoch", "doc_id", "row_hash")
    )

    # Only duplicate rows tie on the random sort key, and their relative order does not affect the result.
    bucket = struct(
        "epoch", shiftright("draw", 63 - n_blocks.bit_length() // 2).alias("range")
    )
    copies = with_exclusive_prefix_sum(
        copies, "start", size, ["stream"], bucket, ["draw", "serial"]
    ).filter(start < quota)

    end = least(start + size, quota)
    block_ids = sequence(floor(start / block_words), floor((end - 1) / block_words))
    segment_start = greatest(start, block * block_words)
    segment_end = least(end, (block + 1) * block_words)
    return copies.withColumn("block", explode_outer(block_ids)).withColumns(
        {
            "offset": segment_start - block * block_words,
            "first_word": segment_start - start,
            "n_words": segment_end - segment_start,
        }
    )


def _assign_slots(sources: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each slot to a source, with its rank among that source's slots as ``block``."""
    n_bits = max(1, (n_blocks - 1).bit_length())
    slot = col("slot")
    point = col("point")
    first = col("first")
    bit_reversed = sum(
        shiftleft(shiftright(slot, bit).bitwiseAND(1), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    slots = sources.sparkSession.range(
        0, 2**n_bits, 1, min(get_shuffle_partitions(sources), 2**n_bits // 2**16 + 1)
    )
    points = (
        slots.toDF("slot").withColumn("point", bit_reversed).filter(point < n_blocks)
    )

    # Matching points to sources is a range join; bin the ranges to turn it into an equi-join.
    ranges = sources.filter(col("blocks") > 0)
    ranges = with_exclusive_prefix_sum(
        ranges,
        "first",
        col("blocks"),
        [],
        shiftright(xxhash64("stream"), 54),
        ["stream"],
    )
    last = first + col("blocks") - 1
    bins = sequence(shiftright(first, n_bits // 3), shiftright(last, n_bits // 3))
    ranges = ranges.withColumn("stretch", explode_outer(bins))
    points = points.withColumn("stretch", shiftright(point, n_bits // 3)).join(
        ranges, "stretch"
    )
    assignments = checkpoint_reliably(
        points.filter(point.between(first, last)).select("slot", "stream")
    )
    return with_exclusive_prefix_sum(
        assignments,
        "block",
        lit(1),
        ["stream"],
        shiftright(slot, n_bits // 2),
        ["slot"],
    )
