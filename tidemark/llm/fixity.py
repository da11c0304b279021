"""Fixity audit of WARC replicas using Merkle trees.

An archive's records are the leaves of its tree, at level 0. A level 1 node covers the records that start in one
64 KiB range of the file, and each higher node covers 16 ranges of the level below. Ranges have fixed offsets, so a
corrupt record changes only its own path to the root, even if record boundaries are lost. Trees are a few percent of
the archive size and can be persisted or built where a replica is stored, so an audit transfers no archive content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from tidemark.llm.documents import select_columns
from tidemark.llm.scratch import checkpoint_reliably, scratch_space
from tidemark.llm.tasks import map_batches, iter_rows
from tidemark.llm.warc import split_records
from tidemark.sources.inputs import union_all

# Right shift from a node's id to its parent's, per level. The root covers 4 GiB, more than a row can hold.
_LEVEL_SHIFTS = (16, 4, 4, 4, 4)
ROOT_LEVEL = len(_LEVEL_SHIFTS)

_NODE_SCHEMA = "archive STRING, level INT, node LONG, digest BINARY, length LONG, record_id STRING, url STRING, is_sound BOOLEAN"
_SIDES = ("expected", "found")


def build_merkle_trees(archives: DataFrame) -> DataFrame:
    """Build a Merkle tree per archive, with one row per node: ``archive``, ``level``, ``node`` and SHA-256 ``digest``.

    For leaves, ``node`` is the record offset, and ``length``, ``record_id``, ``url`` and ``is_sound`` are also set.
    A NULL name or content is treated as empty.
    """

    def build_trees(batches):
        for archive, content in iter_rows(batches, at_once=1):
            content, leaves = content or b"", []
            for record in split_records(content):
                digest = hashlib.sha256(
                    b"\0" + content[record.offset : record.offset + record.length]
                ).digest()
                header_values = map(
                    (record.fields or {}).get, ("warc-record-id", "warc-target-uri")
                )
                leaves.append(
                    (
                        record.offset,
                        digest,
                        record.length,
                        *header_values,
                        record.is_sound,
                    )
                )
            for level, nodes in enumerate(_build_tree_levels(leaves)):
                columns = zip(
                    ("node", "digest", "length", "record_id", "url", "is_sound"),
                    zip(*nodes),
                )
                yield {
                    "archive": [archive or ""] * len(nodes),
                    "level": [level] * len(nodes),
                    **dict(columns),
                }

    return map_batches(
        select_columns(archives, "archive", "content"), build_trees, _NODE_SCHEMA
    )


def diff_merkle_trees(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Find the records that differ between two materialized sets of trees, descending only into mismatched nodes.

    Returns ``archive``, ``finding``, ``offset``, ``length``, ``record_id``, ``url`` and ``replica_offset``, plus
    ``original_sound`` and ``replica_sound``, which indicate whether each side passes its own integrity checks.
    A record is *altered* in place, *moved* unchanged to another offset, *missing*, or *unexpected*. Record metadata
    comes from the original when available. Partition trees by ``level`` so that each step reads only one partition.
    """
    nodes = union_all(
        trees.withColumn("side", lit(side))
        for side, trees in zip(_SIDES, (original, replica))
    )
    # Compare both the min and max digest, since a duplicated archive name may have two different digests.
    digests = {side: _value_for_side(side, col("digest")) for side in _SIDES}
    digest_bounds = [
        struct(F.min(digest), F.max(digest)).alias(side)
        for side, digest in digests.items()
    ]

    candidates = nodes.filter(col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        mismatched = (
            candidates.groupBy("archive", "node")
            .agg(*digest_bounds)
            .filter(col("expected") != col("found"))
        )
        children = nodes.filter(col("level") == level).withColumn(
            "parent", shiftright("node", _LEVEL_SHIFTS[level])
        )
        parents = mismatched.select("archive", col("node").alias("parent"))
        candidates = children.join(parents, ["archive", "parent"])
    return _classify_leaf_differences(candidates.distinct())


def audit_replicas(original: DataFrame, replicas: Mapping[str, DataFrame]) -> DataFrame:
    """Compare named replicas with the ``original``. All inputs have ``archive`` and ``content`` columns.

    Returns the rows of :func:`diff_merkle_trees`, plus the ``replica`` name. An intact replica produces no rows. If an
    archive is missing, empty or NULL on one side, all records on the other side are reported. A duplicated archive
    counts once. Other columns are ignored, and empty input gives empty output.
    """
    if not replicas:
        raise ValueError("Name at least one replica.")
    with scratch_space(original.sparkSession) as scratch:
        original_trees = scratch.table(build_merkle_trees(original), "level")
        replica_trees = {
            name: scratch.table(build_merkle_trees(archives), "level")
            for name, archives in replicas.items()
        }
        reports = (
            diff_merkle_trees(original_trees, replica_trees[name]).select(
                lit(name).alias("replica"), "*"
            )
            for name in replica_trees
        )
        return checkpoint_reliably(union_all(reports))


def _build_tree_levels(leaves: list[tuple]) -> list[list[tuple]]:
    """Build the tree levels from the leaves up. Internal nodes are ``(id, digest)``; even an empty file has a root."""
    levels = [leaves]
    for shift in _LEVEL_SHIFTS:
        children_by_parent = groupby(levels[-1], lambda child: child[0] >> shift)
        levels.append(
            [
                (parent, _parent_digest(children))
                for parent, children in children_by_parent
            ]
        )
    return [*levels[:-1], levels[-1] or [(0, _parent_digest([]))]]


def _parent_digest(children) -> bytes:
    return hashlib.sha256(
        b"\1"
        + b"".join(node.to_bytes(8, "big") + digest for node, digest, *_ in children)
    ).digest()


def _value_for_side(side: str, value: Column) -> Column:
    return when(col("side") == side, value)


def _classify_leaf_differences(leaves: DataFrame) -> DataFrame:
    """Classify leaves under mismatched nodes by matching on offset and digest, then on digest, then on offset.

    All steps share one shuffle by archive. File size bounds the number of records per archive.
    """

    def has_match(*keys: str) -> Column:
        return count("*").over(Window.partitionBy("archive", *keys)) > 1

    occurrence = row_number().over(
        Window.partitionBy("archive", "side", "digest").orderBy("node")
    )
    leaves = (
        leaves.repartition("archive")
        .withColumn("is_intact", has_match("node", "digest"))
        .filter("NOT is_intact")
    )
    leaves = leaves.withColumn("turn", occurrence).withColumn(
        "has_moved", has_match("digest", "turn")
    )
    has_moved = col("has_moved")
    match_key = struct(
        when(has_moved, col("digest")),
        when(has_moved, col("turn")).otherwise(col("node")),
    )
    leaf = struct("node", "length", "record_id", "url", "is_sound")
    pairs = leaves.groupBy("archive", "has_moved", match_key).agg(
        *(F.max(_value_for_side(side, leaf)).alias(side) for side in _SIDES)
    )

    finding = (
        when(has_moved, "moved")
        .when(isnull("found"), "missing")
        .when(isnull("expected"), "unexpected")
    )
    record = coalesce(*_SIDES)
    return pairs.select(
        "archive",
        finding.otherwise("altered").alias("finding"),
        record["node"].alias("offset"),
        *(record[name].alias(name) for name in ("length", "record_id", "url")),
        col("found.node").alias("replica_offset"),
        col("expected.is_sound").alias("original_sound"),
        col("found.is_sound").alias("replica_sound"),
    )
