"""Connected components of a graph with 64-bit integer node IDs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from tidemark.llm import arrays
from tidemark.llm.joins import broadcast_or_salted_join
from tidemark.llm.scratch import ScratchSpace
from tidemark.llm.tasks import Columns, map_batches

LINKS_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, depth: int = 0
) -> DataFrame:
    """Return a materialised ``node`` to ``component`` mapping for the materialised edge list ``a``-``b``.

    Edges are split into partitions of bounded size. Each node is contracted into the first node, in a random order,
    that it can reach within a single partition, and the contracted graph is solved recursively. The graph shrinks by
    a constant factor per round (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
    Contractions", 2018). Each component is labelled with one of its node IDs.
    """
    edges, n_partitions = edges.select("a", "b"), edges.count() // LINKS_PER_TASK + 1
    local_roots = map_batches(
        edges.repartition(n_partitions),
        partial(_contract_edges, seed=depth),
        "node LONG, first LONG, turn LONG",
    )
    labels = scratch.table(
        local_roots.groupBy("node").agg(min_by("first", "turn").alias("component"))
    )
    if n_partitions == 1:
        return labels

    relabelled = broadcast_or_salted_join(
        edges, labels.toDF("a", "new_a"), "a", spread_by="b"
    )
    relabelled = broadcast_or_salted_join(
        relabelled, labels.toDF("b", "new_b"), "b", spread_by="a"
    ).filter(col("new_a") != col("new_b"))
    contracted = relabelled.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    )
    merged = connected_components(
        scratch.table(contracted.distinct()), scratch, depth + 1
    ).toDF("component", "merged")
    nodes = broadcast_or_salted_join(labels, merged, "component", spread_by="node")
    return scratch.table(
        nodes.select("node", coalesce("merged", "component").alias("component"))
    )


def _contract_edges(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[Columns]:
    """Yield each node in a partition with its local root (``first``) and that root's random sort key (``turn``)."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    ).ravel()
    sort_keys = arrays.splitmix64(arrays.splitmix64(endpoints) + np.uint64(seed))
    nodes = arrays.HashGroups(sort_keys)
    roots = np.arange(len(nodes.firsts))
    a, b = nodes.spread(roots).reshape(2, -1)
    while (a != b).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        a, b = roots[a], roots[b]
    root_indices = nodes.firsts[roots]
    yield {
        "node": endpoints[nodes.firsts],
        "first": endpoints[root_indices],
        "turn": (sort_keys[root_indices] >> np.uint64(1)).view(np.int64),
    }
