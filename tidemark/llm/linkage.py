"""Signature-based similarity join that verifies candidates without materializing all pairs of a large group.

``nodes`` is a materialized table with these columns:

``node``      a unique long ID
``postings``  the signatures under which the node is indexed
``probes``    the signatures it looks up; for any two similar nodes, one must probe a posting of the other
``rank``      a number from 0 to 1, lower for nodes that are likely to be at the centre of their cluster
``payload``   the serialized data needed for a comparison

Nodes are partitioned into tiles, and candidates are compared in cells, each pairing a tile with another or itself.
Tiles are bounded in bytes and node count, so a hot signature increases the number of cells but not their size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations, groupby, product
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tidemark.llm.graph import connected_components
from tidemark.llm.joins import broadcast_or_salted_join
from tidemark.llm.scratch import ScratchSpace
from tidemark.llm.tasks import map_batches, iter_rows

# Takes a cell's payloads and returns a function mapping two indices to their similarity, or None if they do not match.
Matcher = Callable[[Sequence[bytes]], Callable[[int, int], float | None]]

TILE_BYTES = 1 << 20
TILE_NODES = 512

_LINKS_PER_BATCH = 10_000


def find_connected_components(
    nodes: DataFrame, matcher: Matcher, scratch: ScratchSpace
) -> DataFrame:
    """Return a materialized table with the ``component`` of every ``node`` that has at least one link.

    The first pass compares each node with its top posting list heads, which connects a cluster of near-duplicates
    in linear time. The second pass compares every candidate pair not yet known to be connected, so the components
    are exact. It is quadratic only when many nodes narrowly fail to match each other.
    """
    heads = _get_posting_list_heads(nodes, scratch)
    top_heads = _select_top_heads(nodes, heads, scratch)
    members = _assign_tiles(
        top_heads.filter(col("node") != col("head")), col("head"), scratch
    )
    cells = members.select("tile", lit(0), "node", "node")
    cells = cells.union(members.select("tile", lit(1), "head", "head").distinct())
    links = _compare_candidates(
        cells.toDF("cell", "tile", "node", "component"),
        nodes,
        matcher,
        skip_connected=True,
    )
    components = connected_components(scratch.table(links), scratch)

    cells = _build_candidate_cells(nodes, heads, top_heads, components, scratch)
    links = scratch.table(
        _compare_candidates(cells, nodes, matcher, skip_connected=True).select("a", "b")
    )
    return (
        connected_components(links.union(components), scratch)
        if links.count()
        else components
    )


def find_similar_pairs(
    nodes: DataFrame, matcher: Matcher, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct matching pairs as ``a``, ``b`` and ``similarity``, with ``a`` < ``b``."""
    heads = _get_posting_list_heads(nodes, scratch)
    empty_components = nodes.select("node", col("node").alias("component")).filter(
        lit(False)
    )
    cells = _build_candidate_cells(
        nodes,
        heads,
        _select_top_heads(nodes, heads, scratch),
        empty_components,
        scratch,
    )
    links = _compare_candidates(cells, nodes, matcher, skip_connected=False)
    return links.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "similarity"
    ).distinct()


def _load() -> Column:
    """Return the fraction of a tile's capacity that a node uses."""
    return greatest(length("payload") / TILE_BYTES, lit(1 / TILE_NODES)).alias("load")


def _get_posting_list_heads(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ``size`` and ``head`` (node with the smallest rank) of every posting list that is probed."""
    rank = col("rank") + xxhash64("node") / 2.0**83
    postings = nodes.select(
        explode("postings").alias("signature"), "node", rank.alias("rank")
    )
    probes = nodes.select(explode("probes").alias("signature"))
    stats = postings.unionByName(probes, allowMissingColumns=True).groupBy("signature")
    stats = stats.agg(
        min_by("node", "rank").alias("head"),
        count("node").alias("size"),
        count("*").alias("uses"),
    )
    return scratch.table(
        stats.filter(col("size").between(1, col("uses") - 1)).drop("uses")
    )


def _select_top_heads(
    nodes: DataFrame, heads: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Select the top two heads per node by candidate count. The second can bridge two halves of a cluster."""
    probes = nodes.select("node", _load(), "probes").select(
        "node", "load", explode("probes").alias("signature")
    )
    votes = (
        probes.join(heads, "signature")
        .groupBy("node", "load", "head")
        .agg(F.sum("size").alias("votes"))
    )
    head_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("votes"), "head")
    )
    return scratch.table(
        votes.select("node", "load", "head", head_rank.alias("place")).filter(
            col("place") <= 2
        )
    )


def _assign_tiles(
    members: DataFrame, group_key: Column, scratch: ScratchSpace
) -> DataFrame:
    """Add a ``tile`` column that hash-partitions each group into as many tiles as its total load requires."""
    members = members.withColumn("family", group_key)
    tile_counts = members.groupBy("family").agg(ceil(F.sum("load")).alias("tiles"))
    members = broadcast_or_salted_join(
        members,
        scratch.table(tile_counts.filter(col("tiles") > 1)),
        "family",
        spread_by="node",
    )
    tile = xxhash64("family", pmod(xxhash64("node"), coalesce("tiles", lit(1))))
    return members.withColumn("tile", tile).drop("family", "tiles")


def _build_candidate_cells(
    nodes: DataFrame,
    heads: DataFrame,
    top_heads: DataFrame,
    components: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build cells covering every candidate pair that is not already connected in ``components``.

    A node is replicated once per tile it is compared with, so nodes connected by their top heads are co-located.
    """
    clusters = connected_components(
        top_heads.selectExpr("node AS a", "head AS b"), scratch
    ).toDF("node", "circle")
    members = nodes.select("node", _load(), "probes", "postings").join(
        clusters, "node", "left"
    )
    members = scratch.table(members.join(components, "node", "left"))
    members = _assign_tiles(
        members, xxhash64(coalesce("circle", "node"), isnull("component")), scratch
    )
    roles = array(
        struct(lit(True).alias("is_probe"), col("probes").alias("signatures")),
        struct(lit(False).alias("is_probe"), col("postings").alias("signatures")),
    )
    entries = members.select(
        "node", "tile", coalesce("component", "node").alias("component"), inline(roles)
    )
    entries = entries.withColumn("signature", explode("signatures"))

    # Most nodes in a hot posting list are in its head's component. Probes from outside that component join the whole
    # list, while probes from inside join only outside postings, so pairs within the component never share a join key.
    head_components = heads.join(
        components.toDF("head", "home"), "head", "left"
    ).select("signature", coalesce("home", "head"))
    in_component = col("component") == col("home")
    sides = (
        when(col("is_probe"), array(in_component))
        .when(in_component, lit([False]))
        .otherwise(lit([False, True]))
    )
    entries = entries.join(
        head_components.toDF("signature", "home"), "signature"
    ).withColumn("side", explode(sides))
    join_key = xxhash64("signature", "side").alias("key")
    entries = scratch.table(
        entries.select(join_key, "is_probe", "node", "component", "tile")
    )

    partner_tiles = entries.groupBy(
        "key", (~col("is_probe")).alias("is_probe"), col("tile").alias("partner")
    )
    partner_tiles = partner_tiles.agg(
        F.min("component").alias("least"), F.max("component").alias("greatest")
    )
    candidates = entries.join(partner_tiles, ["key", "is_probe"])
    candidates = candidates.filter(
        (col("component") != col("least")) | (col("component") != col("greatest"))
    )
    cell = xxhash64(least("tile", "partner"), greatest("tile", "partner"))
    return candidates.select(cell.alias("cell"), "tile", "node", "component").distinct()


def _compare_candidates(
    cells: DataFrame, nodes: DataFrame, matcher: Matcher, skip_connected: bool
) -> DataFrame:
    """Return the links between each cell's two tiles, or within the tile if the cell has only one."""

    def compare_batches(batches):
        links = []
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            links.extend(_find_links_in_cell(list(rows), matcher, skip_connected))
            if len(links) >= _LINKS_PER_BATCH:
                yield dict(zip(("a", "b", "similarity"), zip(*links)))
                links = []
        if links:
            yield dict(zip(("a", "b", "similarity"), zip(*links)))

    candidates = (
        cells.join(nodes.select("node", "payload"), "node")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    candidates = candidates.select("cell", "tile", "node", "component", "payload")
    return map_batches(candidates, compare_batches, "a LONG, b LONG, similarity DOUBLE")


def _find_links_in_cell(
    rows: list[tuple], matcher: Matcher, skip_connected: bool
) -> Iterator[tuple[int, int, float]]:
    _, tiles, nodes, components, payloads = zip(*rows)
    similarity_fn = matcher(payloads)
    left = [index for index, tile in enumerate(tiles) if tile == tiles[0]]
    right = [index for index, tile in enumerate(tiles) if tile != tiles[0]]
    for i, j in product(left, right) if right else combinations(left, 2):
        if (
            components[i] != components[j]
            and (similarity := similarity_fn(i, j)) is not None
        ):
            yield nodes[i], nodes[j], similarity
            if skip_connected:
                old_label, new_label = components[j], components[i]
                components = [
                    new_label if component == old_label else component
                    for component in components
                ]
