"""Exact deduplication with content-defined chunking, using only Spark SQL functions.

Chunk boundaries depend on content, so duplicates and shared passages produce the same chunks at any offset. Each
distinct chunk is shuffled once to check for digest collisions. After that, a document is represented by its chunk
manifest (``recipe``), a list of chunk identifiers about 1% of its size. Equal manifests guarantee equal texts, even
if hashes collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    flatten,
    get,
    is_valid_utf8,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.documents import (
    replicate_rows,
    select_columns,
    row_hash,
    text_or_empty,
)
from tidemark.llm.joins import salted_left_join
from tidemark.llm.scratch import checkpoint_reliably

# Chunks consist of whole atoms: sentences or lines, split after 256 characters.
_ATOM_PATTERN = r"[^.!?\n]{1,256}+[.!?\n]{0,8}+|[.!?\n]{1,256}+"
_MAX_ATOMS_PER_CHUNK = 128


def exact_duplicate_groups(
    docs: DataFrame, chunk_bytes: int = 1024, digest_bits: int = 64
) -> DataFrame:
    """Group documents with byte-identical texts and mark the one with the largest id as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` (true for one row per group),
    ``text_sha256``, ``recipe`` and ``row_hash``. ``chunk_bytes`` (the average chunk size) and ``digest_bits``
    affect only ``recipe``.

    NULL and empty texts form one group. A NULL id sorts below all others. If rows tie on id, as duplicate rows do,
    only one is kept. Other columns are ignored, and empty input gives empty output.
    """
    if chunk_bytes < 1 or not 1 <= digest_bits <= 64:
        raise ValueError("Need chunk_bytes >= 1, and 1 to 64 digest bits.")
    chunked_df = _with_chunks(select_columns(docs, "doc_id", "text"), chunk_bytes)
    manifests = checkpoint_reliably(
        _build_chunk_manifests(chunked_df, digest_bits).withColumn(
            "serial", monotonically_increasing_id()
        )
    )

    sort_key = struct("doc_id", "row_hash", "serial")
    groups = manifests.groupBy("recipe").agg(
        F.max(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    joined_df = salted_left_join(
        manifests, groups.filter(col("group_size") > 1), "recipe", spread_by="serial"
    )
    representative = coalesce("keeper", sort_key)
    return joined_df.select(
        "doc_id",
        representative["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (representative["serial"] == col("serial")).alias("kept"),
        "text_sha256",
        "recipe",
        "row_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicate_groups`, preserving all columns."""
    return replicate_rows(docs, exact_duplicate_groups(docs), col("kept"), ["text"])


def _with_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Add ``chunks``. An atom's hash decides whether it ends a chunk, with probability proportional to its length."""
    text = text_or_empty()
    atoms = col("atoms")
    ends = col("ends")
    max_atoms = lit(_MAX_ATOMS_PER_CHUNK)
    # Don't split invalid UTF-8: a regex would treat all malformed bytes as the same character.
    split_text = when(
        is_valid_utf8(text), regexp_extract_all(text, lit(_ATOM_PATTERN), 0)
    ).otherwise(array(text))

    def get_boundary_after(atom: Column, index: Column) -> Column:
        is_boundary = pmod(xxhash64(atom), lit(chunk_bytes)) < octet_length(atom)
        return when(is_boundary | (index + 1 == size(atoms)), index + 1)

    def build_chunks(end: Column, index: Column) -> Column:
        starts = sequence(coalesce(get(ends, index - 1), lit(0)), end - 1, max_atoms)
        return transform(
            starts,
            lambda start: array_join(
                F.slice(atoms, start + 1, least(end - start, max_atoms)), ""
            ),
        )

    df = df.withColumn("atoms", split_text).withColumn(
        "ends", array_compact(transform(atoms, get_boundary_after))
    )
    return df.select(
        "doc_id", "text", flatten(transform(ends, build_chunks)).alias("chunks")
    )


def _build_chunk_manifests(chunked_df: DataFrame, digest_bits: int) -> DataFrame:
    """Build each row's manifest. A chunk is identified by its digest and its rank among distinct colliding chunks.

    A manifest holds ``digests`` and ``variants``, the position and rank of each chunk with a digest collision.
    """

    def compute_digest(chunk: Column) -> Column:
        return shiftright(xxhash64(chunk), 64 - digest_bits)

    chunks = chunked_df.select(explode_outer("chunks").alias("chunk"))
    digest_counts = (
        chunks.distinct()
        .groupBy(compute_digest(col("chunk")).alias("digest"))
        .agg(count("chunk").alias("claims"))
    )
    collisions = checkpoint_reliably(
        digest_counts.filter(col("claims") > 1).select("digest")
    )

    metadata_cols = (
        col("doc_id"),
        row_hash("text"),
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    df = chunked_df.select(
        *metadata_cols, transform("chunks", compute_digest).alias("digests"), "chunks"
    )
    if collisions.isEmpty():
        df = df.withColumn(
            "variants", lit(None).cast("array<struct<position: int, rank: int>>")
        )
    else:
        df = checkpoint_reliably(df.withColumn("row", monotonically_increasing_id()))
        occurrences = df.select("row", posexplode("chunks").alias("position", "chunk"))
        occurrences = occurrences.withColumn(
            "digest", compute_digest(col("chunk"))
        ).join(collisions, "digest", "left_semi")
        rank = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
        ranks = (
            occurrences.select("digest", "chunk")
            .distinct()
            .select("chunk", rank.alias("rank"))
        )
        variants = array_sort(collect_list(struct("position", "rank"))).alias(
            "variants"
        )
        df = df.join(
            salted_left_join(occurrences, ranks, "chunk", "row")
            .groupBy("row")
            .agg(variants),
            "row",
            "left",
        )
    return df.select(
        "doc_id",
        "row_hash",
        "text_sha256",
        struct("digests", "variants").alias("recipe"),
    )
