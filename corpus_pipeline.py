"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve their input columns, regardless of column names. See the operators in ``tidemark.llm`` for how NULL and
duplicate ids are handled. Identical rows are treated as ordinary duplicates, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.exact_dedup import drop_exact_duplicates
from tidemark.llm.jaccard_join import drop_near_duplicates
from tidemark.llm.mixing import mix_sources, resample_documents
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import drop_low_quality
from tidemark.llm.queries import (
    END_OF_DOCUMENT,
    assign_cyclic_weights,
    read_documents,
    get_tokenizer_path,
)
from tidemark.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are NULL, short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id. NULL text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. NULL and blank texts are always kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, repeating rows up to three times. NULL and blank texts are dropped."""
    return resample_documents(docs, mix_sources(docs, assign_cyclic_weights(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle and pack all rows into sequences. Repeated rows are spread apart and numbered by ``copy``."""
    return pack_documents(docs, get_tokenizer_path(), END_OF_DOCUMENT, shuffle_seed=0)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed document segments.

    Each stage writes Parquet to a subdirectory of ``output`` named after the stage, which the next stage reads.
    ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}", compression="zstd")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
