"""Test that each corpus pipeline stage takes effect on typical and edge-case inputs."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import create_documents_df, apply_word_edits, generate_text
from tests.support import rows


def ids(result) -> Counter:
    return Counter(row[0] for row in result.collect())


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, generate_text(n, 200), "en", "a" if n < 10 else "b") for n in range(70)
    ]
    low_quality = [
        (100, "too short"),
        (101, generate_text(101, 200).replace(" ", "$$$ ")),
        (102, None),
    ]
    duplicates = [
        (110, *clean[20][1:]),
        (111, apply_word_edits(clean[21][1], 1, 1) + " end", "en", "b"),
    ]
    create_documents_df(spark, clean + low_quality + duplicates).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == support.SCHEMA.names for df in stage_dfs)
    filtered, exact_deduped, fuzzy_deduped, mixed = map(ids, stage_dfs)
    assert filtered == Counter([*range(70), 110, 111])
    assert exact_deduped == filtered - Counter(
        [20]
    ) and fuzzy_deduped == exact_deduped - Counter([111])
    assert (
        [mixed[n] for n in range(10)] == [3] * 10
        and mixed.total() == 70
        and set(mixed) < set(fuzzy_deduped)
    )
    packed = rows(pieces_df.groupBy("doc_id", "copy", "doc_tokens").sum("length"))
    assert [row[:2] for row in packed] == sorted(
        (n, copy) for n, n_copies in mixed.items() for copy in range(n_copies)
    )
    assert all(doc_tokens == packed_tokens for *_, doc_tokens, packed_tokens in packed)


LEAST, GREAT = -(2**63), 2**63 - 2


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [1, 1, 1, None, None, LEAST, GREAT, 7]),
        ("exact_dedup", [1, 1, 3, 4, None, LEAST, GREAT, 5, 6, 7]),
        ("jaccard_join", [1, 1, 2, 3, 4, None, None, LEAST, 5, 6, 7]),
    ],
)
def test_filter_stages_preserve_schema_and_values_of_edge_case_rows(spark, name, kept):
    docs_df = support.with_conflicting_columns(
        create_documents_df(spark, support.make_edge_case_documents())
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes and ids(result_df) == Counter(kept)
    assert Counter(result_df.collect()) <= Counter(docs_df.collect())


def test_mixes_and_packs_edge_case_rows(spark):
    docs_df = support.with_conflicting_columns(
        create_documents_df(spark, support.make_edge_case_documents())
    )
    mixed_df = corpus_pipeline.mix(spark, docs_df, "")
    sampled_rows = Counter(mixed_df.collect())
    assert mixed_df.dtypes == docs_df.dtypes and sampled_rows <= Counter(
        docs_df.collect() * 3
    )
    assert all(support.split_words(row[1]) for row in sampled_rows)
    assert ids(corpus_pipeline.pack(spark, mixed_df, "").filter("start = 0")) == ids(
        mixed_df
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_id") == []
    )


def test_all_stages_tolerate_invalid_utf8(spark, tmp_path):
    # Synthetic invalid UTF-8: words made of lone continuation bytes, and an invalid byte after valid text.
    texts = [
        b" ".join(bytes([0x80 + n % 64, 0x80 + n // 64]) for n in range(70)),
        generate_text(0, 60).encode() + b" \xff",
    ]
    malformed_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id LONG, text BINARY"
    )
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 60)) for n in range(2, 40)]
    )
    docs_df = docs_df.union(
        malformed_df.selectExpr("doc_id", "string(text)", "'en'", "'web'")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert set(ids(corpus_pipeline.run(spark, str(tmp_path)))) == set(range(40))
