"""Test quality metrics against a Python reference, fitted models against known parameters, and verdicts against labels."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import create_documents_df, sort_rows, generate_text, split_words
from tests.support import rows
from tidemark.llm import queries
from tidemark.llm.quality import evaluate_quality
from tidemark.llm.robust import chi_square_quantile, fit_mcd
from tidemark.llm.scratch import scratch_space
from tidemark.sources.inputs import create_local_dataframe

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id: int | None, text: str | None, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    characters = b"".join(words).decode()
    metrics = (
        len(words),
        len(characters),
        sum(map(characters.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *metrics, len(words) < 50 or 2 * n_repeat_words > len(words)


@pytest.fixture(scope="module")
def verdicts(spark, sample):
    return queries.quality_verdicts(spark, sample)


def test_query_metrics_match_reference(verdicts, sample):
    assert rows(verdicts, *METRIC_COLUMNS) == [
        reference_quality_metrics(*row)
        for row in sorted(support.load_sample_documents(sample))
    ]
    assert verdicts.filter("base_failed AND kept").isEmpty()


def test_verdicts_agree_with_held_out_labels(spark, verdicts, sample):
    labelled_df = verdicts.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = rows(
        labelled_df.selectExpr("quality", "int(kept)").groupBy("quality").avg("kept")
    )
    assert high_quality_pass_rate >= 0.995 and low_quality_pass_rate <= 0.1


def test_chi_square_quantiles_match_tabulated_values():
    actual = [
        chi_square_quantile(*case)
        for case in ((0.95, 1), (0.975, 2), (0.5, 5), (0.99, 6))
    ]
    assert actual == pytest.approx([3.8415, 7.3778, 4.3515, 16.8119], abs=1e-4)


def test_mcd_recovers_center_and_covariance_per_group_with_one_third_outliers(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    true_params = {1: ([0, 0], [[1, 0.9], [0.9, 1]]), 2: ([10, -5], [[4, -1], [-1, 1]])}
    points = [(3, [0.0, 0.0])]
    for group, (center, covariance) in true_params.items():
        outliers = rng.normal(np.add(center, [6, 6 * (-1) ** group]), 0.3, (1000, 2))
        vectors = np.vstack(
            [rng.multivariate_normal(center, covariance, 2000), outliers]
        )
        points += [(group, vector) for vector in vectors.tolist()]
    points_df = create_local_dataframe(
        spark, points, "group LONG, vector ARRAY<DOUBLE>"
    )
    with scratch_space(spark) as scratch:
        models = dict(
            fit_mcd(
                scratch.table(points_df), [0.01, 0.01], scratch, min_rows=2
            ).collect()
        )
    assert set(models) == set(true_params)
    for group, (center, covariance) in true_params.items():
        whitening = np.zeros((2, 2))
        whitening[np.tril_indices(2)] = models[group].whitening
        assert models[group].center == pytest.approx(center, abs=0.15)
        assert whitening @ covariance @ whitening.T == pytest.approx(
            np.eye(2), abs=0.15
        )


def test_outlier_detection_is_per_source_and_robust_to_duplicates(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 200).replace(" ", " | ")

    documents = [
        (n, generate_text(n, random.Random(n).randrange(60, 400)), "en", "web")
        for n in range(80)
    ]
    documents += [(100 + n, generate_table_text(n), "en", "tables") for n in range(30)]
    documents += [(200, generate_table_text(50), "en", "web")] * 200 + [
        (201, generate_text(51, 90).upper(), "en", "tiny")
    ]
    documents += [
        (202, generate_text(52, 90), "en", "tiny"),
        (203, generate_table_text(53), "xx", "web"),
        (204, generate_text(54, 20_000)),
    ]
    actual, repartitioned = (
        rows(
            evaluate_quality(create_documents_df(spark, documents, n)),
            "doc_id",
            "kept",
            "distance",
        )
        for n in (2, 7)
    )
    assert actual == repartitioned and {
        doc_id for doc_id, passed, _ in actual if not passed
    } == {200, 201}


def test_word_count_and_repetition_thresholds_at_boundary_values(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join(
            [f"w{index}" for index in range(n_distinct)] + ["x"] * n_repeated
        )

    docs_df = create_documents_df(
        spark,
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
        ),
    )
    assert rows(evaluate_quality(docs_df), "doc_id", "kept") == list(
        enumerate([False, True, True, False])
    )


@pytest.mark.parametrize(
    "documents",
    [[*support.make_edge_case_documents(), (9, "a\n \n \na\na\r\n")], []],
    ids=["odd", "empty"],
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, documents):
    result_df = evaluate_quality(
        support.with_conflicting_columns(create_documents_df(spark, documents))
    )
    expected = [reference_quality_metrics(*row) for row in documents]
    assert rows(result_df, *METRIC_COLUMNS, "kept") == sort_rows(
        (*row, not row[-1]) for row in expected
    )
