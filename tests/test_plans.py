"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from tests.support import write_landing_tables, make_quote_row
from tidemark.jobs.loaders import read_responses
from tidemark.operators.coins import cap_weighted_index
from tidemark.operators.model import fit_markets
from tidemark.plans import all_queries
from tidemark.plans.common import load_aligned_sources, load_index, read_quotes

MAX_SHUFFLES = {
    "split_date_ranges": 0,
    "reconcile_snapshots": 1,
    "join_sources": 1,
    "proxy_panel": 2,
    "pca_loadings": 2,
    "index_parameter_sweep": 2,
    "point_in_time_index": 2,
    "calendar_asof_panel": 2,
    "global_cap_index": 4,
    "detect_level_breaks": 5,
}
MAX_SHUFFLES_WITH_SKEW = {
    "top_n_by_cap": 2,
    "cap_weighted_index": 2,
    "coin_rolling_volatility": 2,
    "chain_linked_index": 4,
}


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan as text."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_queries_stay_within_shuffle_limit(spark, folder, plan_of, name):
    plan = plan_of(all_queries()[name](spark, folder))
    assert count_shuffles(plan) <= MAX_SHUFFLES[name]
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )


def test_index_plan_has_one_scan_per_log_two_shuffles_and_no_join(
    spark, folder, plan_of
):
    plan = plan_of(load_index(spark, folder))
    assert (
        plan.count("FileScan"),
        count_shuffles(plan),
        plan.count("ArrowEvalPython"),
    ) == (4, 2, 1)
    assert "Join" not in plan and "total_market_cap" not in plan


def test_build_computes_coverage_and_models_in_single_scan(spark, folder, plan_of):
    plan = plan_of(fit_markets(load_aligned_sources(spark, folder)))
    assert (
        plan.count("FileScan"),
        count_shuffles(plan),
        plan.count("ArrowEvalPython"),
    ) == (4, 2, 1)


def test_filtering_index_does_not_reevaluate_fit_udf(spark, folder, plan_of):
    assert (
        plan_of(
            load_index(spark, folder).filter("sentiment > 0 AND sentiment_delta > 0")
        ).count("ArrowEvalPython")
        == 1
    )


def test_skewed_market_quotes_are_reduced_before_shuffle(spark, folder, plan_of):
    _, ranking_stage, scan_stage = plan_of(
        cap_weighted_index(read_quotes(spark, folder))
    ).split("- Exchange ")
    assert re.search("WindowGroupLimit .* 100, Partial", ranking_stage)
    assert "partial_max_by" in scan_stage and "symbol" not in scan_stage


@pytest.mark.parametrize("name", MAX_SHUFFLES_WITH_SKEW)
def test_uniform_markets_shuffle_once_and_skew_adds_bounded_shuffles(
    spark, tmp_path, plan_of, name
):
    uniform_quotes = [
        make_quote_row("a", 1, 1, run, market=market)
        for market in range(2_000)
        for run in range(2)
    ]
    assert (
        count_shuffles(
            plan_of(
                all_queries()[name](
                    spark, write_landing_tables(tmp_path, coin_quotes=uniform_quotes)
                )
            )
        )
        == 1
    )
    skewed_quotes = [make_quote_row(f"coin-{i}", 1, 1, market=-1) for i in range(2_000)]
    shuffles_with_skew = count_shuffles(
        plan_of(
            all_queries()[name](
                spark, write_landing_tables(tmp_path, coin_quotes=skewed_quotes)
            )
        )
    )
    assert 1 < shuffles_with_skew <= 1 + MAX_SHUFFLES_WITH_SKEW[name]


def test_filters_do_not_reparse_response_body(spark, folder, plan_of):
    responses_df = (
        read_responses(spark, folder, "feed_payloads")
        .filter("size(coins) > 0")
        .select("coins")
    )
    assert sum("from_json" in line for line in plan_of(responses_df).splitlines()) == 1
