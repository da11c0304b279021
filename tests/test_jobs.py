"""Tests for batch job outputs, reports, failure handling and restart recovery."""

import csv
import shutil
from pathlib import Path

import pyarrow.compute as pc
import pytest

from tests.support import (
    Stop,
    assert_tables_equal,
    make_timestamp,
    make_market_responses,
    day,
    epoch,
    history_response,
    write_landing_tables,
    make_backfill_logs,
    generate_market_measures,
    response,
    rows,
    run_reference_query,
)
from tidemark.catalog import RESPONSE_KEYS, MARKET, SEARCH, SOCIAL, Settings
from tidemark.jobs import daily, models
from tidemark.jobs.backfill import backfill, backfill_source
from tidemark.jobs.build import (
    MissingSourceError,
    build_index,
    build_panel,
    build_pooled_index,
)
from tidemark.operators import backtest
from tidemark.operators.reconcile import distinct_lines
from tidemark.plans.common import load_aligned_sources
from tidemark.sources import paths
from tidemark.sources.store import OutputStore, SnapshotStore


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def make_score_payload(value: int) -> dict:
    return {"data": [{"timestamp": str(epoch(0)), "value": str(value)}]}


def test_build_reports_models_and_skipped_markets(spark, tmp_path, output):
    logs = make_backfill_logs(
        {
            market: generate_market_measures(market, days)
            for market, days in {1: 60, 2: 36, 3: 5, 4: 60}.items()
        }
    )
    logs["search_log"] = [line for line in logs["search_log"] if line[0] != 4]
    output_store = build_index(spark, write_landing_tables(tmp_path, **logs), output)
    assert rows(output_store.market_report.read()) == [
        (1, "", 31, "built"),
        (2, "", 7, "too_short"),
        (3, "", 0, "too_short"),
        (4, "search", 0, "missing_source"),
    ]
    assert rows(output_store.loadings.read(), "market_id") == [(1,)] * 7


def test_build_overwrites_index_unless_source_is_missing(spark, tmp_path, output):
    first_measures, second_measures = (
        {market: generate_market_measures(market, 37)} for market in (1, 2)
    )
    build_index(
        spark,
        write_landing_tables(tmp_path / "first", **make_backfill_logs(first_measures)),
        output,
    )
    build_index(
        spark,
        write_landing_tables(
            tmp_path / "second", **make_backfill_logs(second_measures)
        ),
        output,
    )
    with pytest.raises(MissingSourceError, match="social"):
        build_index(
            spark,
            write_landing_tables(
                tmp_path / "third",
                **make_backfill_logs(first_measures) | {"social_log": []},
            ),
            output,
        )
    assert rows(OutputStore(spark, output).index.read(), "market_id") == [(2,)] * 8


def test_single_market_pool_matches_per_market_index_and_loadings(
    spark, tmp_path, output
):
    logs_dir = write_landing_tables(
        tmp_path, **make_backfill_logs({1: generate_market_measures(1, 80)})
    )
    pooled_df = build_pooled_index(spark, logs_dir, output)
    output_store = build_index(spark, logs_dir, output)
    assert_tables_equal(pooled_df, output_store.index.read().select(*pooled_df.columns))
    pooled_loadings_df = output_store.pooled_loadings.read()
    assert_tables_equal(
        pooled_loadings_df,
        output_store.loadings.read().select(*pooled_loadings_df.columns),
    )


def test_rerun_overwrites_only_its_own_snapshot_file(spark, tmp_path):
    file_keys = [
        (1, False, 0),
        (1, False, 1),
        (1, True, 0),
        (2, False, 0),
        (3, False, 0),
    ]
    log = [
        (market, is_backfill, day(run), n, day(-n), 5)
        for market, is_backfill, run in file_keys
        for n in (1, 2)
    ]
    reruns = [
        response("fear_greed", body, market)
        for market, body in enumerate([make_score_payload(9), {"data": []}, "{"], 1)
    ]
    landing_dir = write_landing_tables(tmp_path, social_log=log, feed_payloads=reruns)
    daily.ingest(spark, landing_dir, landing_dir, sources=[SOCIAL])
    lines = rows(
        SnapshotStore(spark, landing_dir).lines(),
        "market_id",
        "is_backfill",
        "run_date",
        "social_score",
    )
    assert lines == [(1, False, day(0), 9), *((*line[:3], 5) for line in log[2:])]


def test_post_counts_are_opt_in_and_never_used_as_fallback(spark, tmp_path, store):
    page = (1, day(0), make_timestamp(0), 200, 'new Dygraph(el,[["2024/01/01",500]])')
    landing_dir = write_landing_tables(
        tmp_path,
        feed_payloads=[response("fear_greed", None, status=503)],
        chart_pages=[page],
    )
    assert daily.ingest(spark, landing_dir, store, sources=[SOCIAL]) == [
        daily.StepResult("social", 0)
    ]
    assert daily.ingest(
        spark, landing_dir, store, Settings(use_post_counts=True), [SOCIAL]
    ) == [daily.StepResult("social", 1)]


def test_ingest_reads_custom_keyword_and_fails_on_unknown_keyword(
    spark, data_dir, store
):
    landing_dir = str(data_dir / "sf0.001")
    steps = [
        daily.ingest(spark, landing_dir, store, Settings(keyword=keyword), [SEARCH])
        for keyword in ("stablecoin", "stable")
    ]
    assert [step.outcome for (step,) in steps] == ["saved", "failed"]
    exports_df = spark.read.parquet(f"{landing_dir}/search_exports.parquet")
    saved_rows = rows(
        SnapshotStore(spark, store).lines(), "market_id", "obs_date", "search_interest"
    )
    assert set(saved_rows) <= set(
        rows(exports_df, "market_id", "obs_date", "stablecoin")
    )


def test_corrupt_source_does_not_block_other_sources_or_rebuild(
    spark, tmp_path, awkward, store, output
):
    landing_dir = shutil.copytree(awkward, tmp_path / "landing")
    # Simulate corruption with a file that is not valid Parquet.
    Path(landing_dir, "search_exports.parquet", "cut.parquet").write_text("cut off")
    snapshots = SnapshotStore.start_from(spark, awkward, store)
    steps = daily.daily_update(spark, str(landing_dir), store, output)
    assert {step.name for step in steps if step.outcome == "saved"} == {
        "market",
        "onchain",
        "social",
        "index",
    }
    logged_steps = rows(snapshots.step_log.read(), "step", "outcome", "row_count")
    assert logged_steps == sorted(
        (step.name, step.outcome, step.row_count) for step in steps
    )
    assert ("search", "failed", 0) in logged_steps


@pytest.mark.parametrize(
    ("table", "nth"), [("/quarantine/", 1), ("/snapshots/", 3), ("/index/", 1)]
)
def test_interrupted_daily_update_can_be_retried(
    spark, awkward, store, output, stopping_at, table, nth
):
    snapshots = SnapshotStore.start_from(spark, awkward, store)
    with stopping_at(table, nth), pytest.raises(Stop):
        daily.daily_update(spark, awkward, store, output)
    assert not OutputStore(spark, output).index.exists()
    daily.daily_update(spark, awkward, store, output)
    assert_tables_equal(
        distinct_lines(snapshots.lines()),
        run_reference_query(awkward, "upsert_snapshots"),
    )
    assert_tables_equal(
        OutputStore(spark, output).index.read(),
        run_reference_query(awkward, "daily_update"),
    )
    quarantined_df = snapshots.quarantine.responses.read().select(
        *RESPONSE_KEYS, "reason"
    )
    assert_tables_equal(
        quarantined_df,
        run_reference_query(awkward, "quarantine_payloads").filter(
            ~pc.field("is_backfill")
        ),
    )


def test_backfill_stops_market_at_first_empty_source(spark, tmp_path):
    points = [[1000 * epoch(0), 7]]
    payloads = [
        history_response(
            "market_chart", {"prices": points, "total_volumes": points}, run=1
        ),
        history_response("address_chart", {"values": []}, run=1),
        history_response("fear_greed", make_score_payload(9), run=1),
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        history_payloads=payloads,
        search_exports=[],
        **make_backfill_logs({1: generate_market_measures(1, 2)}),
    )
    report_df = backfill(spark, landing_dir, landing_dir)
    assert rows(report_df, "step_no", "source_name", "rows_saved", "outcome") == [
        (1, "market", 1, "loaded"),
        (2, "onchain", 0, "stopped"),
        (3, "social", 0, "skipped"),
        (4, "search", 0, "skipped"),
    ]
    snapshots = SnapshotStore(spark, landing_dir)
    assert rows(snapshots.lines().groupBy("source_name", "run_date").count()) == [
        ("market", day(1), 1),
        *((source, day(0), 2) for source in ("onchain", "search", "social")),
    ]
    assert rows(snapshots.quarantine.responses.read(), "feed", "reason") == [
        ("address_chart", "shape")
    ]


def test_saved_models_score_only_days_after_training(spark, tmp_path, output):
    measures = generate_market_measures(1, 75)
    models.train(
        spark,
        write_landing_tables(
            tmp_path / "early", **make_backfill_logs({1: measures[:70]})
        ),
        output,
    )
    scores_df = models.score(
        spark,
        write_landing_tables(
            tmp_path / "late", **make_backfill_logs({1: measures, 2: measures})
        ),
        output,
    )
    assert rows(scores_df, "market_id", "obs_date", "trained_through") == [
        (1, day(n), day(69)) for n in range(70, 75)
    ]


def test_scoring_uses_window_and_lag_of_saved_model(spark, tmp_path, output):
    measures = generate_market_measures(1, 75)
    training_dir, scoring_dir = (
        write_landing_tables(
            tmp_path / str(days), **make_backfill_logs({1: measures[:days]})
        )
        for days in (70, 75)
    )
    models.train(spark, training_dir, output, Settings(volatility_rows=5, lag_rows=2))
    features_df = backtest.build_unscaled_features(
        load_aligned_sources(spark, scoring_dir), window_rows=5, lag_rows=2
    )
    expected_df = backtest.score_new_days(
        features_df, backtest.train_models(features_df, held_out_rows=5)
    )
    assert_tables_equal(models.score(spark, scoring_dir, output), expected_df)


def test_csv_readers_see_only_latest_index(spark, tmp_path, output):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    first_logs_dir = write_landing_tables(
        tmp_path / "first",
        **make_backfill_logs(
            {market: generate_market_measures(market, 40) for market in range(9)}
        ),
    )
    build_index(no_aqe_session, first_logs_dir, output, Settings(csv=True))
    Path(output, "index_csv", "_notes.txt").write_text("someone else's")
    build_index(
        spark,
        write_landing_tables(
            tmp_path / "second",
            **make_backfill_logs({2: generate_market_measures(2, 37)}),
        ),
        output,
        Settings(csv=True),
    )

    part_files = sorted(Path(output, "index_csv").glob("*.csv"))
    exported_keys = [
        (row["market_id"], row["obs_date"])
        for path in part_files
        for row in csv.DictReader(path.read_text().split())
    ]
    assert len(part_files) > 1 and exported_keys == [
        ("2", str(day(offset))) for offset in range(29, 37)
    ]
    assert spark.read.csv(f"{output}/index_csv", header=True).count() == 8
    assert Path(output, "index_csv", "_notes.txt").exists()


def test_incremental_ingest_saves_only_changed_snapshots(spark, tmp_path, store):
    def ingest_payloads(payloads: list[tuple]) -> list[tuple]:
        tables = {"feed_payloads": payloads} if payloads else {}
        (step,) = daily.ingest(
            spark,
            write_landing_tables(tmp_path / "landing zone", **tables),
            store,
            sources=[MARKET],
        )
        assert step.error is None
        return rows(step.rows, "run_date", "price_index") if step.row_count else []

    initial_payloads = (
        make_market_responses(1, run=0)
        + make_market_responses(2, run=1)
        + [response("global", "{", run=2)]
    )
    assert ingest_payloads(initial_payloads) == [(day(0), 1), (day(1), 2)]
    assert (
        ingest_payloads([])
        == ingest_payloads(initial_payloads)
        == ingest_payloads([response("markets", None, run=1, hour=5, status=503)])
        == []
    )
    assert ingest_payloads(
        make_market_responses(3, run=0, hour=9)
        + make_market_responses(4, run=1, hour=0)
    ) == [(day(0), 3)]
    assert ingest_payloads([response("markets", "[{", run=0, hour=9, page=2)]) == [
        (day(0), 1)
    ]
    coins_response, global_response = make_market_responses(5, run=400)
    assert (ingest_payloads([coins_response]), ingest_payloads([global_response])) == (
        [],
        [(day(400), 5)],
    )
    quarantined_df = SnapshotStore(
        spark, store
    ).quarantine.responses.read_with_version()
    assert rows(quarantined_df.filter("feed = 'global'"), "version") == [(1,)]


def test_interrupted_store_init_can_be_retried_only_with_same_logs(
    spark, monkeypatch, awkward, store
):
    def create_empty_file_and_fail(spark, path, content):
        original_create_file(spark, path, b"")
        raise Stop(path)

    original_create_file = paths.create_file
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(paths, "create_file", create_empty_file_and_fail)
        SnapshotStore.start_from(spark, awkward, store)
    for _ in range(2):
        assert not SnapshotStore.start_from(spark, awkward, store).lines().isEmpty()
    with pytest.raises(ValueError, match="already builds on"):
        SnapshotStore.start_from(spark, f"{awkward}-other", store)


def test_panel_reports_markets_with_missing_sources(spark, tmp_path, output):
    logs = make_backfill_logs({1: generate_market_measures(1, 31)})
    logs["search_log"].append((2, False, day(0), 1, day(0), 5))
    assert (
        rows(
            build_panel(spark, write_landing_tables(tmp_path, **logs), output),
            "market_id",
        )
        == [(1,)] * 2
    )
    assert rows(OutputStore(spark, output).incomplete_markets.read()) == [
        (2, "market,onchain,social")
    ]


@pytest.mark.parametrize("is_history", [False, True])
def test_pages_with_invalid_date_or_number_are_quarantined(
    spark, tmp_path, store, is_history
):
    points = ['["2024/01/01",5]', '["2024/02/30",5]', '["2024/01/01",1.2.3]']
    pages = [
        (market, day(0), make_timestamp(0), 200, f"new Dygraph(el,[{point}])")
        for market, point in enumerate(points)
    ]
    landing_dir = write_landing_tables(tmp_path, chart_pages=pages * 2)
    settings = Settings(use_post_counts=True)
    if is_history:
        backfill_source(spark, landing_dir, store, SOCIAL, settings)
    else:
        daily.ingest(spark, landing_dir, store, settings, [SOCIAL])
    snapshots = SnapshotStore(spark, store)
    assert rows(snapshots.lines(), "market_id", "social_score") == [(0, 5)]
    quarantined_rows = rows(
        snapshots.quarantine.pages.read(), "market_id", "reason", "html"
    )
    assert quarantined_rows == [(1, "date", pages[1][-1]), (2, "number", pages[2][-1])]


def test_out_of_range_settings_are_rejected():
    with pytest.raises(ValueError, match="volatility_rows must be at least 2"):
        Settings(volatility_rows=1)
