"""Tests that streams match their batch results regardless of duplicates, arrival order, batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    make_timestamp,
    make_market_responses,
    day,
    write_landing_tables,
    make_backfill_logs,
    generate_market_measures,
    make_quote_row,
    response,
    rows,
    run_reference_query,
)
from tidemark.catalog import SOURCES, Settings
from tidemark.jobs import daily
from tidemark.jobs.build import build_index
from tidemark.operators.model import build_index_from_lines
from tidemark.sources import table
from tidemark.sources.store import OutputStore, SnapshotStore
from tidemark.streaming import ingest, logs, monitors
from tidemark.streaming.runner import TriggerConfig

# Each stream's entry point and the path its second micro-batch writes to. The first batch is already compacted by then.
STREAMS = {
    "stream_ingest": (ingest.ingest, "/snapshots/_3"),
    "stream_snapshot_files": (ingest.snapshot_files, "/file_lines/_3"),
    "stream_cap_weighted_index": (ingest.cap_weighted, "/cap_index/_3"),
    "stream_reconcile": (logs.reconcile, "/reconciled_lines/_3"),
    "stream_rolling_volatility": (logs.rolling_volatility, "/volatility/_3"),
    "stream_refresh_index": (logs.refresh_index, "/index/_3"),
    "stream_incomplete_attempts": (
        monitors.incomplete_attempts,
        "/waiting_attempts/_3",
    ),
    "stream_feed_health": (monitors.feed_health, "/feed_health/_3"),
}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def catch_up(spark, tmp_path, output):
    """Append rows to the landing tables, resume a stream from its checkpoint to process them, and return its output."""

    def run_stream(stream, **tables):
        return stream(
            spark, write_landing_tables(tmp_path / "landing", **tables), output
        ).result()

    return run_stream


def test_late_malformed_page_invalidates_attempt_and_preserves_other_snapshots(
    spark, tmp_path, catch_up, output
):
    def ingest_and_get_prices(payloads: list[tuple]) -> list[tuple]:
        return rows(
            catch_up(ingest.ingest, feed_payloads=payloads, search_exports=[]),
            "market_id",
            "price_index",
        )

    write_landing_tables(
        tmp_path / "output", market_log=[(3, False, day(0), 1, day(0), 9, 9, 9)]
    )
    assert ingest_and_get_prices(
        make_market_responses(1, hour=1)
        + make_market_responses(2, hour=2)
        + make_market_responses(3, hour=2, market=2)
    ) == [(1, 2), (2, 3), (3, 9)]
    truncated_pages = [
        response("markets", "[{", market, hour=2, page=2) for market in (1, 2, 3)
    ]
    assert (
        ingest_and_get_prices(truncated_pages)
        == ingest_and_get_prices(truncated_pages)
        == [(1, 1), (3, 9)]
    )
    assert SnapshotStore(spark, output).quarantine.responses.read().count() == len(
        truncated_pages
    )


def test_streaming_update_publishes_index_from_store_after_crash(
    spark, catch_up, awkward, output, stopping_at
):
    def start_update(spark, landing_dir, output):
        return ingest.daily_update(spark, landing_dir, output, output)

    store = SnapshotStore.start_from(spark, awkward, output)
    tables = {
        name: generate_edge_case_tables()[name]
        for name in ("feed_payloads", "search_exports")
    }
    catch_up(
        start_update,
        **{
            name: [row for row in records if row[0] < 0]
            for name, records in tables.items()
        },
    )
    with stopping_at("/index/_"), pytest.raises(StreamingQueryException, match="Stop"):
        catch_up(
            start_update,
            **{
                name: [row for row in records if row[0] >= 0]
                for name, records in tables.items()
            },
        )
    index_df = catch_up(start_update)
    assert_tables_equal(index_df, build_index_from_lines(store.lines()))
    assert_tables_equal(index_df, run_reference_query(awkward, "daily_update"))


@pytest.mark.parametrize("split", ["one batch", "two batches", "crashes"])
def test_invalidated_attempt_rolls_back_to_previous_snapshot(
    spark, tmp_path, catch_up, stopping_at, split
):
    def start_update(spark, landing_dir, output):
        return ingest.daily_update(spark, landing_dir, stream_store.path, output)

    initial_logs = make_backfill_logs({1: generate_market_measures(1, 45)})
    initial_logs["market_log"].append((1, False, day(45), 1, day(45), 55, 5, 5))
    logs_dir = write_landing_tables(tmp_path / "logs", **initial_logs)
    stream_store, batch_store = (
        SnapshotStore.start_from(spark, logs_dir, str(tmp_path / name))
        for name in ("a", "b")
    )
    valid_payloads = make_market_responses(70, run=45)
    malformed_payloads = [response("markets", "[{", run=45, page=2)]
    for payloads in (
        [valid_payloads + malformed_payloads]
        if split == "one batch"
        else [valid_payloads, malformed_payloads]
    ):
        write_landing_tables(
            tmp_path / "landing", feed_payloads=payloads, search_exports=[]
        )
        if split == "crashes":
            with stopping_at("/index/_"), pytest.raises(
                StreamingQueryException, match="Stop"
            ):
                catch_up(start_update)
        index_df = catch_up(start_update)
        assert rows(stream_store.lines().where("NOT is_backfill"), "price_index") == [
            (70 if payloads is valid_payloads else 55,)
        ]

    daily.daily_update(
        spark, str(tmp_path / "landing"), batch_store.path, batch_store.path
    )
    assert_tables_equal(stream_store.lines(), batch_store.lines())
    assert_tables_equal(index_df, OutputStore(spark, batch_store.path).index.read())
    assert_tables_equal(
        *(
            OutputStore(spark, str(path)).model_report.read()
            for path in (tmp_path / "output", batch_store.path)
        )
    )


def test_published_models_reproduce_index_after_every_batch(
    spark, tmp_path, catch_up, output
):
    initial_logs_dir = write_landing_tables(
        tmp_path / "earlier",
        **make_backfill_logs(
            {market: generate_market_measures(9, 40) for market in (1, 3)}
        ),
    )
    output_store = build_index(spark, initial_logs_dir, output)
    batches = [
        (
            make_backfill_logs(
                {1: generate_market_measures(1, 45), 2: generate_market_measures(2, 45)}
            ),
            ["built", "built", "built"],
        ),
        (
            {"market_log": [(2, False, day(20), 1, day(20), None, 1, 1)]},
            ["built", "too_short", "built"],
        ),
    ]
    for tables, expected_outcomes in batches:
        index_pdf = (
            catch_up(logs.refresh_index, **tables).toPandas().sort_values("obs_date")
        )
        loadings_pdf = output_store.loadings.read().toPandas()
        assert rows(output_store.market_report.read(), "market_id", "outcome") == list(
            enumerate(expected_outcomes, 1)
        )
        assert set(loadings_pdf.market_id) == set(index_pdf.market_id)
        for market, market_pdf in index_pdf.groupby("market_id"):
            contributions = (
                feature.loading
                * (
                    market_pdf[feature.proxy].shift(
                        7 * (feature.selected == "lag"), fill_value=0
                    )
                    - feature.feature_mean
                )
                / feature.feature_std
                for feature in loadings_pdf[
                    loadings_pdf.market_id == market
                ].itertuples()
            )
            assert list(sum(contributions)) == pytest.approx(list(market_pdf.sentiment))


def test_new_file_writes_only_dates_where_it_takes_precedence(spark, catch_up, output):
    def make_snapshot_file(file_id: int, label: str, day_offsets: range) -> tuple:
        csv_text = "date,total count\n" + "".join(
            f"{day(offset)},{file_id}\n" for offset in day_offsets
        )
        return file_id, 1, f"social_{label}.csv", make_timestamp(file_id), csv_text

    catch_up(
        ingest.snapshot_files,
        snapshot_files=[make_snapshot_file(1, "backfill", range(50))],
    )
    assert (
        catch_up(
            ingest.snapshot_files,
            snapshot_files=[make_snapshot_file(2, str(day(50)), range(49, 51))],
        ).count()
        == 51
    )
    last_write_df = spark.read.parquet(
        OutputStore(spark, output).file_lines.folders()[-1]
    )
    assert rows(last_write_df, "obs_date", "social_score") == [
        (day(49), 2),
        (day(50), 2),
    ]


def test_ingest_uses_post_counts_when_enabled(spark, awkward, output):
    lines_df = ingest.ingest(
        spark, awkward, output, settings=Settings(use_post_counts=True)
    ).result()
    expected = run_reference_query(awkward, "post_count_snapshot")
    assert_tables_equal(
        lines_df.where("source_name = 'social'").select(expected.column_names), expected
    )


def test_quote_correction_can_remove_day_from_index(catch_up):
    assert (
        catch_up(
            ingest.cap_weighted,
            coin_quotes=[make_quote_row("a", 1, 5), make_quote_row("a", 1, 6, run=1)],
        ).count()
        == 2
    )
    corrected_df = catch_up(
        ingest.cap_weighted, coin_quotes=[make_quote_row("a", None, 5, hour=900)]
    )
    assert rows(corrected_df, "run_date", "price_index") == [(day(1), 6)]


def test_late_null_price_removes_market_without_rewriting_others(
    spark, catch_up, output
):
    before_df = catch_up(
        logs.refresh_index,
        **make_backfill_logs(
            {1: generate_market_measures(1, 45), 2: generate_market_measures(2, 45)}
        ),
    )
    after_df = catch_up(
        logs.refresh_index, market_log=[(1, False, day(20), 1, day(20), None, 1, 1)]
    )
    assert_tables_equal(after_df, before_df.where("market_id = 2"))
    last_write_df = spark.read.parquet(OutputStore(spark, output).index.folders()[-1])
    assert rows(last_write_df, "market_id") == [(1,)]


def test_running_stream_processes_new_files(spark, tmp_path, output):
    landing_dir = write_landing_tables(
        tmp_path / "landing", **{source.log: [] for source in SOURCES}
    )
    stream = logs.reconcile(
        spark,
        landing_dir,
        output,
        TriggerConfig(interval="100 milliseconds", files_per_batch=1),
    )
    try:
        for run in (5, 3, 4):
            write_landing_tables(
                tmp_path / "landing", social_log=[(1, False, day(run), 1, day(0), run)]
            )
        stream.query.processAllAvailable()
        assert rows(stream.read(), "social_score") == [(3,)]
    finally:
        stream.query.stop()
