"""Tests for CLI job execution and exit codes."""

from tests.support import (
    make_timestamp,
    day,
    write_landing_tables,
    make_backfill_logs,
    generate_market_measures,
    rows,
)
from tidemark.cli import main
from tidemark.plans import all_queries
from tidemark.sources.store import SnapshotStore


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    listed_queries = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(all_queries())


def test_passes_options_to_jobs_and_shows_output_tables(spark, tmp_path, capsys):
    logs_dir = write_landing_tables(
        tmp_path / "logs", **make_backfill_logs({1: generate_market_measures(1, 20)})
    )
    output_dir = str(tmp_path / "output")
    assert (
        main(
            ["build", logs_dir, output_dir, "--volatility-rows", "5", "--lag-rows", "2"]
        )
        == 0
    )
    assert main(["show", output_dir, "index", "--to", str(tmp_path / "copy")]) == 0
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 16
    assert (
        main(["stream-volatility", logs_dir, output_dir, "--files-per-batch", "1"]) == 0
    )
    assert main(["show", output_dir]) == 0
    assert (
        "index, loadings, market_report, model_report, volatility"
        in capsys.readouterr().out
    )


def test_ingest_since_skips_earlier_run_dates(spark, tmp_path):
    exports = [
        (1, False, day(run_day), make_timestamp(run_day), 1, day(0), 50, False)
        for run_day in range(3)
    ]
    landing_dir = write_landing_tables(
        tmp_path, feed_payloads=[], search_exports=exports
    )
    store_dir = str(tmp_path / "store")
    assert main(["ingest", landing_dir, store_dir, "--since", str(day(1))]) == 0
    assert rows(SnapshotStore(spark, store_dir).lines(), "run_date") == [
        (day(1),),
        (day(2),),
    ]


def test_failed_commands_return_exit_code_one(spark, tmp_path):
    missing_dir, store_dir, output_dir = (
        str(tmp_path / name) for name in ("nowhere", "store", "output")
    )
    assert main(["ingest", missing_dir, store_dir]) == 1
    assert main(["build", store_dir, output_dir]) == 1
    assert main(["show", output_dir, "index"]) == 1


def test_query_command_prints_result_preview(spark, data_dir, capsys):
    assert main(["query", "split_date_ranges", str(data_dir / "sf0.001")]) == 0
    assert "timeframe" in capsys.readouterr().out
