"""Tests for CSV snapshot import and export. All files are synthetic, and some are deliberately malformed."""

import csv
import os
from collections import defaultdict
from datetime import date
from operator import itemgetter
from pathlib import Path

import pytest

from tests.support import day, rows, run_reference_query
from tidemark.catalog import SOURCES
from tidemark.jobs import files
from tidemark.jobs.build import build_index_from_files
from tidemark.plans.snapshots import export_snapshot_files
from tidemark.sources.store import OutputStore, SnapshotStore
from tidemark.streaming.ingest import snapshot_files


def write(root: Path, file_contents: dict[str, str]) -> str:
    for name, text in file_contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def test_columns_resolve_by_name_and_invalid_dates_are_quarantined(spark, tmp_path):
    file_contents = {
        "7/market_2024-01-02.csv": 'dollarVolume,note,"date",crypto_index\r\n5,"a,b",2024-01-02,n/a\r\n',
        "7/market_backfill.csv": "date,crypto_index\n\n2024-02-30,1\n2024-01-01,2,surplus\n",
        "market_id=8/social_backfill.csv": "date,total count\n2024-01-01\n",
        "7/Market_2024-01-03.csv": "date,crypto_index\n2024-01-03,1\n",
    }
    lines_df = files.scan_files(
        spark, write(tmp_path / "raw files", file_contents), str(tmp_path / "output")
    )
    assert rows(
        lines_df, "market_id", "obs_date", "line_no", "price_index", "dollar_volume"
    ) == [
        (7, day(0), 2, 2, None),
        (7, day(1), 1, None, 5),
        (8, day(0), 1, None, None),
    ]
    rejected_df = OutputStore(spark, str(tmp_path / "output")).rejected_lines.read()
    assert rows(rejected_df, "file_name", "line_no", "line_text") == [
        ("market_backfill.csv", 1, "2024-02-30,1")
    ]


def test_flat_directory_with_source_aliases_imports_as_one_market(spark, tmp_path):
    raw_dir = write(
        tmp_path / "2024",
        {"web_trends_2024-01-02.csv": "date,google trends\n2024-01-01,83\n"},
    )
    lines_df = files.import_files(
        spark, raw_dir, str(tmp_path / "store"), aliases={"web_trends": "search"}
    )
    assert rows(
        lines_df, "source_name", "market_id", "run_date", "search_interest"
    ) == [("search", 1, day(1), 83)]
    with pytest.raises(ValueError, match="Not among the sources: trends"):
        files.parse_files(spark, raw_dir, aliases={"web_trends": "trends"})


def test_file_name_without_valid_run_date_is_quarantined_and_import_continues(
    spark, tmp_path
):
    text = "date,total count\n2024-01-01,1\n"
    store_dir = str(tmp_path / "store")
    names = [
        "1/social_2024-01-02.csv",
        "2/social_2024-01-02.csv",
        "2/social_2024-01-02 (1).csv",
    ]
    imported_df = files.import_files(
        spark, write(tmp_path / "raw", dict.fromkeys(names, text)), store_dir
    )
    assert rows(imported_df, "market_id", "run_date") == [(1, day(1)), (2, day(1))]
    rejected_df = SnapshotStore(spark, store_dir).quarantine.files.read()
    assert rows(rejected_df, "market_id", "file_name", "csv_text") == [
        (2, "social_2024-01-02 (1).csv", text)
    ]


@pytest.mark.parametrize(
    "folders", [("alpha", "beta"), ("7", "old/7"), ("7", "market_id=7"), (".", "1")]
)
def test_directories_mapping_to_same_market_are_rejected(spark, tmp_path, folders):
    raw_dir = write(
        tmp_path,
        {
            f"{folder}/social_2024-01-02.csv": "date,total count\n2024-01-01,1"
            for folder in folders
        },
    )
    with pytest.raises(ValueError, match=f"{folders[1]} is "):
        files.parse_files(spark, raw_dir)


def test_each_stored_line_is_exported_once_to_correct_file_in_order(spark, awkward):
    expected_by_file = defaultdict(list)
    for line in sorted(
        run_reference_query(awkward, "union_snapshots").to_pylist(),
        key=itemgetter("run_date", "line_no"),
    ):
        source = next(
            source for source in SOURCES if source.name == line["source_name"]
        )
        record = {
            "date": line["obs_date"],
            **dict(zip(source.headers, map(line.get, source.measures))),
        }
        if line["is_backfill"]:
            record.pop("total_market_cap", None)
        suffix = "backfill" if line["is_backfill"] else line["run_date"]
        expected_by_file[line["market_id"], f"{source.name}_{suffix}.csv"].append(
            record
        )

    for file in export_snapshot_files(spark, awkward).collect():
        expected = expected_by_file.pop((file.market_id, file.file_name))
        header, *lines = csv.reader(file.csv_text.splitlines())
        actual = [
            [
                date.fromisoformat(iso_date),
                *(float(field) if field else None for field in fields),
            ]
            for iso_date, *fields in lines
        ]
        assert actual == [list(record.values()) for record in expected]
        assert header == file.header_line.split(",") == list(
            expected[0]
        ) and file.csv_text.endswith("\n")
        dates = [record["date"] for record in expected]
        assert (file.line_count, file.first_date, file.last_date) == (
            len(dates),
            min(dates),
            max(dates),
        )
    assert not expected_by_file


def test_dates_removed_from_overwritten_file_fall_back_to_backfill(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")

    def run_ingestion() -> list[tuple]:
        files.land_files(spark, str(raw_dir), landing_dir)
        return rows(
            snapshot_files(spark, landing_dir, output_dir).result(),
            "obs_date",
            "social_score",
        )

    daily_file = "social_2024-01-02.csv"
    write(raw_dir, {daily_file: "date,total count\n2024-01-01,1\n2024-01-02,2"})
    write(raw_dir, {"social_backfill.csv": "date,total count\n2024-01-01,3"})
    os.utime(raw_dir / daily_file, (0, 0))
    assert run_ingestion() == [(day(0), 1), (day(1), 2)]
    write(raw_dir, {daily_file: ""})
    assert run_ingestion() == [(day(0), 3)]
