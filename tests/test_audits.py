"""Tests for the store and collector audit reports, using hand-computed expected values."""

import math

import pytest

from tests.support import (
    make_timestamp,
    day,
    epoch,
    write_landing_tables,
    make_backfill_logs,
    generate_market_measures,
    response,
    rows,
)
from tidemark.plans import all_queries
from tidemark.sources.inputs import SCHEMAS


def make_log_line(
    run_day: int | None, line_number: int, obs_day: int, *values
) -> tuple:
    """Build a log line for market 1. If ``run_day`` is None, it belongs to a backfill older than all daily files."""
    return (
        1,
        run_day is None,
        day(-9 if run_day is None else run_day),
        line_number,
        day(obs_day),
        *values,
    )


SOCIAL_LOG_ROWS = [
    *(make_log_line(None, obs_day + 1, obs_day, 10) for obs_day in range(3)),
    *[make_log_line(2, 1, 2, math.nan), make_log_line(2, 2, 1, 10)] * 2,
    make_log_line(3, 1, 2, 30),
    make_log_line(7, 2, 6, 41),
    make_log_line(7, 1, 6, 40),
]


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables) -> list[tuple]:
        return rows(
            all_queries()[name](
                spark,
                write_landing_tables(tmp_path, **dict.fromkeys(SCHEMAS, ()) | tables),
            ),
            *columns,
        )

    return run_query


def test_row_counts_distinguish_duplicates_lines_files_and_dates(query):
    assert query("source_row_counts", social_log=SOCIAL_LOG_ROWS) == [
        ("social", 1, 10, 8, 4, 4, 1, day(0), day(6), day(7))
    ]


def test_ranks_snapshots_by_run_date_with_backfill_last(query):
    ranked = query(
        "rank_snapshots",
        "file_rank",
        "run_date",
        "dates_held",
        "dates_won",
        social_log=SOCIAL_LOG_ROWS,
    )
    assert ranked == [
        (1, day(2), 2, 2),
        (2, day(3), 1, 0),
        (3, day(7), 1, 1),
        (4, day(-9), 3, 1),
    ]


def test_detects_null_vs_value_and_within_file_conflicts(query):
    assert query("snapshot_conflicts", social_log=SOCIAL_LOG_ROWS) == [
        (1, day(2), "social_score", 3, 3, None, 10, 30),
        (1, day(6), "social_score", 2, 2, 40, 40, 41),
    ]


def test_finds_gaps_between_stored_dates_and_counts_missed_market_dates(query):
    prices = [
        make_log_line(obs_day, 1, obs_day, None, None, None)
        for obs_day in (2, 3, 5, 6, 7)
    ]
    assert query("source_gaps", social_log=SOCIAL_LOG_ROWS, market_log=prices) == [
        ("market", 1, day(4), day(4), 1, 0),
        ("social", 1, day(3), day(5), 3, 2),
    ]


def test_index_build_requires_37_prices_and_all_sources(query):
    logs = make_backfill_logs(
        {
            market: generate_market_measures(market, days)
            for market, days in {1: 37, 2: 36, 3: 40}.items()
        }
    )
    logs["onchain_log"] = [row for row in logs["onchain_log"] if row[0] != 3]
    assert query(
        "index_build_report",
        **logs,
        markets=[(1, "One", None, None), (4, "Four", None, None)],
    ) == [
        (1, "One", 4, 37, 8, day(29), day(36), "built"),
        (2, None, 4, 36, 7, day(29), day(35), "too_short"),
        (3, None, 3, 40, 0, None, None, "missing_source"),
        (4, "Four", 0, 0, 0, None, None, "missing_source"),
    ]


def test_splices_history_on_first_date_with_positive_backfill_and_daily_prices(query):
    prices = [
        make_log_line(None, obs_day, obs_day, price, 1, None)
        for obs_day, price in enumerate([None, 10, 20, 40, 50])
    ]
    prices += [
        make_log_line(obs_day, 1, obs_day, price, 1, 1)
        for obs_day, price in ((2, None), (3, 10), (4, 50))
    ]
    expected = [
        (True, None, None),
        (True, 10, 2.5),
        (False, None, None),
        (False, 10, 10),
        (False, 50, 50),
    ]
    assert query("splice_market_history", market_log=prices) == [
        (1, day(obs_day), is_backfill, price, day(3), 0.25, spliced_price)
        for obs_day, (is_backfill, price, spliced_price) in enumerate(expected)
    ]


def test_chains_search_windows_by_overlap_sums_and_restarts_without_valid_overlap(
    query,
):
    values_by_run = {
        None: {0: 10, 1: 20, 2: 40},
        3: {1: 30, 2: 90, 3: 100},
        4: {2: None, 3: 25, 4: 50},
        5: {4: 0, 5: 70},
    }
    lines = [
        make_log_line(run_day, obs_day, obs_day, value)
        for run_day, values in values_by_run.items()
        for obs_day, value in values.items()
    ]
    expected = [
        (1, 1, 10),
        (1, 0.5, 15),
        (1, 0.5, 45),
        (1, 0.5, 50),
        (1, 2, 100),
        (2, 1, 70),
    ]
    actual = query(
        "chain_search_windows", search_log=[*lines, make_log_line(4, 9, 3, 99)]
    )
    assert actual == [
        (1, day(obs_day), *values) for obs_day, values in enumerate(expected)
    ]


def test_decode_markets_preserves_coin_order_duplicates_and_nulls(query):
    coin = {
        "id": "a",
        "symbol": " Ä",
        "market_cap": 3,
        "current_price": 2.5,
        "total_volume": None,
    }
    pages = [response("markets", [coin, {}, coin], page=2)] * 2 + [
        response("markets", [coin], page=3, status=500)
    ]
    pages += [
        response("markets", body, hour=hour)
        for hour, body in enumerate([[], coin, [coin, {"id": 1}], "[{}"], 2)
    ]
    assert query("decode_markets", feed_payloads=pages) == [
        (1, day(0), make_timestamp(0), 2, 1, "a", " Ä", 3, 2.5, None),
        (1, day(0), make_timestamp(0), 2, 2, None, None, None, None, None),
        (1, day(0), make_timestamp(0), 2, 3, "a", " Ä", 3, 2.5, None),
    ]


def test_daily_run_report_classifies_steps_as_saved_empty_failed_or_absent(query):
    scores = {
        "data": [{"timestamp": str(epoch(obs_day)), "value": "5"} for obs_day in (0, 1)]
    }
    payloads = [
        response("fear_greed", scores),
        response("fear_greed", None, hour=2, status=503),
    ]
    payloads += [
        response("global", {}),
        response("fear_greed", {"data": []}, run=1),
        response("Addresses", {}, run=1),
    ]
    exports = [
        (1, False, day(1), make_timestamp(1), 1, day(-99), 5, False),
        (1, True, day(2), make_timestamp(2), 1, day(0), 5, False),
    ]
    columns = ("run_date", "source_name", "attempts", "rows_saved", "outcome")
    actual = query(
        "daily_run_report", *columns, feed_payloads=payloads * 2, search_exports=exports
    )
    assert len(actual) == 8
    assert [row for row in actual if row[2:] != (0, 0, "absent")] == [
        (day(0), "market", 1, 0, "failed"),
        (day(0), "social", 2, 2, "saved"),
        (day(1), "search", 1, 0, "empty"),
        (day(1), "social", 1, 0, "empty"),
    ]
