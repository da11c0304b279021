"""Tests for daily snapshots and backfills, using synthetic responses small enough to verify by hand."""

from datetime import date

from tests.support import (
    make_timestamp,
    day,
    epoch,
    create_table_df,
    history_response,
    response,
    rows,
)
from tidemark.operators import feeds, histories, snapshots


def check_daily_responses(spark, payloads):
    return feeds.validate_responses(
        create_table_df(spark, "feed_payloads", payloads), feeds.DAILY_FEEDS
    )


def history(spark, payloads):
    return feeds.validate_responses(
        create_table_df(spark, "history_payloads", payloads), feeds.HISTORY_FEEDS
    )


def make_coin_page_response(*prices_and_caps, **kwargs):
    coins = [
        {"id": "a", "current_price": price, "market_cap": cap}
        for price, cap in prices_and_caps
    ]
    return response("markets", coins, **kwargs)


def make_global_volume_response(volume_usd, **kwargs):
    return response("global", {"data": {"total_volume": {"usd": volume_usd}}}, **kwargs)


def scores(*timestamps_and_values):
    return {
        "data": [
            {"timestamp": str(timestamp), "value": str(value)}
            for timestamp, value in timestamps_and_values
        ]
    }


def make_chart_payload(*points):
    return {"values": [{"x": x, "y": y} for x, y in points]}


def make_search_export_row(
    obs_day, interest, run=40, hour=1, chunk=1, is_backfill=False
):
    return (
        1,
        is_backfill,
        day(run),
        make_timestamp(run, hour),
        chunk,
        day(obs_day),
        interest,
        False,
    )


def test_cap_weights_include_null_price_and_exclude_null_cap(spark):
    payloads = [
        make_coin_page_response((10, 300), (20, 100), (None, 100), (99, None)),
        make_global_volume_response(7),
    ] * 2
    snapshot_df = snapshots.market_files(check_daily_responses(spark, payloads))
    assert rows(
        snapshot_df, "obs_date", "price_index", "total_market_cap", "dollar_volume"
    ) == [(day(0), 10, 500, 7)]


def test_top_coins_follow_response_order_across_pages(spark):
    payloads = [
        make_coin_page_response((4, 1), (9, 900), page=2),
        make_coin_page_response((5, None), (2, 1)),
        make_global_volume_response(None),
    ]
    snapshot_df = snapshots.market_files(
        check_daily_responses(spark, payloads), top_coins=2
    )
    assert rows(snapshot_df, "price_index", "total_market_cap", "dollar_volume") == [
        (3, 2, None)
    ]


def test_later_incomplete_attempts_are_ignored(spark):
    complete = [
        make_coin_page_response((1, 1), hour=1),
        make_global_volume_response(1, hour=1),
    ]
    complete += [
        make_coin_page_response((2, 1), hour=2),
        make_global_volume_response(2, hour=2),
    ]
    missing_global = [make_coin_page_response((3, 1), hour=3)]
    missing_page = [
        make_coin_page_response((4, 1), hour=4),
        make_coin_page_response((4, 1), hour=4, page=3),
        make_global_volume_response(4, hour=4),
    ]
    failed_page = [
        make_coin_page_response((5, 1), hour=5),
        make_coin_page_response((5, 1), hour=5, page=2, status=500),
        make_global_volume_response(5, hour=5),
    ]
    no_coins = [make_coin_page_response(hour=6), make_global_volume_response(6, hour=6)]
    snapshot_df = snapshots.market_files(
        check_daily_responses(
            spark, complete + missing_global + missing_page + failed_page + no_coins
        )
    )
    assert rows(snapshot_df, "price_index", "dollar_volume") == [(2, 2)]


def test_onchain_snapshot_uses_last_point_and_run_date(spark):
    payloads = [
        response("addresses", make_chart_payload((epoch(5), 1), (epoch(3), 2)), run=9),
        response("chain_stats", {}, run=9),
        response("chain_stats", {"estimated_transaction_volume_usd": 8}, run=9, hour=2),
    ]
    snapshot_df = snapshots.onchain_files(check_daily_responses(spark, payloads))
    assert rows(snapshot_df, "obs_date", "active_addresses", "onchain_usd") == [
        (day(9), 2, 0)
    ]


def test_social_snapshot_keeps_latest_scores_in_response_order(spark):
    body = scores((epoch(1), 11), (999, 0), (epoch(3), 33), (epoch(1), 12))
    payloads = [response("fear_greed", body), response("fear_greed", scores(), hour=2)]
    snapshot_df = snapshots.social_files(
        check_daily_responses(spark, payloads), scores=2
    )
    assert rows(snapshot_df, "line_no", "obs_date", "social_score") == [
        (1, day(1), 11),
        (2, day(3), 33),
    ]


def test_post_counts_use_last_entries_of_latest_valid_page(spark):
    html = 'new Dygraph(el,[["2024/01/03",1],["2024/01/02",2],["2024/01/02",3]])'
    raw_pages = [
        (1, day(0), make_timestamp(0), 200, html),
        (1, day(0), make_timestamp(0, 2), 200, ""),
    ]
    pages_df = feeds.validate_pages(create_table_df(spark, "chart_pages", raw_pages))
    assert rows(
        snapshots.post_count_files(pages_df, counts=2), "line_no", "social_score"
    ) == [(1, 2), (2, 3)]
    assert rows(histories.post_count_history(pages_df), "obs_date", "social_score") == [
        (day(1), 2),
        (day(2), 1),
    ]


def test_search_snapshot_uses_inclusive_date_range_and_single_attempt(spark):
    earlier_attempt = [make_search_export_row(20, 1)]
    latest_attempt = [
        make_search_export_row(obs_day, obs_day, hour=2) for obs_day in (9, 10, 41)
    ]
    latest_attempt += [
        make_search_export_row(40, None, hour=2),
        make_search_export_row(40, 5, hour=2, chunk=2),
    ]
    out_of_range = [make_search_export_row(0, 1, hour=3)]
    snapshot_df = snapshots.search_files(
        create_table_df(
            spark, "search_exports", earlier_attempt + latest_attempt + out_of_range
        )
    )
    assert rows(snapshot_df, "line_no", "obs_date", "search_interest") == [
        (1, day(10), 10),
        (2, day(40), None),
    ]


def test_prices_join_volumes_on_millisecond_timestamp_not_position(spark):
    first_ms, second_ms, third_ms = (1000 * epoch(0) + offset for offset in range(3))
    body = {
        "prices": [[first_ms, 1], [second_ms, 2], [third_ms, 3]],
        "total_volumes": [[third_ms, 30], [second_ms, None], [second_ms, 9]],
    }
    unmatched_body = {"prices": [[first_ms, 1]], "total_volumes": [[second_ms, 1]]}
    payloads = [
        history_response("market_chart", body),
        history_response("market_chart", unmatched_body, run=1),
    ]
    history_df = histories.market_history(history(spark, payloads))
    assert rows(history_df, "run_date", "obs_date", "price_index", "dollar_volume") == [
        (day(0), day(0), 2, None)
    ]


def test_onchain_history_keeps_only_dates_in_both_charts(spark):
    payloads = [
        history_response(
            "address_chart",
            make_chart_payload((epoch(0, 50), None), (epoch(0), 1), (epoch(-1), 2)),
        ),
        history_response(
            "usd_chart", make_chart_payload((epoch(0, 7), 10), (epoch(-2), 20))
        ),
        history_response("usd_chart", make_chart_payload((epoch(-1), 30)), hour=2),
    ]
    history_df = histories.onchain_history(history(spark, payloads))
    assert rows(history_df, "obs_date", "active_addresses", "onchain_usd") == [
        (day(0), None, 10)
    ]


def test_social_history_applies_limit_before_deduplicating_dates(spark):
    body = scores((epoch(0), 1), (epoch(0, 9), 2), (epoch(-1), 3))
    history_df = histories.social_history(
        history(spark, [history_response("fear_greed", body)]), scores=2
    )
    assert rows(history_df, "obs_date", "social_score") == [(day(0), 1)]


def test_date_ranges_split_into_contiguous_windows_newest_first(spark):
    end_date = date(2026, 4, 1)
    requests = [
        (1, 1, end_date, None),
        (2, 1, end_date, 270),
        (3, 1, end_date, 0),
        (4, 1, None, 730),
    ]
    windows_df = histories.split_date_ranges(
        create_table_df(spark, "backfill_requests", requests)
    )
    assert rows(windows_df, "request_id", "chunk_no", "timeframe") == [
        (1, 1, "2025-07-06 2026-04-01"),
        (1, 2, "2024-10-09 2025-07-05"),
        (1, 3, "2024-04-01 2024-10-08"),
        (2, 1, "2025-07-06 2026-04-01"),
    ]
