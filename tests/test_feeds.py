"""Tests for feed response and chart page validation. All bodies are synthetic, and most are deliberately invalid."""

import pytest

from tests.support import (
    make_timestamp,
    column,
    day,
    create_table_df,
    history_response,
    response,
)
from tidemark.operators import feeds

DAILY_FEED_CASES = [
    ("markets", "[]", None),
    ("markets", '[{}, {"id": null, "market_cap": 1e3, "extra": [true]}]', None),
    ("markets", '{"id": "a"}', "shape"),
    ("markets", '[{"id": 7}]', "shape"),
    ("markets", '[{"symbol": ["a"]}]', "shape"),
    ("markets", '[{"market_cap": 1}, {"market_cap": "2"}]', "shape"),
    ("markets", '[{"current_price": "NaN"}]', "shape"),
    ("markets", '[{"current_price": ""}]', "shape"),
    ("markets", '[{"current_price": true}]', "shape"),
    ("markets", '[{"total_volume": 1e999}]', "shape"),
    ("markets", "[null]", "shape"),
    ("markets", "[[]]", "shape"),
    ("markets", "null", "shape"),
    ("markets", '""', "shape"),
    ("markets", '[{"id": "a"}', "syntax"),
    ("markets", "[] []", "syntax"),
    ("markets", "[],[]", "syntax"),
    ("markets", '[]],"closed":true}', "syntax"),
    ("markets", '[]],"docs":[[]', "syntax"),
    ("markets", '[{"market_cap": NaN}]', "syntax"),
    ("markets", " \t\r\n", "empty"),
    ("markets", None, "empty"),
    ("Markets", "[]", "shape"),
    ("usd_chart", '{"values": [{"x": 0, "y": 1}]}', "shape"),
    ("global", '{"data": {"total_volume": {"usd": null, "eur": "?"}}}', None),
    ("global", '{"data": {"total_volume": {"USD": 1}}}', "shape"),
    ("global", '{"data": {"total_volume": {"usd": "1"}}}', "shape"),
    ("global", '[{"data": {"total_volume": {"usd": 1}}}]', "shape"),
    ("addresses", '{"values": [{"y": "junk"}, 7, {"y": 2}]}', None),
    ("addresses", '{"values": [{"y": 2}, {"y": null}]}', "shape"),
    ("addresses", '{"values": [{"Y": 2}]}', "shape"),
    ("addresses", '{"values": []}', "shape"),
    ("chain_stats", '{"error": "busy"}', None),
    ("chain_stats", '{"estimated_transaction_volume_usd": null}', "shape"),
    ("chain_stats", "[]", "shape"),
    ("fear_greed", '{"data": []}', None),
    ("fear_greed", '{"data": [{"timestamp": "0", "value": "-1.5"}]}', None),
    ("fear_greed", '{"data": [{"timestamp": 0, "value": "1"}]}', "shape"),
    ("fear_greed", '{"data": [{"timestamp": "0", "value": 1}]}', "shape"),
    ("fear_greed", '{"data": [{"timestamp": "-1", "value": "1"}]}', "shape"),
    (
        "fear_greed",
        '{"data": [{"timestamp": "99999999999999999999", "value": "1"}]}',
        "shape",
    ),
    ("fear_greed", '{"data": [{"timestamp": "0", "value": "n/a"}]}', "shape"),
    ("fear_greed", '{"data": null}', "shape"),
]

HISTORY_FEED_CASES = [
    ("market_chart", '{"prices": [], "total_volumes": [[0, null]]}', None),
    ("market_chart", '{"prices": []}', "shape"),
    ("market_chart", '{"prices": [[0, 1, 2]], "total_volumes": []}', "shape"),
    ("market_chart", '{"prices": [[0.5, 1]], "total_volumes": []}', "shape"),
    ("market_chart", '{"prices": [[null, 1]], "total_volumes": []}', "shape"),
    ("address_chart", '{"values": [{"x": 0}]}', None),
    ("address_chart", '{"values": []}', "shape"),
    ("usd_chart", '{"values": [{"x": 1704067200000, "y": 1}]}', "shape"),
    ("global", '{"data": {"total_volume": {"usd": 1}}}', "shape"),
]


@pytest.mark.parametrize(
    ("table", "build", "known", "cases"),
    [
        ("feed_payloads", response, feeds.DAILY_FEEDS, DAILY_FEED_CASES),
        ("history_payloads", history_response, feeds.HISTORY_FEEDS, HISTORY_FEED_CASES),
    ],
    ids=["daily", "history"],
)
def test_validation_reports_first_matching_rejection_reason(
    spark, table, build, known, cases
):
    payloads_df = create_table_df(
        spark,
        table,
        (build(feed, body, market) for market, (feed, body, _) in enumerate(cases)),
    )
    reasons = column(
        feeds.validate_responses(payloads_df, known), "reason", order="market_id"
    )
    assert [
        (feed, body, reason)
        for (feed, body, _), reason in zip(cases, reasons, strict=True)
    ] == cases


def test_invalid_status_or_page_number_is_rejected_despite_valid_body(spark):
    payloads = [
        response("chain_stats", {}, market=1, status=429),
        response("chain_stats", "", market=2, status=None),
        response("chain_stats", {}, market=3, page=2),
        response("markets", [], market=4, page=2),
    ]
    validated_df = feeds.validate_responses(
        create_table_df(spark, "feed_payloads", payloads), feeds.DAILY_FEEDS
    )
    assert column(validated_df, "reason", order="market_id") == [
        "http",
        "http",
        "shape",
        None,
    ]


def test_rejected_responses_are_deduplicated_and_retain_body(spark):
    payloads_df = create_table_df(
        spark,
        "feed_payloads",
        [response("global", "<html>")] * 3 + [response("chain_stats", {})],
    )
    (rejected,) = feeds.rejected_responses(
        feeds.validate_responses(payloads_df, feeds.DAILY_FEEDS)
    ).collect()
    assert (rejected.feed, rejected.reason, rejected.body_text) == (
        "global",
        "syntax",
        "<html>",
    )


def test_pathological_bodies_do_not_fail_the_job(spark):
    bodies = [
        "[" * 100_000,
        '{"a":' * 5_000,
        "9" * 5_000,
        '"\\ud800"',
        "\x00",
        '{"values": [{"y": 1e400}]}',
    ]
    payloads = [
        response(feed.name, body, market)
        for market, body in enumerate(bodies)
        for feed in feeds.DAILY_FEEDS
    ]
    validated_df = feeds.validate_responses(
        create_table_df(spark, "feed_payloads", payloads), feeds.DAILY_FEEDS
    )
    assert [row.feed for row in validated_df.collect() if not row.reason] == [
        "chain_stats"
    ]


def test_page_validation_extracts_data_points_from_first_chart(spark):
    pages = [
        '[["2023/01/01",9]] new Dygraph(el,[["2024/01/01",5],\n["2024/01/02",null],["2024/01/03",7.5]],{})'
        ' new Dygraph(el,[["2024/01/04",1]])',
        'new Dygraph(el,[["2024/01/01",-5],["2024/01/02", 5],["2024/01/03",1e3]])',
        'new Dygraph(el,[["2024/01/01",5],["2024/01/0',
        'new Dygraph(el,[["2024/02/30",5],["2024/03/01",5]])',
        'new Dygraph(el,[["2024/01/01",1.2.3]])',
        "new Dygraph(" * 20_000,
        None,
    ]
    pages_df = create_table_df(
        spark,
        "chart_pages",
        (
            (market, day(0), make_timestamp(0), 200, html)
            for market, html in enumerate(pages)
        ),
    )
    validated = feeds.validate_pages(pages_df).orderBy("market_id").collect()
    assert [page.reason for page in validated] == [
        None,
        "no_chart",
        "no_chart",
        "date",
        "number",
        "no_chart",
        "no_chart",
    ]
    assert list(map(tuple, validated[0].counts)) == [(day(0), 5), (day(2), 7.5)]
