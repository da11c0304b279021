"""Generate small versions of all input tables, covering the edge cases their schemas allow.

All data is synthetic, and much of it is intentionally corrupted.
"""

from __future__ import annotations

import json
import math
import random

from tests.support import (
    make_timestamp,
    day,
    epoch,
    history_response,
    generate_market_measures,
    response,
)
from tidemark.catalog import SOURCES

MARKET_IDS = (-(2**63), -7, 0, 1, 2, 3, 4, 5, 2**63 - 1)
LAST_DAY = 104
RUN_DAYS = range(LAST_DAY - 1, LAST_DAY + 3)
COIN_IDS = (
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "\U0001f600",
    "～",
    *(f"coin-{i}" for i in range(104)),
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, adding duplicates and shuffling wherever duplicates can occur."""
    rng = random.Random(seed)
    tables = {
        **_generate_logs(rng),
        "coin_quotes": _generate_quotes(rng),
        "feed_payloads": _generate_daily_responses(rng),
        "history_payloads": _generate_history_responses(rng),
        "chart_pages": _generate_chart_pages(rng),
        "search_exports": _generate_search_exports(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    segments = ["a", "A", "a ", None, "unknown"]
    lookback_days = [None, -5, 0, 1, 269, 270, 271, 540, 730, 3650]
    return tables | {
        "markets": [
            (market, f'"M", {market} ü', rng.choice(segments), None)
            for market in (*MARKET_IDS[1:], 99)
        ],
        "snapshot_files": _files(rng),
        "backfill_requests": [
            (0, 1, None, 730),
            *((n, 1, day(n), days) for n, days in enumerate(lookback_days, 1)),
        ],
    }


def _maybe_corrupt_value(
    rng: random.Random, value: float, rate: float = 0.05
) -> float | None:
    return (
        rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -0.0, -value])
        if rng.random() < rate
        else value
    )


def _generate_logs(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate log rows for each source.

    Market 0 has negative measures, 2 a constant price, 3 only NULL or zero values in its non-price sources,
    4 insufficient history and 5 no social log.
    """
    logs = {source.log: [] for source in SOURCES}
    for market in MARKET_IDS:
        measures = generate_market_measures(rng.randrange(2**32), LAST_DAY + 1) * (
            -1 if market == 0 else 1
        )
        first_day = LAST_DAY - 35 if market == 4 else 0
        column_iter = iter(range(7))
        for source in SOURCES[: 3 if market == 5 else 4]:
            source_cols = [next(column_iter) for _ in source.measures]
            files = [(True, 60, range(first_day, 61)), (True, 80, range(first_day, 81))]
            files += [
                (False, run_day, range(run_day, run_day - 3, -1))
                for run_day in range(78, LAST_DAY + 1)
            ]
            for is_backfill, run_day, days in files:
                sampled_days = [day_index for day_index in days if rng.random() > 0.12]
                for line_no, day_index in enumerate(
                    sampled_days + sampled_days[:1], rng.choice([1, -2])
                ):
                    values = [
                        measures[day_index, col] * rng.choice([1, 1, 1.25])
                        for col in source_cols
                    ]
                    values = [
                        _maybe_corrupt_value(rng, value, 0.05 if col else 0.004)
                        for col, value in zip(source_cols, values)
                    ]
                    if market == 2 and 0 in source_cols:
                        values[0] = 0.1
                    if market == 3 and 0 not in source_cols:
                        values = [
                            None if source.name == "search" else 0.0
                            for _ in source_cols
                        ]
                    logs[source.log].append(
                        (
                            market,
                            is_backfill,
                            day(run_day),
                            line_no,
                            day(day_index),
                            *values,
                        )
                    )
    return logs


def _generate_quotes(rng: random.Random) -> list[tuple]:
    """Generate quotes with occasional 100x price outliers. Each market's third coin is flat until the last day."""

    def generate_values(is_constant: bool) -> tuple:
        price = (
            0.1 if is_constant else rng.uniform(9, 11) * rng.choice([1] * 60 + [100])
        )
        market_cap, volume = (
            _maybe_corrupt_value(rng, float(rng.randrange(1, 30)), 0.07)
            for _ in range(2)
        )
        return (
            rng.choice([None, " x", "X"]),
            market_cap,
            _maybe_corrupt_value(rng, price, 0.01),
            volume,
        )

    return [
        (
            market,
            coin,
            day(run_day),
            make_timestamp(run_day, hour),
            *generate_values(i == 2 and run_day < LAST_DAY),
        )
        for market, num_coins in zip(
            MARKET_IDS, (3, 8, 6, len(COIN_IDS), 1, 5, 2, 7, 9)
        )
        for i, coin in enumerate(COIN_IDS[:num_coins])
        for run_day in range(LAST_DAY - 45, LAST_DAY + 1)
        for hour in rng.choice([(), *[(1,)] * 6, (1, 50), (1, 2, 3)])
    ]


def _maybe_corrupt_response(
    rng: random.Random, body: object, rate: float
) -> tuple[str | None, int | None]:
    """Return a JSON body and HTTP status, simulating a bad body or failed request with probability ``rate``."""
    text = json.dumps(
        body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    if rng.random() > rate:
        return text, 200
    invalid = [
        None,
        "",
        " \t\r\n",
        text[:-1],
        text + text,
        text + "]",
        f"[{text}]",
        "null",
        "7",
        "{}",
        "[]",
        "<html>",
    ]
    return rng.choice(
        [
            (text, None),
            (text, 429),
            (text, 500),
            *((payload, 200) for payload in invalid),
        ]
    )


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.1 else value


def _generate_score_payload(rng: random.Random, run_day: int, count: int) -> dict:
    timestamps = [
        epoch(run_day - rng.randrange(max(count, 1)), rng.choice([0, 0, 86_399]))
        for _ in range(count)
    ]
    return {
        "data": [
            {"timestamp": str(ts), "value": str(rng.randrange(-5, 1100) / 10)}
            for ts in timestamps
        ]
    }


def _generate_chart_payload(rng: random.Random, days: list[int]) -> dict:
    points = (
        {
            "x": epoch(n, rng.choice([0, 7200])),
            "y": _maybe_null(rng, rng.randrange(1, 900)),
        }
        for n in days
    )
    return {"values": list(points)}


def _generate_daily_responses(rng: random.Random) -> list[tuple]:
    def generate_coin() -> dict:
        record = {
            "id": rng.choice(COIN_IDS),
            "symbol": 'q"\\',
            "market_cap": rng.randrange(0, 50),
            "current_price": rng.uniform(1, 9),
            "total_volume": 1e21,
        }
        return {
            key: _maybe_null(rng, value)
            for key, value in record.items()
            if rng.random() > 0.05
        }

    responses = []
    for market in MARKET_IDS:
        for run_day in RUN_DAYS:
            for hour in rng.sample([-3, 1, 1.5, 2, 30], rng.randrange(4)):
                pages = rng.choice(
                    [[1], [1], [1, 2], [1, 2, 3], [1, 3], [2], [0, 1], []]
                )
                bodies = [
                    (
                        "markets",
                        page,
                        [generate_coin() for _ in range(rng.choice([0, 1, 4, 70]))],
                    )
                    for page in pages
                ]
                bodies += [
                    (
                        "global",
                        1,
                        {
                            "data": {
                                "total_volume": {
                                    "usd": _maybe_null(rng, rng.uniform(1, 99))
                                }
                            }
                        },
                    ),
                    (
                        "addresses",
                        1,
                        _generate_chart_payload(
                            rng, [run_day, run_day - 2, run_day - 1]
                        ),
                    ),
                    (
                        "chain_stats",
                        1,
                        {
                            "estimated_transaction_volume_usd": _maybe_null(
                                rng, rng.randrange(99)
                            )
                        },
                    ),
                    (
                        "fear_greed",
                        1,
                        _generate_score_payload(
                            rng, run_day, rng.choice([0, 3, 7, 12])
                        ),
                    ),
                    (rng.choice(["Global", "chain_stats", "usd_chart"]), 2, {}),
                ]
                for feed, page, body in bodies:
                    text, status = _maybe_corrupt_response(rng, body, 0.12)
                    if rng.random() > 0.05:
                        responses.append(
                            response(feed, text, market, run_day, hour, page, status)
                        )
    return responses


def _generate_history_responses(rng: random.Random) -> list[tuple]:
    def sample_days(run_day: int) -> list[int]:
        boundary_days = [
            run_day + 1,
            run_day - 365,
            run_day - 366,
            run_day - 730,
            run_day - 731,
        ]
        return rng.sample(
            [
                *range(run_day - 70, run_day + 1),
                *range(run_day - 5, run_day),
                *boundary_days,
            ],
            76,
        )

    def generate_series(run_day: int, value_fn) -> list[list]:
        return [
            [1000 * epoch(day_index) + rng.choice([0] * 20 + [1]), value_fn()]
            for day_index in sample_days(run_day)
        ]

    responses = []
    for market in MARKET_IDS:
        for run_day, hour in rng.sample([(100, 1), (100, 2), (101, -30), (99, 90)], 3):
            prices = generate_series(run_day, lambda: rng.uniform(1, 9))
            volumes = generate_series(run_day, lambda: _maybe_null(rng, rng.random()))
            bodies = {
                "market_chart": {"prices": prices, "total_volumes": volumes},
                "address_chart": _generate_chart_payload(rng, sample_days(run_day)),
                "usd_chart": _generate_chart_payload(
                    rng, sample_days(run_day + (900 if market == 4 else 0))
                ),
                "fear_greed": _generate_score_payload(
                    rng, run_day, rng.choice([0, 60, 60, 800])
                ),
            }
            for feed, body in bodies.items():
                text, status = _maybe_corrupt_response(rng, body, 0.2)
                responses.append(
                    history_response(feed, text, market, run_day, hour, status)
                )
    return responses


def _generate_chart_pages(rng: random.Random) -> list[tuple]:
    counts = ["7", "12.5", "3.", ".5", "007", "null", "-1", " 4", "1e3"]
    malformed_pairs = ['["2024/02/30",1]', '["2024/01/01",1.2.3]', '["2024/01/01",.]']
    noise = 'é [["2020/01/01",1]] '

    def generate_status_and_html() -> tuple[int | None, str | None]:
        length = rng.choice([1, 9, 90])
        pairs = [
            f'["{day(rng.randrange(60)):%Y/%m/%d}",{rng.choice(counts)}]'
            for _ in range(length)
        ]
        pairs.insert(0, rng.choice([*malformed_pairs, *["[]"] * 12]))
        series = rng.choice([",", ",\n"]).join(pairs)
        chart = f"new Dygraph(el, [1], [{series}], {{}})"
        html = rng.choice(
            [
                None,
                noise,
                chart[:-9],
                chart.lower(),
                *[f"{noise}{chart} new Dygraph({noise})"] * 9,
            ]
        )
        return rng.choice([None, 503, *[200] * 9]), html

    return [
        (
            market,
            day(run_day),
            make_timestamp(run_day, hour),
            *generate_status_and_html(),
        )
        for market in MARKET_IDS
        for run_day in RUN_DAYS
        for hour in (1, 2)
    ]


def _generate_search_exports(rng: random.Random) -> list[tuple]:
    exports = []
    for market in MARKET_IDS:
        attempts = [
            (False, run_day, hour) for run_day in RUN_DAYS for hour in (1, 2)
        ] + [(True, 100, 50), (True, 101, 1)]
        for is_backfill, run_day, hour in rng.sample(attempts, 8):
            ages = [*range(-1, 33), 730, 731] if rng.random() > 0.15 else [-1, 731]
            attempt = (market, is_backfill, day(run_day), make_timestamp(run_day, hour))
            for chunk_no in (1, 2):
                for age in rng.sample(ages, len(ages) * 2 // 3):
                    interest = _maybe_null(rng, rng.randrange(101))
                    exports.append(
                        (*attempt, chunk_no, day(run_day - age), interest, age == 0)
                    )
    return exports


def _files(rng: random.Random) -> list[tuple]:
    edge_case_cells = [
        "",
        "NaN",
        "n/a",
        " 1",
        "1 ",
        "1e999",
        "1d",
        "0x1",
        "+.5e1",
        "-3.",
        "inf",
        '"1,5"',
        '""',
    ]
    malformed_lines = [
        "",
        "junk",
        "2024-02-30,1",
        "2024-1-05,1",
        " 2024-01-05,1",
        "2024-01-05T00:00,1",
        ",,,,,",
    ]

    def generate_csv(source, days: range) -> str | None:
        headers = rng.sample(
            ["date", *source.headers, "note", "total count"], len(source.headers) + 3
        )
        lines = [headers]
        for day_index in days:
            cells = {"date": str(day(day_index)), "note": '"a,""b"", c"'}
            line = [cells.get(header) or repr(rng.uniform(1, 99)) for header in headers]
            if source.name != "market":
                line = [
                    rng.choice(edge_case_cells) if rng.random() < 0.05 else cell
                    for cell in line
                ]
                line = line[: rng.choice([1, *[9] * 20])]
            lines.append(line + ["surplus"] * rng.randrange(2))
        quote_all = rng.random() < 0.3
        rows = [
            ",".join(
                f'"{cell}"' if quote_all and '"' not in cell else cell for cell in line
            )
            for line in lines
        ]
        rows.insert(rng.randrange(1, len(rows) + 1), rng.choice(malformed_lines))
        newline = rng.choice(["\n", "\r\n"])
        content = (
            rng.choice(["", "", newline])
            + newline.join(rows)
            + rng.choice(["", newline])
        )
        return (
            content
            if len(days) > 3
            else rng.choice([None, "", rows[0], *[content] * 9])
        )

    files = []
    for market in MARKET_IDS[:5]:
        for source in SOURCES:
            files.append(
                (
                    market,
                    f"{source.name}_backfill.csv",
                    make_timestamp(0),
                    generate_csv(source, range(60)),
                )
            )
            for run_day in range(55, 66):
                name = f"{source.name}_{day(run_day)}.csv"
                for file_name in rng.choice(
                    [[name], [name, name, name], [name.title(), name + ".tmp"]]
                ):
                    written_at = make_timestamp(run_day, rng.choice([1, 2]))
                    files.append(
                        (
                            market,
                            file_name,
                            written_at,
                            generate_csv(source, range(run_day - 2, run_day + 1)),
                        )
                    )
    rng.shuffle(files)
    return [(file_id, *file) for file_id, file in enumerate(files, -5)]
