"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

from tests.support import column, day
from tidemark.functions import dates, numbers
from tidemark.functions.columns import lookup, quote_identifier
from tidemark.functions.csv_text import split_csv_line, csv_lines, unquote
from tidemark.functions.json_text import is_one_json_value
from tidemark.functions.series import SeriesWindow
from tidemark.functions.statistics import correlation
from tidemark.sources.inputs import create_local_dataframe

MARKET_WINDOW = SeriesWindow(["market_id"])


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a single-column function to a series of values and collects the results."""

    def apply_function(func, values, data_type: str = "DOUBLE") -> list:
        series = [(1, day(offset), value) for offset, value in enumerate(values)]
        df = create_local_dataframe(
            spark, series, f"market_id INT, obs_date DATE, x {data_type}"
        )
        return column(df.withColumn("y", func(col("x"))), "y")

    return apply_function


def test_nan_and_infinity_become_null(evaluate):
    assert evaluate(numbers.finite, [1.5, math.nan, math.inf, -math.inf, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_decimal_accepts_signs_and_exponents_and_rejects_other_formats(evaluate):
    valid = {"7": 7, "-3.": -3, "+.5e1": 5, "1E-2": 0.01}
    invalid = [
        "",
        " 1",
        "1 ",
        "1d",
        "0x1",
        "NaN",
        "inf",
        "1e999",
        "1.2.3",
        ".",
        "1\n",
        None,
    ]
    assert evaluate(numbers.parse_decimal, [*valid, *invalid], "STRING") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_date_parsing_requires_valid_date_in_exact_format(evaluate):
    invalid = [
        "2023-02-29",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05T00:00",
        "2024",
        "0000-01-01",
    ]
    assert evaluate(dates.parse_iso_date, ["2024-02-29", *invalid], "STRING") == [
        date(2024, 2, 29),
        *[None] * 6,
    ]
    assert evaluate(dates.parse_slash_date, ["2024/01/05", "2024/13/01"], "STRING") == [
        date(2024, 1, 5),
        None,
    ]


def test_epoch_to_date_uses_utc(evaluate):
    expected = [date(2023, 12, 31), date(2024, 1, 1), date.max]
    end = dates.EPOCH_SECONDS_END
    assert (
        evaluate(dates.epoch_to_date, [1_704_067_199, 1_704_067_200, end - 1], "BIGINT")
        == expected
    )
    millis = [1_704_067_199_999, 1_704_067_200_000, 1000 * end - 1]
    assert (
        evaluate(lambda x: dates.epoch_to_date(x, dates.MILLISECONDS), millis, "BIGINT")
        == expected
    )


def test_epochs_must_be_integers_within_four_digit_years(evaluate):
    max_epoch = dates.EPOCH_SECONDS_END - 1
    assert evaluate(
        dates.whole_epoch, [0, max_epoch, max_epoch + 1, -1, 0.5, math.nan]
    ) == [0, max_epoch, *[None] * 4]


def test_hour_start_preserves_hour_in_session_time_zone_dst_gap(evaluate):
    assert evaluate(
        dates.hour_start, [datetime(2024, 3, 10, 2, 30)], "TIMESTAMP_NTZ"
    ) == [datetime(2024, 3, 10, 2)]


def test_quote_identifier_escapes_special_characters(spark):
    name = "web 3.0 `coins`"
    assert spark.range(1).toDF(name).select(quote_identifier(name)).columns == [name]


def test_lookup_returns_null_for_unknown_keys(evaluate):
    assert evaluate(lambda x: lookup(x, {1: "one", 2: "two"}), [2, 3, None], "INT") == [
        "two",
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("values", "scaled"),
    [
        ([10, 20, None], [50, 100, None]),
        ([0, -1], [0, -1]),
        ([-2, -1], [200, 100]),
        ([None], [None]),
    ],
)
def test_scaling_divides_by_the_maximum_unless_it_is_zero(evaluate, values, scaled):
    assert (
        evaluate(
            lambda x: numbers.percent_of_max(x, F.max(x).over(MARKET_WINDOW.whole)),
            values,
        )
        == scaled
    )


def test_rolling_std_uses_sample_stddev_and_requires_full_window(evaluate):
    assert evaluate(lambda x: MARKET_WINDOW.rolling_std(x, 30), range(1, 31)) == [
        *[None] * 29,
        pytest.approx(8.8034084308),
    ]


def test_rolling_std_is_null_for_windows_containing_null(evaluate):
    values = [None if i == 45 else i for i in range(100)]
    assert (
        evaluate(lambda x: MARKET_WINDOW.rolling_std(x, 30), values).count(None)
        == 29 + 30
    )


def test_rolling_std_of_constant_values_is_exactly_zero(evaluate):
    assert (
        evaluate(lambda x: MARKET_WINDOW.rolling_std(x, 30), [1e9, *[0.1] * 30])[-1]
        == 0
    )


def test_forward_fill_lag_and_difference_are_row_based(evaluate):
    assert evaluate(MARKET_WINDOW.forward_fill, [None, 4, None, 6]) == [None, 4, 4, 6]
    assert evaluate(
        lambda x: numbers.zero_if_null(MARKET_WINDOW.lag(x, 7)), range(1, 10)
    ) == [*[0] * 7, 1, 2]
    assert evaluate(MARKET_WINDOW.difference, [1, 4, None, 6]) == [None, 3, None, None]


def test_correlation_with_a_constant_is_null_rather_than_an_error(spark):
    df = create_local_dataframe(
        spark, [(1, 1), (2, 3), (3, 2), (4, 4)], "x DOUBLE, y DOUBLE"
    )
    correlations = df.agg(correlation("x", "y"), correlation("x", lit(0.1))).first()
    assert tuple(correlations) == (pytest.approx(0.8), None)


def test_csv_text_splits_into_lines_and_fields(evaluate):
    assert evaluate(csv_lines, ["a\r\n\r\nb\n \nc"], "STRING") == [["a", "b", " ", "c"]]
    fields = evaluate(
        lambda x: transform(split_csv_line(x), unquote),
        ["a, b,,", '"1,5","say ""hi""",x'],
        "STRING",
    )
    assert fields == [["a", " b", "", ""], ["1,5", 'say "hi"', "x"]]


def test_json_validation_requires_single_well_formed_value(evaluate):
    valid = ["7", "null", '"a"', ' {"a": [1, {}]}\n']
    invalid = [
        "1,2",
        "{} {}",
        "{}]",
        "[1],[2]",
        '{"a":',
        "{'a':1}",
        "[1,]",
        "NaN",
        "01",
        "<html>",
        None,
    ]
    assert evaluate(is_one_json_value, valid + invalid, "STRING") == [True] * len(
        valid
    ) + [False] * len(invalid)
