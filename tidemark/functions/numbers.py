"""Numeric expressions that handle null, non-finite and malformed values."""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, try_divide, when

from tidemark.functions.columns import ColumnOrName, as_column

DECIMAL_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def is_finite(number: ColumnOrName) -> Column:
    """Check whether ``number`` is finite. Also false for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinity with null so that they do not propagate through aggregates such as max and sum."""
    number = as_column(number)
    return when(is_finite(number), number)


_finite_column = cache(finite)


def finite_doubles(rows: DataFrame) -> DataFrame:
    """Apply :func:`finite` to every DOUBLE column."""
    return rows.withColumns(
        {name: _finite_column(name) for name, dtype in rows.dtypes if dtype == "double"}
    )


def zero_if_null(number: ColumnOrName) -> Column:
    """Return ``number``, or 0 where it is null."""
    return coalesce(number, lit(0))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient, rounded down, as an INT."""
    return floor(dividend / divisor).cast("int")


def percent_of_max(value: Column, maximum: Column) -> Column:
    """Return ``value`` as a percentage of ``maximum``, or unchanged if ``maximum`` is 0."""
    return finite(coalesce(try_divide(value, maximum) * 100, value))


def growth_rate(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Compute the simple return between two prices; null unless both are positive."""
    previous = as_column(previous)
    current = as_column(current)
    return when(
        (previous > 0) & (current > 0), finite(try_divide(current, previous) - 1)
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent. Unlike a cast, rejects padding and suffixes."""
    return when(text.rlike(DECIMAL_NUMBER_PATTERN), finite(text.try_cast("double")))
