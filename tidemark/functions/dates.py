"""Date parsing, formatting and epoch conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    replace,
    rint,
    when,
    year,
)

from tidemark.functions.columns import ColumnOrName, as_column

# Epoch time units, in ticks per second.
SECONDS = 1
MILLISECONDS = 1_000

SECONDS_PER_DAY = 86_400
# 10000-01-01T00:00:00Z, the exclusive upper bound for four-digit years.
EPOCH_SECONDS_END = 253_402_300_800

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null if it is invalid."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_slash_date(text: Column) -> Column:
    """Parse a date in ``YYYY/MM/DD`` format, returning null if it is invalid."""
    return parse_iso_date(replace(text, lit("/"), lit("-")))


def format_iso_date(date: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return as_column(date).cast("string")


def whole_epoch(number: Column, unit: int = SECONDS) -> Column:
    """Cast ``number`` to BIGINT if it is an integer epoch time in the years 1970 to 9999; otherwise return null."""
    in_range = (number >= 0) & (number < EPOCH_SECONDS_END * unit)
    return when(in_range & (number == rint(number)), number.try_cast("long"))


def epoch_to_date(epoch: ColumnOrName, unit: int = SECONDS) -> Column:
    """Convert an epoch time validated by :func:`whole_epoch` to its UTC date."""
    return date_from_unix_date(
        (as_column(epoch) / (SECONDS_PER_DAY * unit)).cast("int")
    )


def within_lookback(date: ColumnOrName, days: int) -> Column:
    """Check whether ``date`` is between ``run_date - days`` and ``run_date``, inclusive."""
    return datediff("run_date", date).between(0, days)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    extractors = (year, month, day, hour)
    return make_timestamp_ntz(
        *(extract(timestamp) for extract in extractors), lit(0), lit(0)
    )
