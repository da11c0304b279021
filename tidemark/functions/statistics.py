"""Aggregates that are safe on constant input, where ``corr`` raises an error in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tidemark.functions.columns import ColumnOrName
from tidemark.functions.numbers import is_finite


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether the group has at least two distinct values. Unlike a variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation; null if either column is constant. Both must be null on the same rows."""
    ratio = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    # Clamp to [-1, 1], since floating-point error can push the ratio slightly out of range.
    return when(
        has_multiple_values(x) & has_multiple_values(y) & is_finite(ratio),
        greatest(least(ratio, lit(1.0)), lit(-1.0)),
    )
