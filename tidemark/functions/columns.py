"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, struct, transform, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that it may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, conditions)


def lookup(key: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Return the column or literal for ``key`` in ``mapping``, or null if there is no match."""
    key = as_column(key)
    return coalesce(
        *(when(key == candidate, value) for candidate, value in mapping.items())
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once even if ``func`` references it several times."""
    return transform(array(expr), func)[0]


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but use a one-row generator so that downstream filters do not re-evaluate the columns."""
    return df.select("*", inline(array(record(**columns))))
