"""Window functions for daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, stddev_samp, when

from tidemark.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True, eq=False)
class SeriesWindow:
    """A window partitioned by ``keys`` and sorted by ``order``. Frames count rows, not days, and share one sort.

    Each window partition is processed by a single task. Use this only on data already reduced to one
    row per date, so that partition size is bounded by the number of dates rather than raw rows per key.
    """

    keys: Sequence[ColumnOrName]
    order: Sequence[ColumnOrName] = ("obs_date",)

    @cached_property
    def window(self) -> WindowSpec:
        """The window spec without a frame, for ranking and offset functions."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @cached_property
    def whole(self) -> WindowSpec:
        """An unbounded frame covering the entire partition."""
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @cached_property
    def so_far(self) -> WindowSpec:
        """An expanding frame from the first row through the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def last(self, num_rows: int) -> WindowSpec:
        """Return a trailing frame of ``num_rows`` rows, including the current row."""
        return self.window.rowsBetween(1 - num_rows, Window.currentRow)

    def before(self, num_rows: int) -> WindowSpec:
        """Return a trailing frame of ``num_rows`` rows, excluding the current row."""
        return self.window.rowsBetween(-num_rows, -1)

    def onward(self, num_rows: int) -> WindowSpec:
        """Return a forward-looking frame of ``num_rows`` rows, including the current row."""
        return self.window.rowsBetween(Window.currentRow, num_rows - 1)

    def row_number(self) -> Column:
        """Return the 1-based row number within the partition."""
        return F.row_number().over(self.window)

    def lag(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return ``value`` from ``offset`` rows earlier."""
        return F.lag(value, offset).over(self.window)

    def lead(self, value: ColumnOrName) -> Column:
        """Return ``value`` from the next row."""
        return F.lead(value).over(self.window)

    def difference(self, value: ColumnOrName) -> Column:
        """Return the first difference of ``value``; null on the first row."""
        return as_column(value) - self.lag(value)

    def forward_fill(self, value: ColumnOrName) -> Column:
        """Forward-fill nulls with the last non-null ``value``, with no limit on the gap length."""
        return F.last(value, ignorenulls=True).over(self.so_far)

    def rolling_std(self, value: ColumnOrName, num_rows: int) -> Column:
        """Return the sample standard deviation of the last ``num_rows`` values; null if any is missing.

        Spark accumulates deviations from a running mean, so constant values yield exactly 0.
        """
        frame = self.last(num_rows)
        return when(
            count(value).over(frame) == num_rows, stddev_samp(value).over(frame)
        )
