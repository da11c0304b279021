"""Split CSV text into lines and cells when the columns differ between files.

``from_csv`` binds columns by position under one schema, so it cannot read such files in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Matches a cell and its trailing comma. A leading quoted section may contain commas and doubled quotes.
_CELL_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'


def csv_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_csv_line(line: Column) -> Column:
    """Split a line into cells, preserving whitespace and quotes."""
    quote_aware_cells = regexp_extract_all(
        concat(line, lit(",")), lit(_CELL_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def unquote(cell: Column) -> Column:
    """Strip the enclosing double quotes and unescape doubled quotes. Unquoted cells are unchanged."""
    length = F.length(cell)
    content = replace(substring(cell, 2, length - 2), lit('""'), lit('"'))
    return when(
        cell.startswith('"') & cell.endswith('"') & (length > 1), content
    ).otherwise(cell)
