"""Parse chart data embedded in HTML as ``new Dygraph(..., [["2024/01/05",31], ...], ...)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    transform,
)

from tidemark.functions.columns import ColumnOrName, record
from tidemark.functions.dates import parse_slash_date

# Matches the first chart's data block. The anchor and atomic groups keep matching linear on malformed pages.
CHART_BLOCK_PATTERN = r"(?s)\A(?>.*?new Dygraph\()(?>.*?(?=\[\[))(\[\[.*?\]\])"
# Matches one date/count pair in the block. The group captures the date, two separators and the count.
CHART_PAIR_PATTERN = r'\["([0-9]{4}/[0-9]{2}/[0-9]{2}",[0-9.]+)\]'


def parse_chart_points(html: ColumnOrName) -> Column:
    """Parse the first chart into ``(obs_date, social_score)`` structs, in page order. Unparseable fields are null."""

    def parse_point(pair: Column) -> Column:
        date = substring_index(pair, '"', 1)
        count = substring_index(pair, ",", -1)
        return record(
            obs_date=parse_slash_date(date), social_score=count.try_cast("double")
        )

    block = regexp_extract(html, CHART_BLOCK_PATTERN, 1)
    return transform(regexp_extract_all(block, lit(CHART_PAIR_PATTERN), 1), parse_point)
