"""Forward filling and imputation as alternatives to zero-filling missing source values."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    when,
)

from tidemark.catalog import MARKET, STORED_PROXIES
from tidemark.functions.components import rank_one_fill
from tidemark.functions.matrices import matrix_udf
from tidemark.functions.numbers import finite, floor_divide
from tidemark.operators.model import day_matrix, pack_days
from tidemark.operators.panel import MARKET_DATES
from tidemark.operators.reconcile import has_source


def calendar_asof_panel(aligned: DataFrame) -> DataFrame:
    """Return one row per calendar day in each market's date range, with each stored proxy's latest known value.

    Observed rows are forward-filled and then repeated up to the next observed date, which avoids
    a calendar table and a range join.
    """
    date = col("obs_date")
    market_date = when(has_source(MARKET), date)
    filled = aligned.withColumns(
        {
            **{proxy: MARKET_DATES.forward_fill(proxy) for proxy in STORED_PROXIES},
            "searched_on": MARKET_DATES.forward_fill(
                when(isnotnull("search_interest"), date)
            ),
            "first_day": F.min(market_date).over(MARKET_DATES.whole),
            "last_day": F.max(market_date).over(MARKET_DATES.whole),
            "next_known_on": MARKET_DATES.lead(date),
        }
    )
    valid_through = least(date_sub("next_known_on", 1), "last_day")
    return (
        filled.filter("obs_date BETWEEN first_day AND last_day")
        .withColumn("age", explode(sequence(lit(0), datediff(valid_through, date))))
        .withColumn("obs_date", date_add(date, "age"))
        .select(
            "market_id",
            "obs_date",
            ((col("age") == 0) & has_source(MARKET)).alias("is_market_date"),
            *STORED_PROXIES,
            datediff(date, "searched_on").alias("search_age_days"),
        )
    )


def impute_gaps(joined: DataFrame, passes: int = 10) -> DataFrame:
    """Return an imputed value for each null in the joined sources, using iterative rank-one fits per market."""
    num_proxies = len(STORED_PROXIES)
    cell_no = col("cell_no")
    impute_udf = matrix_udf(
        partial(rank_one_fill, passes=passes), num_proxies, "ARRAY<DOUBLE>"
    )
    return (
        pack_days(joined, columns=STORED_PROXIES)
        .select(
            "market_id",
            col("days.obs_date").alias("dates"),
            impute_udf(day_matrix()).alias("cells"),
        )
        .select(
            "market_id", "dates", posexplode_outer("cells").alias("cell_no", "estimate")
        )
        .filter("estimate IS NOT NULL")
        .select(
            "market_id",
            get("dates", floor_divide(cell_no, num_proxies)).alias("obs_date"),
            get(lit(list(STORED_PROXIES)), cell_no % num_proxies).alias("proxy"),
            finite("estimate").alias("imputed_value"),
        )
    )
