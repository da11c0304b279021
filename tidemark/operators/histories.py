"""Build backfill files from validated history responses, chart pages and search exports.

Each history has one line per date, numbered in date order, and comes entirely from the market's latest
attempt that yields any lines. The attempt is selected while its points are still arrays, so only one
attempt per market is exploded into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    bit_or,
    col,
    concat_ws,
    count_if,
    date_sub,
    first,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from tidemark.catalog import (
    ATTEMPT_KEYS,
    MARKET_KEYS,
    RUN_KEYS,
    DEFAULT_SETTINGS,
    Source,
)
from tidemark.functions.columns import lookup, record
from tidemark.functions.dates import (
    MILLISECONDS,
    epoch_to_date,
    format_iso_date,
    within_lookback,
)
from tidemark.operators.decode import explode_entries, join_point_arrays
from tidemark.operators.feeds import (
    ADDRESS_CHART,
    MARKET_CHART,
    USD_CHART,
    is_from,
    filter_valid_responses,
)
from tidemark.operators.panel import MARKET_DATES
from tidemark.operators.ranking import first_by
from tidemark.operators.reconcile import of_source
from tidemark.operators.snapshots import (
    get_latest_export,
    get_latest_response,
    get_latest_scores,
    search_interest,
)

# The longest date range for which the search service returns daily granularity.
CHUNK_DAYS = 270

_BY_DAY = (*RUN_KEYS, "obs_date")


def market_history(
    responses: DataFrame, days: int = DEFAULT_SETTINGS.market_history_days
) -> DataFrame:
    """Return each day's first price that has a volume with the same millisecond timestamp."""
    recent = F.filter(
        "chart.prices",
        lambda point: within_lookback(epoch_to_date(point.epoch, MILLISECONDS), days),
    )
    charts = (
        filter_valid_responses(responses, MARKET_CHART)
        .select(*ATTEMPT_KEYS, recent.alias("prices"), "chart.volumes")
        .filter(arrays_overlap("prices.epoch", "volumes.epoch"))
    )
    latest = get_latest_response(charts, MARKET_KEYS, ["prices", "volumes"])
    joined = join_point_arrays(
        latest, RUN_KEYS, "epoch", prices="price_index", volumes="dollar_volume"
    )
    dated = joined.withColumn("obs_date", epoch_to_date("epoch", MILLISECONDS))
    return _add_line_numbers(
        first_by(dated, _BY_DAY, "pos", ["price_index", "dollar_volume"])
    )


def onchain_history(
    responses: DataFrame, days: int = DEFAULT_SETTINGS.history_days
) -> DataFrame:
    """Join an attempt's address and USD charts on date, keeping each chart's first point per day."""

    def get_recent_points(points: str) -> Column:
        dated = transform(
            points,
            lambda point: record(
                obs_date=epoch_to_date(point.epoch), value=point.value
            ),
        )
        return F.filter(dated, lambda point: within_lookback(point.obs_date, days))

    attempts = (
        responses.filter(is_from(ADDRESS_CHART, USD_CHART))
        .groupBy(*ATTEMPT_KEYS)
        .agg(
            first(ADDRESS_CHART.column, ignorenulls=True).alias("addresses"),
            first(USD_CHART.column, ignorenulls=True).alias("dollars"),
        )
        .withColumns(
            {
                "addresses": get_recent_points("addresses"),
                "dollars": get_recent_points("dollars"),
            }
        )
        .filter(arrays_overlap("addresses.obs_date", "dollars.obs_date"))
    )
    latest = get_latest_response(attempts, MARKET_KEYS, ["addresses", "dollars"])
    joined = join_point_arrays(
        latest,
        RUN_KEYS,
        "obs_date",
        addresses="active_addresses",
        dollars="onchain_usd",
    )
    return _add_line_numbers(joined.drop("pos"))


def social_history(
    responses: DataFrame, scores: int = DEFAULT_SETTINGS.history_days
) -> DataFrame:
    """Return the latest fear-and-greed scores, limited to ``scores``, keeping the first per day in response order."""
    return _add_line_numbers(
        first_by(
            get_latest_scores(responses, MARKET_KEYS, scores),
            _BY_DAY,
            "entry_no",
            ["social_score"],
        )
    )


def post_count_history(pages: DataFrame) -> DataFrame:
    """Return the post counts from each market's latest valid chart page, keeping the first per date."""
    latest = get_latest_response(
        pages.filter("counts IS NOT NULL"), MARKET_KEYS, ["counts"]
    )
    return _add_line_numbers(
        first_by(
            explode_entries(latest, "counts"), _BY_DAY, "entry_no", ["social_score"]
        )
    )


def search_history(
    exports: DataFrame,
    keyword: str = DEFAULT_SETTINGS.keyword,
    days: int = DEFAULT_SETTINGS.history_days,
) -> DataFrame:
    """Combine the chunks of each market's latest history export into one series. Each chunk keeps its own scale."""
    return get_latest_export(
        search_interest(exports.filter("is_backfill"), keyword, days), MARKET_KEYS
    ).drop("fetched_at")


def _add_line_numbers(history: DataFrame) -> DataFrame:
    return history.withColumn("line_no", MARKET_DATES.row_number())


def take_until_first_failure(lines: DataFrame, order: Sequence[Source]) -> DataFrame:
    """Keep each market's loaded histories in ``order``, stopping at the first source with no lines.

    The lookback windows bound the number of lines per market, so they fit in a single task.
    """
    step_bit = lookup(
        "source_name", {source.name: 1 << step for step, source in enumerate(order)}
    )
    prior_steps_mask = step_bit - 1
    return (
        lines.withColumn(
            "loaded_steps", bit_or(step_bit).over(Window.partitionBy("market_id"))
        )
        .filter(col("loaded_steps").bitwiseAND(prior_steps_mask) == prior_steps_mask)
        .drop("loaded_steps")
    )


def build_load_report(
    markets: DataFrame, saved_lines: DataFrame, order: Sequence[Source]
) -> DataFrame:
    """Report the saved row count and load outcome ('loaded', 'stopped' or 'skipped') per market and source.

    ``markets`` holds the ``market_id`` of all ingested data and may contain duplicates.
    """
    steps = (
        record(
            step_no=lit(step),
            source_name=lit(source.name),
            rows_saved=count_if(of_source(source)),
        )
        for step, source in enumerate(order, 1)
    )
    outcome = (
        when(col("rows_saved") > 0, "loaded")
        .when(col("step_no") == array_position("steps.rows_saved", 0), "stopped")
        .otherwise("skipped")
    )
    return (
        saved_lines.select("market_id", "source_name")
        .unionByName(markets.select("market_id"), allowMissingColumns=True)
        .groupBy("market_id")
        .agg(array(*steps).alias("steps"))
        .select("*", inline("steps"))
        .withColumn("outcome", outcome)
        .drop("steps")
    )


def split_date_ranges(
    requests: DataFrame,
    chunk_days: int = CHUNK_DAYS,
    default_days: int = DEFAULT_SETTINGS.history_days,
) -> DataFrame:
    """Split each requested date range into contiguous chunks of at most ``chunk_days`` days, newest first.

    A chunk must end after the range's first day, so that day is omitted if it would form a chunk on its own.
    """
    offsets = sequence(lit(0), col("days_back") - 1, lit(chunk_days))
    chunk_end = date_sub("end_date", "offset")
    chunk_start = greatest(
        date_sub(chunk_end, chunk_days - 1), date_sub("end_date", "days_back")
    )
    return (
        requests.fillna(default_days, subset=["days_back"])
        .filter("end_date IS NOT NULL AND days_back > 0")
        .select("*", posexplode(offsets).alias("pos", "offset"))
        .select(
            "request_id",
            "market_id",
            (col("pos") + 1).alias("chunk_no"),
            chunk_start.alias("chunk_start"),
            chunk_end.alias("chunk_end"),
            concat_ws(
                " ", format_iso_date(chunk_start), format_iso_date(chunk_end)
            ).alias("timeframe"),
        )
    )
