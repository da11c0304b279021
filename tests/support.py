"""Helpers for building small input tables and comparing results. All rows built by tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import SOURCES
from tidemark.plans import sql
from tidemark.sources.inputs import SCHEMAS, to_snapshot_lines, union_all

FIRST_DAY = date(2024, 1, 1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


class Stop(Exception):
    """Raised to simulate a process crash."""


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=int(number))


def make_timestamp(day_offset: int, hours: float = 1) -> datetime:
    return datetime.combine(day(day_offset), time()) + timedelta(hours=hours)


def epoch(day_offset: int, seconds: int = 0) -> int:
    return (day(day_offset) - date(1970, 1, 1)).days * 86_400 + seconds


def response(
    feed: str, body: object, market=1, run=0, hour=1, page=1, status=200
) -> tuple:
    """Build a ``feed_payloads`` row, serializing ``body`` to JSON unless it is a string or None."""
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    return market, feed, day(run), make_timestamp(run, hour), page, status, payload


def make_market_responses(price: int, **kwargs) -> list[tuple]:
    """Build the two responses of a successful market fetch, with one coin at ``price``."""
    coins = [{"market_cap": 1, "current_price": price}]
    return [
        response("markets", coins, **kwargs),
        response("global", {"data": {"total_volume": {"usd": 1}}}, **kwargs),
    ]


def history_response(
    feed: str, body: object, market=1, run=0, hour=1, status=200
) -> tuple:
    """Build a ``history_payloads`` row."""
    *key_fields, _, status, payload = response(
        feed, body, market, run, hour, status=status
    )
    return *key_fields, status, payload


def to_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples in the column order of the table's schema."""
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, SCHEMAS[table_name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_landing_tables(landing_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named table in ``landing_dir``."""
    for name, rows in tables.items():
        table_dir = landing_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(to_arrow_table(name, rows), table_dir / "_landing")
        (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(landing_dir)


def make_backfill_logs(
    measures_by_market: dict[int, np.ndarray], run: int = 0
) -> dict[str, list[tuple]]:
    """Build backfill rows for all four logs from one (days x 7 measures) matrix per market, preserving NaNs."""
    logs = {source.log: [] for source in SOURCES}
    for market, matrix in measures_by_market.items():
        for day_offset, values in enumerate(matrix.tolist()):
            value_iter = iter(values)
            for source in SOURCES:
                measures = [next(value_iter) for _ in source.measures]
                logs[source.log].append(
                    (market, True, day(run), day_offset + 1, day(day_offset), *measures)
                )
    return logs


def lines_of(spark: SparkSession, **logs: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of snapshot lines from the rows of any of the four logs."""
    return union_all(
        to_snapshot_lines(
            create_table_df(spark, source.log, logs.get(source.log, [])), source
        )
        for source in SOURCES
    )


def make_quote_row(
    coin_id: str,
    market_cap: float | None,
    price: float | None,
    run=0,
    hour=1,
    market=1,
    volume=1.0,
) -> tuple:
    """Build a ``coin_quotes`` row."""
    return (
        market,
        coin_id,
        day(run),
        make_timestamp(run, hour),
        coin_id.upper(),
        market_cap,
        price,
        volume,
    )


def generate_market_measures(seed: int, days: int, noise: float = 0.1) -> np.ndarray:
    """Generate seven positive measures driven by one slowly varying latent sentiment factor."""
    rng = np.random.default_rng(seed)
    latent_sentiment = np.convolve(rng.normal(size=days + 9), np.ones(10) / 10, "valid")
    return 50 * np.exp(
        latent_sentiment[:, None] * rng.uniform(0.5, 1.5, 7)
        + rng.normal(0, noise, (days, 7))
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all columns from left to right with nulls first."""
    tuples = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def column(df: DataFrame, name: str, order: str = "obs_date") -> list:
    """Collect the values of column ``name``, sorted by column ``order``."""
    return [value for _, value in rows(df, order, name)]


def run_sql(input_dir: Path | str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``input_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(input_dir: Path | str, name: str) -> pa.Table:
    """Run the reference SQL statement ``name`` in DuckDB and return the result."""
    return run_sql(input_dir, sql.load_statement(name))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equality ignoring row order, with a tolerance for floats. Non-float columns must form a unique key."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_columns:
            is_close = np.isclose(
                actual_col.fill_null(0.0).to_numpy(),
                expected_col.fill_null(0.0).to_numpy(),
                rtol=1e-8,
                atol=1e-9,
            )
            matches = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ],
                bool,
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows:\n"
            f"{actual.take(mismatch_indices[:2]).to_pylist()}\n{expected.take(mismatch_indices[:2]).to_pylist()}"
        )
